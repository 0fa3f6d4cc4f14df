"""Select the top-ranked rows per group. Both operators reduce skewed groups map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct

from starloom.functions.values import ColumnOrName


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` with nulls first.

    The key is taken from the selected row rather than from the grouping columns. This forces a downstream
    join to use its own shuffle, which AQE needs in order to split skewed partitions.
    """
    latest_row = max_by(struct(*df.columns), struct(*order_by))
    return df.groupBy(*key).agg(latest_row.alias("winner")).select("winner.*")


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark optimizes the filter into a per-group limit in each map task.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= n
    )
