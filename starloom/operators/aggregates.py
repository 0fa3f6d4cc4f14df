"""Skew-resistant aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_count,
    expr,
    inline,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from starloom.functions.values import ColumnOrName, zero_if_null
from starloom.operators.slices import slice_count

_NUM_PARTIAL_GROUPS = 1_024


def summarize(
    df: DataFrame, by: Sequence[ColumnOrName], **aggregates: Column
) -> DataFrame:
    """Return one row per group, with a column for each named aggregate."""
    return df.groupBy(*by).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )


def repartition_for_aggregation(
    df: DataFrame, by: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition into slice-sized partitions ahead of an aggregation with nearly as many groups as rows.

    A task buffers every group it sees, in addition to the sorted inputs of any upstream join. Rows of a group are
    kept together only if they share a source partition, so a hot key is still aggregated across many tasks.
    """
    num_partitions = slice_count(df.sparkSession, estimated_rows)
    if num_partitions == 1:
        return df
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartition(num_partitions, *by, "_origin")
        .drop("_origin")
    )


def compute_partial_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute a bounded number of partial aggregates for the caller to merge.

    A global aggregate would send the sketches of all tasks, potentially a million, to a single reducer.
    """
    return summarize(
        df.withColumn("_part", spark_partition_id() % _NUM_PARTIAL_GROUPS),
        ["_part"],
        **aggregates,
    )


def summarize_for_lookup(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate like ``summarize``, for use as the lookup side of a skewed join.

    Adaptive query execution (AQE) splits a hot key only if both sides of the join come directly from a shuffle.
    Re-deriving the key as an aggregate prevents the join from reusing the aggregation's shuffle.
    """
    grouped = summarize(
        df, by, **{f"_key_{name}": any_value(name) for name in by}, **aggregates
    )
    return grouped.drop(*by).withColumnsRenamed({f"_key_{name}": name for name in by})


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows. Unlike a window, this never sends a whole group to one task.

    The aggregates are null for rows with a null in any ``by`` column.
    """
    return df.join(summarize_for_lookup(df, by, **aggregates), list(by), "left")


def id_bitmap_bucket(id_col: str) -> Column:
    """Return an id's bucket of 64 consecutive integers, the grouping key for ``id_bitmap_agg``."""
    return shiftright(id_col, 6)


def id_bitmap_agg(id_col: str) -> Column:
    """Aggregate a bucket's ids into a bitmap with one bit per id. Bitmaps can be merged with ``bit_or``.

    An exact distinct count then shuffles up to 64 times fewer rows, and never more.
    """
    return expr(f"bit_or(shiftleft(1L, int(`{id_col}` & 63)))")


def bitmap_distinct_count(bitmap: ColumnOrName) -> Column:
    """Aggregate one ``id_bitmap_agg`` bitmap per bucket into a count of distinct ids."""
    return zero_if_null(F.sum(bit_count(bitmap)))


def compute_column_metrics(
    df: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute ``metrics`` in one pass. Each entry yields a row with its key as ``column_name`` and its aggregates."""
    metric_structs = [
        struct(
            lit(column_name).alias("column_name"),
            *(value.alias(name) for name, value in aggregates.items()),
        )
        for column_name, aggregates in metrics.items()
    ]
    return df.agg(array(*metric_structs).alias("findings")).select(inline("findings"))
