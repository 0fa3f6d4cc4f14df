"""Surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    raise_error,
    when,
    xxhash64,
)

from starloom.operators.slices import SLICE, Slices

# The low 33 bits of a monotonically increasing id are the row's position in its partition.
_POSITION_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def assign_surrogate_keys(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    start: int = 1,
    *,
    spread_like: DataFrame | None = None,
    count_like: DataFrame | None = None,
) -> DataFrame:
    """Prepend a column of consecutive surrogate keys, starting at ``start`` and ordered by ``order_by``.

    Rows are range-partitioned into slices in one shuffle. Each task offsets its keys by the row count of the
    preceding slices, so the output is sorted by key. The keys are independent of the input partitioning,
    provided that rows which tie on ``order_by`` are identical.

    Slice boundaries are sampled eagerly from ``df``, or from ``spread_like`` if given, which must contain only leading
    sort columns with a similar distribution. Slice sizes are counted from the shuffle output, so an expensive ``df``
    is computed once. Pass ``count_like`` to avoid that second read; it must have exactly the same row count as ``df``
    for each value of those columns, e.g. ``df`` before lookups that do not fan out.
    """
    sort_keys_df = df.select(*order_by) if spread_like is None else spread_like
    if sort_keys_df.columns != list(order_by[: len(sort_keys_df.columns)]):
        raise ValueError(
            f"spread_like must hold the leading columns of {list(order_by)}"
        )
    slices = Slices.sampled_from(sort_keys_df)

    partitioned_df = slices.distribute(slices.label(df))
    other_columns = [column for column in df.columns if column != name]
    if slices.count == 1:
        position = start + expr(_POSITION_IN_PARTITION)
        return partitioned_df.sortWithinPartitions(*order_by).select(
            position.alias(name), *other_columns
        )

    # There are at most MAX_SLICES key ranges, which bounds the size of the window and the broadcast.
    ranges_df = _key_ranges(
        partitioned_df if count_like is None else slices.label(count_like), start
    )
    sorted_df = partitioned_df.sortWithinPartitions(*order_by).withColumn(
        "_position", expr(_POSITION_IN_PARTITION)
    )
    numbered_df = sorted_df.join(broadcast(ranges_df), SLICE, "left")

    key = col("_first_key") + col("_position")
    end_key = col("_end_key")
    overflow_error = raise_error(
        f"more rows than were counted need a {name}; does a table that is looked up repeat an id?"
    )
    return numbered_df.select(
        when(key < end_key, key).otherwise(overflow_error).alias(name), *other_columns
    )


def _key_ranges(labelled_df: DataFrame, start: int) -> DataFrame:
    # Referencing every column prevents column pruning, so Spark can reuse the existing shuffle exchange.
    always_true = xxhash64(*labelled_df.columns) >= -(2**63)
    counts_df = labelled_df.groupBy(SLICE).agg(count_if(always_true).alias("rows"))
    end_key = F.sum("rows").over(Window.orderBy(SLICE)) + start
    return counts_df.select(
        SLICE, (end_key - col("rows")).alias("_first_key"), end_key.alias("_end_key")
    )


def build_key_map(df: DataFrame, business_key: str, name: str) -> DataFrame:
    """Map a unique ``business_key`` to the surrogate key column ``name``, numbered from 1 in ascending order."""
    return assign_surrogate_keys(df.select(business_key), name, [business_key])


def get_max_key(df: DataFrame, name: str) -> int:
    """Return the maximum key in use, or 0 if there is none."""
    return df.agg(F.max(name)).first()[0] or 0
