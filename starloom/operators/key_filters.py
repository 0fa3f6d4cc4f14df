"""Filter a large table by the keys in a batch without shuffling the table.

AQE only detects that one side of a join is small after it has started shuffling both. These filters count
the keys first, broadcast them if they fit within the threshold, and fall back to a shuffle otherwise.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, width_bucket
from pyspark.sql.types import DataType, NumericType, StringType

from starloom.operators.projection import project

MAX_BROADCAST_KEYS = 1_000_000
MAX_FILES_FOR_ONE_RANGE = 64

_NUM_KEY_RANGES = 32


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` exists in ``other``, using null-safe equality.

    A range filter on the first key column is pushed down to the scan, skipping old files when ids increase over time.
    With many files, only subranges containing keys are read, so one late-arriving row does not scan years of data.
    """
    pruned_df, count = _filter_by_key_ranges(df, other, key[0])
    return _join_keys(pruned_df, other, key, count, "left_semi")


def prefilter_by_keys(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a superset of the ``semi_join`` result, for a subsequent join with ``other``.

    With too many keys to broadcast, only the range filter applies: an exact filter would shuffle as much as that join.
    """
    pruned_df, count = _filter_by_key_ranges(df, other, key[0])
    return (
        _join_keys(pruned_df, other, key, count, "left_semi")
        if count <= MAX_BROADCAST_KEYS
        else pruned_df
    )


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` does not exist in ``other``, using null-safe equality."""
    return _join_keys(df, other, key, other.count(), "left_anti")


class BatchLookupTable:
    """A lookup table that successive batches join to on a single ``key``."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._rows, self._key = rows, key
        self._is_small = rows.count() <= MAX_BROADCAST_KEYS

    def part_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the whole table if it is small, otherwise prefilter it by the batch's keys."""
        return (
            self._rows
            if self._is_small
            else prefilter_by_keys(self._rows, batch_df, [self._key])
        )


def _filter_by_key_ranges(
    df: DataFrame, other: DataFrame, name: str
) -> tuple[DataFrame, int]:
    """Return ``df`` filtered to null keys and the key ranges in ``other``, along with the row count of ``other``."""
    key_column = col(name)
    data_type = df.schema[name].dataType
    bound_exprs = [F.min(key_column).cast("string"), F.max(key_column).cast("string")]
    count, *bounds = other.agg(F.count("*"), *bound_exprs).first()
    ranges = [bounds]
    if (
        bounds[0] != bounds[1]
        and not isinstance(data_type, StringType)
        and len(df.inputFiles()) > MAX_FILES_FOR_ONE_RANGE
    ):
        low, high = (
            _as_number(lit(bound).cast(data_type), data_type) for bound in bounds
        )
        buckets = other.groupBy(
            width_bucket(_as_number(key_column, data_type), low, high, _NUM_KEY_RANGES)
        )
        ranges = [bucket[1:] for bucket in buckets.agg(*bound_exprs).collect()]
    predicates = (
        key_column.between(*(lit(bound).cast(data_type) for bound in key_range))
        for key_range in ranges
    )
    return df.filter(reduce(operator.or_, predicates, key_column.isNull())), count


def _as_number(value: Column, kind: DataType) -> Column:
    return (value if isinstance(kind, NumericType) else value.cast("timestamp")).cast(
        "double"
    )


def _join_keys(
    df: DataFrame, other: DataFrame, key: Sequence[str], count: int, how: str
) -> DataFrame:
    keys_df = project(other, **{f"_other_{name}": name for name in key})
    # Spark cannot split a hot key on the right side of a semi or anti join, so deduplicate shuffled keys.
    keys_df = broadcast(keys_df) if count <= MAX_BROADCAST_KEYS else keys_df.distinct()
    return df.join(
        keys_df,
        expr(" AND ".join(f"`{name}` <=> `_other_{name}`" for name in key)),
        how,
    )
