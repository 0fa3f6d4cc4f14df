"""Salted joins between two large tables, with partitions sized by row count.

AQE coalesces shuffle partitions by compressed size. Rows of ids compress so well that a single task can end up
sorting millions of them. Here both sides are explicitly repartitioned to at most about one slice per partition. Spark
neither coalesces nor splits these partitions, so hot keys are salted and their matches are replicated for each salt.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starloom.operators.slices import slice_count
from starloom.plans.scratch import materialize

# If either side has at most this many rows, use a regular join, which Spark may run without a shuffle.
MAX_SMALL_ROWS = 2_000_000

# Each salt bucket fills about a tenth of a partition, so it is harmless if a few hash to the same one.
_SAMPLED_ROWS_PER_TASK = 200
_SAMPLED_ROWS_PER_PART = 20
_PART, _PARTS = "_key_part", "_key_parts"


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of join keys on the left side of a join.

    ``rows`` is a cheap-to-read proxy for that side, with a similar row count and key frequencies. ``row_id`` names a
    left-side column that distinguishes rows with the same key and is hashed for the salt. Neither affects the result.
    """

    rows: DataFrame
    row_id: str

    def left_join(self, df: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
        """Return the same rows as ``df.join(other, on, "left")``. If ``df`` is large, ``other`` is counted eagerly."""
        if (
            self._size <= MAX_SMALL_ROWS
            or (other_count := other.count()) <= MAX_SMALL_ROWS
        ):
            return df.join(other, on, "left")
        num_partitions = slice_count(df.sparkSession, self._size + other_count)
        # Safe to broadcast: there are at most about ten hot keys per partition.
        hot_keys_df = broadcast(self._hot_keys(on, num_partitions))
        num_salts = coalesce(_PARTS, lit(1))
        has_null_key = array_contains(array(*map(isnull, on)), True)
        salt = pmod(
            xxhash64(self.row_id),
            when(has_null_key, num_partitions).otherwise(num_salts),
        ).cast("int")
        left_df = df.join(hot_keys_df, on, "left").withColumn(_PART, salt)
        right_df = other.join(hot_keys_df, on, "left").withColumn(
            _PART, explode(sequence(lit(0), num_salts - 1))
        )
        left_df, right_df = (
            side.drop(_PARTS).repartition(num_partitions, *on, _PART)
            for side in (left_df, right_df)
        )
        return left_df.join(right_df.hint("merge"), [*on, _PART], "left").drop(_PART)

    @cached_property
    def _size(self) -> int:
        return self.rows.count()

    def _hot_keys(self, on: list[str], num_partitions: int) -> DataFrame:
        """Return the keys that need salting, materialized so that both sides and every retry see the same sample."""
        fraction = min(num_partitions * _SAMPLED_ROWS_PER_TASK / self._size, 1.0)
        sample_df = self.rows.select(*on).dropna().sample(fraction, seed=0)
        num_salts = ceil(count("*") / _SAMPLED_ROWS_PER_PART).cast("int")
        return materialize(
            sample_df.groupBy(*on).agg(num_salts.alias(_PARTS)).filter(col(_PARTS) > 1)
        )
