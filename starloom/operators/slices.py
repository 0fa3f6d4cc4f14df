"""Range-partition rows into slices of roughly equal size, so that order-dependent work runs in parallel.

``repartitionByRange`` resamples on every action, so its boundaries can differ between actions. Here the
boundaries are sampled once and embedded in the plan as literals, so every action and every task retry sees
the same slices. The sample only affects load balancing, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    equal_null,
    explode,
    expr,
    from_json,
    get,
    lit,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType, StructType

SLICE = "_slice"

MIN_ROWS_PER_SLICE = 500
MAX_ROWS_PER_SLICE = 4_000_000
MAX_SLICES = 2**16

# Regardless of the core count, each of n slices contains at most about n times this many rows.
_GROWTH_PER_SLICE = 10_000
_SAMPLED_ROWS_PER_SLICE = 100
_MAX_SAMPLED_ROWS = 1_000_000
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def slice_count(spark: SparkSession, rows: int) -> int:
    """Return the number of slices to use for the given row count.

    Slice count and slice size grow together, so a large cluster does not write a modest table as thousands of
    small files. A small cluster runs the tasks in several waves, because each task holds its whole slice in memory,
    and holds it twice if it re-sorts the rows for a partitioned write.
    """
    useful_parallelism = min(
        math.isqrt(rows // MIN_ROWS_PER_SLICE), spark.sparkContext.defaultParallelism
    )
    min_slices = max(
        math.isqrt(rows // _GROWTH_PER_SLICE), math.ceil(rows / MAX_ROWS_PER_SLICE)
    )
    return min(max(useful_parallelism, min_slices, 1), MAX_SLICES)


@dataclass(frozen=True)
class Slices:
    """Range partitions over the ``key`` columns (ascending, nulls first), with boundaries as JSON rows in ``cuts``."""

    key: StructType
    cuts: Sequence[str]

    @classmethod
    def sampled_from(cls, keys: DataFrame, min_slices: int = 1) -> Slices:
        """Sample ``keys`` to build evenly sized slices. Use ``min_slices`` to request more slices for wide rows."""
        row_count = keys.count()
        num_slices = max(
            slice_count(keys.sparkSession, row_count),
            min(min_slices, row_count, MAX_SLICES),
        )
        return cls(
            keys.schema,
            _sample_boundaries(keys, row_count, num_slices) if num_slices > 1 else [],
        )

    @property
    def count(self) -> int:
        """The number of slices."""
        return len(self.cuts) + 1

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's zero-based slice id: the number of boundaries at or before its key.

        The binary search is unrolled into one projection per bit, each with only the boundaries it can probe.
        A loop inside a single expression would be interpreted row by row instead of using codegen.
        """
        labelled_df = df.withColumns({SLICE: lit(0), "_key": struct(*self.key.names)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = self._literal(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            in_upper_half = equal_null(get(pivots, SLICE) <= col("_key"), lit(True))
            labelled_df = labelled_df.withColumn(
                SLICE, expr(f"2 * {SLICE}") + in_upper_half.cast("int")
            )
        return labelled_df.drop("_key")

    def distribute(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition a labelled DataFrame into one partition per slice."""
        return labelled_df.repartitionById(self.count, SLICE)

    def in_cut_groups(self, df: DataFrame, group: Sequence[str]) -> DataFrame:
        """Filter to the groups, defined by leading key columns, that contain a boundary and so may span slices."""
        if not self.cuts:
            return df.limit(0)
        if not group:
            return df
        boundaries_df = df.sparkSession.range(1, numPartitions=1).select(
            explode(self._literal(self.cuts)).alias("_cut")
        )
        join_condition = expr(
            " AND ".join(f"`{name}` <=> _cut.`{name}`" for name in group)
        )
        # Safe to broadcast: there are fewer than MAX_SLICES boundaries.
        return df.join(broadcast(boundaries_df), join_condition, "left_semi")

    def _literal(self, boundaries: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(boundaries)}]"),
            ArrayType(self.key),
            _JSON_TIMESTAMP_OPTIONS,
        )


def _sample_boundaries(keys: DataFrame, rows: int, count: int) -> list[str]:
    """Return up to ``count - 1`` evenly spaced rows, as JSON, from a sorted sample of bounded size."""
    fraction = min(count * _SAMPLED_ROWS_PER_SLICE, _MAX_SAMPLED_ROWS, rows) / rows
    sample_df = keys.sample(fraction, seed=0).selectExpr(
        "sort_array(collect_list(struct(*))) AS sample"
    )
    boundaries_sql = f"transform(sequence(1L, {count - 1}L), cut -> get(sample, int(cut * size(sample) div {count})))"
    boundaries_json = transform(
        array_compact(expr(boundaries_sql)),
        lambda row: to_json(row, _JSON_TIMESTAMP_OPTIONS),
    )
    return list(dict.fromkeys(sample_df.select(boundaries_json).first()[0]))
