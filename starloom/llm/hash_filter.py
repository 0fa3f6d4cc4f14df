"""A Bloom filter stored as a bounded-size DataFrame, used to drop unmatched rows before a join's shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

from starloom.plans.scratch import materialize

SLOTS = 2**19


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit hashes with at most ``SLOTS`` rows. Each hash sets three bits in one row's mask.

    There are no false negatives, but there are false positives, increasingly so beyond about ten million hashes, so
    an exact join must follow. A saturated filter prunes nothing but does not affect the result.
    """

    masks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from the hashes in a column."""
        slots = df.groupBy(expr(_slot(column)).alias("_slot"))
        return cls(
            materialize(slots.agg(bit_or(expr(_bit_mask_sql(column))).alias("_mask")))
        )

    def maybe(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose hash may be in the filter."""
        return self._join(df, column, "left_semi")

    def surely_not(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose hash is definitely not in the filter."""
        return self._join(df, column, "left_anti")

    def _join(self, df: DataFrame, column: str, how: str) -> DataFrame:
        all_bits_set = expr(
            f"{_slot(column)} = _slot AND ({_bit_mask_sql(column)} & ~_mask) = 0"
        )
        return df.join(broadcast(self.masks), all_bits_set, how)


def _slot(column: str) -> str:
    return f"(shiftright({column}, 18) & {SLOTS - 1})"


def _bit_mask_sql(column: str) -> str:
    return (
        "("
        + " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        + ")"
    )
