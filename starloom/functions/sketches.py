"""Bounded-size sketches that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

from starloom.functions.values import ColumnOrName

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    return hll_sketch_agg(value, _HLL_LG_CONFIG_K)
