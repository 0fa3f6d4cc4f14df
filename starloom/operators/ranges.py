"""Explode integer ranges into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

CHUNK_LENGTH = 10_000


def explode_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, in column ``name``; empty ranges emit none.

    Long ranges are chunked and repartitioned across all cores first, so no single task has to explode a whole range.
    """
    chunks_df = df.filter(first <= last).withColumn(
        "_from", explode(sequence(first, last, lit(CHUNK_LENGTH)))
    )
    repartitioned_df = chunks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    chunk_values = sequence("_from", least(col("_from") + (CHUNK_LENGTH - 1), last))
    return repartitioned_df.withColumn(name, explode(chunk_values)).drop("_from")
