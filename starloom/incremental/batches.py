"""Batching for backfills of a multi-year log."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def yearly_batches(
    log_df: DataFrame, arrival_col: str
) -> Iterator[tuple[int, DataFrame]]:
    """Yield a ``(year, batch)`` pair for each calendar year in ``arrival_col``, oldest first."""
    for (year,) in sorted(log_df.select(F.year(arrival_col)).distinct().collect()):
        start, end = (
            f"make_timestamp_ntz({boundary_year}, 1, 1, 0, 0, 0)"
            for boundary_year in (year, year + 1)
        )
        yield year, log_df.filter(f"{arrival_col} >= {start} AND {arrival_col} < {end}")
