"""Date series generation and calendar attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    lead,
    sequence,
    when,
)

from starloom.functions.dates import (
    Period,
    date_key,
    date_names,
    date_parts,
    date_literal,
)


def date_series(spark: SparkSession, period: Period) -> DataFrame:
    """Return one ``full_date`` row per day in ``period``."""
    offsets = spark.range(period.day_count, numPartitions=1)
    return offsets.select(
        date_add(date_literal(period.first_day), col("id").cast("int")).alias(
            "full_date"
        )
    )


def date_series_for_years(
    spark: SparkSession, first_year: int, last_year: int
) -> DataFrame:
    """Return one ``full_date`` row per day in the inclusive year range, even in the far past or future."""
    dates_expr = "sequence(make_date(int(id), 1, 1), make_date(int(id), 12, 31))"
    return spark.range(first_year, last_year + 1, numPartitions=1).selectExpr(
        f"explode({dates_expr}) AS full_date"
    )


def with_calendar_columns(df: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Add the date key, date names and numeric date parts of ``date_col``."""
    return df.withColumns(
        {"date_key": date_key(date_col), **date_names(date_col), **date_parts(date_col)}
    )


def fill_missing_days(
    daily: DataFrame, group_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Add a row of nulls for each missing day between a group's first and last date.

    ``daily`` must have at most one row per group and day, so the date range bounds the size of a window partition.
    """
    next_date = lead(date_col).over(Window.partitionBy(*group_cols).orderBy(date_col))
    spans = daily.withColumn("_until", coalesce(date_sub(next_date, 1), date_col))
    days = spans.withColumn("_day", explode(sequence(date_col, "_until")))
    is_original = col("_day") == col(date_col)
    values = [
        when(is_original, col(name)).alias(name)
        for name in daily.columns
        if name not in (*group_cols, date_col)
    ]
    return days.select(*group_cols, col("_day").alias(date_col), *values)
