"""Incremental extension of the stored date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, year

from starloom.functions.dates import Period
from starloom.operators.calendar import date_series_for_years, with_calendar_columns
from starloom.operators.projection import project, union_by_name
from starloom.plans.scratch import scratch_folder
from starloom.sources.operational import Source, SourceLike, open_source
from starloom.sources.tables import StoredTable
from starloom.warehouse.dimensions import build_date_dimension
from starloom.warehouse.schema import CALENDAR


def extend_calendar(calendar: StoredTable, source: Source) -> None:
    """Append missing dates so that the calendar covers every rental, return and payment, in whole years."""
    existing_df = calendar.read()
    date_cols = ("rental_date", "return_date")
    year_ranges_df = union_by_name(
        [
            project(existing_df, first="year", last="year"),
            project(
                source.rentals,
                first=year(least(*date_cols)),
                last=year(greatest(*date_cols)),
            ),
            project(
                source.payments, first=year("payment_date"), last=year("payment_date")
            ),
        ]
    )
    min_year, max_year = year_ranges_df.agg(F.min("first"), F.max("last")).first()
    missing_df = date_series_for_years(calendar.spark, min_year, max_year).join(
        existing_df, "full_date", "left_anti"
    )
    calendar.append(with_calendar_columns(missing_df))


def calendar_extend(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Extend the stored calendar so that facts outside its range can be loaded; ``added`` flags the new dates."""
    calendar_table = StoredTable(spark, target or scratch_folder(spark, "calendar"))
    if not calendar_table.exists:
        calendar_table.append(build_date_dimension(spark, calendar))
    extend_calendar(calendar_table, open_source(spark, source))
    return calendar_table.read().withColumn("added", ~calendar.contains("full_date"))
