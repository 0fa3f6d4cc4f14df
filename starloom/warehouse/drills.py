"""Failure simulations that test a refresh against real tables: a rejected strict load and an interrupted run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.functions.dates import Period
from starloom.operators.projection import project, union_with_label
from starloom.plans.scratch import scratch_folder
from starloom.sources.operational import SourceLike, open_source
from starloom.warehouse.publishing import (
    LoadRefused,
    Warehouse,
    audited,
    control_totals,
)
from starloom.warehouse.refresh import Refresh, load_strictly, refresh
from starloom.warehouse.schema import CALENDAR, TABLES

EARLIER_CALENDAR = Period.years(2005, 2025)


def full_refresh_strict(
    spark: SparkSession, source: SourceLike, calendar: Period = CALENDAR
) -> DataFrame:
    """Run strict loads of the valid rows and then all rows into an empty warehouse, and report each outcome.

    A single invalid row in any table fails a strict load, leaving the previously published tables visible.
    """
    snapshot = refresh(spark, source, calendar=calendar)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    tables_by_attempt = {
        1: snapshot.tables(),
        2: {spec.name: snapshot.offered(spec) for spec in TABLES},
    }
    return union_with_label(
        "attempt",
        {
            attempt: _attempt_strict_load(warehouse, tables)
            for attempt, tables in tables_by_attempt.items()
        },
    )


def _attempt_strict_load(
    warehouse: Warehouse, tables: dict[str, DataFrame]
) -> DataFrame:
    try:
        audits, published = load_strictly(warehouse, tables), True
    except LoadRefused as error:
        audits, published = error.audits, False

    count_columns = ("offered_rows", "null_rows", "domain_rows", "orphan_rows")
    return project(
        control_totals(warehouse.published().tables()),
        "table_name",
        **{column: audited(audits, column) for column in count_columns},
        published=lit(published),
        visible_rows="row_count",
    )


def full_refresh_restart(
    spark: SparkSession,
    source: SourceLike,
    earlier_calendar: Period = EARLIER_CALENDAR,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Interrupt a refresh between the two fact loads, resume it, and report the published totals at each phase."""
    tables = open_source(spark, source, verify=True)
    path = scratch_folder(spark, "warehouse")

    def get_published_totals() -> DataFrame:
        return control_totals(Warehouse(spark, path).published().tables()).drop(
            "amount"
        )

    Refresh(tables, Warehouse(spark, path), earlier_calendar).run()
    initial_totals = get_published_totals()

    interrupted_refresh = Refresh(tables, Warehouse(spark, path), calendar)
    interrupted_refresh.load_dimensions()
    interrupted_refresh.load_rentals()
    interrupted_totals = get_published_totals()

    Refresh(tables, Warehouse(spark, path), calendar, resume=True).run()
    return union_with_label(
        "phase",
        {
            "before": initial_totals,
            "stopped": interrupted_totals,
            "resumed": get_published_totals(),
        },
    )
