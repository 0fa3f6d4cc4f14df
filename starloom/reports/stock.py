"""Inventory utilization and allocation reports.

A rental covers the half-open interval [checkout, return). The interval is unbounded while the rental is open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    nullifzero,
    row_number,
)

from starloom.functions.dates import (
    Period,
    date_literal,
    elapsed_seconds,
    seconds_to_hours,
)
from starloom.functions.values import zero_if_null
from starloom.operators.aggregates import summarize, summarize_for_lookup
from starloom.operators.intervals import (
    concurrency_changes,
    seconds_at_concurrency,
    clip_to_period,
    remove_overlaps,
)
from starloom.operators.joins import enrich
from starloom.operators.projection import project, union_by_name
from starloom.reports.periods import REPORT_YEAR, SNAPSHOT_PERIOD
from starloom.sources.operational import Source, SourceLike, open_source

_SHELF = ["film_id", "store_id"]


def _get_rental_intervals(source: Source, period: Period) -> DataFrame:
    """Return each copy's rental intervals, clipped to ``period`` and with overlaps removed."""
    return remove_overlaps(
        clip_to_period(source.rentals, "rental_date", "return_date", period),
        ["inventory_id"],
        "rental_id",
    )


def copy_utilization(
    spark: SparkSession, source: SourceLike, period: Period = REPORT_YEAR
) -> DataFrame:
    """Report the fraction of the period each copy was rented out and its last rental date, to find idle inventory.

    Overlapping time is counted once, and rentals that started earlier are clipped to the period. ``rental_count``
    counts checkouts in the period, and ``last_rented`` is the latest checkout before the period ends.
    """
    tables = open_source(spark, source)
    durations = project(
        _get_rental_intervals(tables, period),
        "inventory_id",
        seconds=elapsed_seconds("start", "end"),
    )
    checkouts = tables.rentals.filter(col("rental_date") < period.end).select(
        "inventory_id", "rental_date"
    )
    usage = summarize(
        union_by_name([durations, checkouts]),
        ["inventory_id"],
        rentals=count_if(col("rental_date") >= period.start),
        hours=seconds_to_hours(F.sum("seconds")),
        last_rented=F.max("rental_date"),
    )
    return project(
        tables.inventory.join(usage, "inventory_id", "left"),
        "inventory_id",
        *_SHELF,
        rental_count=zero_if_null("rentals"),
        hours_out=zero_if_null("hours"),
        utilization=zero_if_null("hours") / (24 * period.day_count),
        last_rented="last_rented",
    )


def shelf_stockouts(
    spark: SparkSession, source: SourceLike, period: Period = REPORT_YEAR
) -> DataFrame:
    """Report the peak number of copies rented out, stockout hours and stockout count per film and store.

    Only time within the period is counted. A stockout continues if a copy is rented again the instant it is returned.
    """
    tables = open_source(spark, source)
    copy_counts = summarize_for_lookup(tables.inventory, _SHELF, copy_count=count("*"))
    changes = concurrency_changes(
        _get_rental_intervals(tables, period).join(tables.inventory, "inventory_id"),
        _SHELF,
    )
    return summarize(
        union_by_name([changes.join(copy_counts, _SHELF), copy_counts]),
        [*_SHELF, "copy_count"],
        peak_out=zero_if_null(F.max("after")),
        stockout_hours=seconds_to_hours(
            seconds_at_concurrency(col("copy_count"), period.start)
        ),
        stockout_count=expr("count_if(after = copy_count)"),
    )


def copies_out_daily(
    spark: SparkSession, source: SourceLike, period: Period = SNAPSHOT_PERIOD
) -> DataFrame:
    """Build a daily snapshot of checkouts, returns and end-of-day open rentals for each store in ``stores``."""
    tables = open_source(spark, source)
    # Use two events per rental instead of a row per day. A rental returned before its checkout never counts as open.
    delta_sql = "int(coalesce(return_date >= rental_date, true))"
    events = tables.rentals.join(tables.inventory, "inventory_id").selectExpr(
        "store_id",
        f"stack(2, date(rental_date), 1, 0, {delta_sql}, date(return_date), 0, 1, -{delta_sql})"
        " AS (snapshot_day, checkouts, returns, step)",
    )
    measure_cols = ("checkouts", "returns", "step")
    daily_totals = summarize(
        events.filter(col("snapshot_day") <= date_literal(period.last_day)),
        ["store_id", "snapshot_day"],
        **{name: F.sum(name) for name in measure_cols},
    )
    date_spine = project(
        tables.stores, "store_id", snapshot_day=explode(period.days), reported=lit(True)
    )
    store_days = date_spine.join(daily_totals, ["store_id", "snapshot_day"], "full")
    open_count = F.sum("step").over(
        Window.partitionBy("store_id").orderBy("snapshot_day")
    )
    return project(
        store_days.withColumn("out", open_count).filter("reported"),
        "store_id",
        "snapshot_day",
        checkout_count=zero_if_null("checkouts"),
        return_count=zero_if_null("returns"),
        out_count=zero_if_null("out"),
    )


def stock_rebalancing(
    spark: SparkSession, source: SourceLike, period: Period = REPORT_YEAR
) -> DataFrame:
    """Allocate each film's copies across stores in proportion to rentals, using the largest remainder method.

    Only stores that stock the film are included, and ties are broken by the lower store id. A film with no rentals
    in the period keeps its current allocation. ``copies_to_move`` sums to 0 for each film.
    """
    tables = open_source(spark, source)
    demand = summarize(
        tables.rentals.filter(period.contains("rental_date")),
        ["inventory_id"],
        rentals=count("*"),
    )
    film_store_counts = summarize(
        enrich(tables.inventory, demand, "inventory_id", "rentals"),
        _SHELF,
        copy_count=count("*"),
        rental_count=zero_if_null(F.sum("rentals")),
    )
    film_window = Window.partitionBy("film_id")
    with_totals = film_store_counts.withColumns(
        {
            "copies": F.sum("copy_count").over(film_window),
            "rentals": nullifzero(F.sum("rental_count").over(film_window)),
        }
    )
    numerator = "CAST(copies AS DECIMAL(19,0)) * rental_count"
    quotas = with_totals.withColumns(
        {
            "whole": expr(f"({numerator}) div rentals"),
            "remainder": expr(f"({numerator}) % rentals"),
        }
    )

    unallocated = col("copies") - F.sum("whole").over(film_window)
    gets_extra_copy = (
        row_number().over(film_window.orderBy(desc("remainder"), "store_id"))
        <= unallocated
    )
    target_count = coalesce(col("whole") + gets_extra_copy.cast("int"), "copy_count")
    allocations = project(
        quotas, *_SHELF, "copy_count", "rental_count", target_count=target_count
    )
    return allocations.withColumn("copies_to_move", expr("target_count - copy_count"))
