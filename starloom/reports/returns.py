"""Rental return reports. Days out is the number of complete 24-hour periods since checkout."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    least,
    product,
    when,
)

from starloom.functions.dates import elapsed_days, timestamp_ntz_literal, period_start
from starloom.functions.values import zero_if_null, safe_divide
from starloom.operators.aggregates import summarize
from starloom.operators.joins import enrich
from starloom.operators.projection import project
from starloom.reports.periods import REPORT_DAY
from starloom.sources.operational import SourceLike, open_source
from starloom.sources.views import rentals_of_listed_films, rentals_with_film


def return_timeliness(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count open, returned and late rentals per store and checkout month. Only returned rentals can be late.

    A rental is late if its days out exceed the film's ``rental_duration``, and ``days_late`` sums the excess.
    ``late_rate`` is the fraction of returned rentals that were late.
    """
    rentals = rentals_with_film(open_source(spark, source), "rental_duration")
    excess_days = elapsed_days("rental_date", "return_date") - col("rental_duration")
    monthly_stats = summarize(
        rentals.withColumn("days_late", when(excess_days > 0, excess_days)),
        ["store_id", period_start("rental_date", "month").alias("month_start")],
        rental_count=count("*"),
        open_count=count_if(isnull("return_date")),
        returned_count=count("return_date"),
        late_count=count("days_late"),
        days_late=zero_if_null(F.sum("days_late")),
    )
    return monthly_stats.withColumn(
        "late_rate", safe_divide("late_count", "returned_count")
    )


def overdue_rentals(
    spark: SparkSession, source: SourceLike, as_of: date = REPORT_DAY
) -> DataFrame:
    """List overdue open rentals, which the late flag does not cover, with customer email and replacement cost.

    Rentals are evaluated at the start of ``as_of``, so those returned later still count as open. Rentals of unknown
    films have no ``rental_duration`` and are excluded.
    """
    tables = open_source(spark, source)
    as_of_ts = timestamp_ntz_literal(as_of)
    is_open = (col("rental_date") < as_of_ts) & (
        isnull("return_date") | (col("return_date") > as_of_ts)
    )
    # Few rentals are open, so join films to the filtered rentals instead of adding a title to every inventory row.
    open_rentals = (
        tables.rentals.filter(is_open)
        .join(tables.inventory, "inventory_id")
        .join(tables.films, "film_id")
    )
    with_days_overdue = open_rentals.withColumn(
        "days_overdue", elapsed_days("rental_date", as_of_ts) - col("rental_duration")
    )
    return enrich(
        with_days_overdue.filter("days_overdue >= 1"),
        tables.customers,
        "customer_id",
        "email",
    ).selectExpr(
        "rental_id",
        "customer_id",
        "coalesce(email, '') AS email",
        "store_id",
        "title",
        "days_overdue",
        """CASE WHEN days_overdue <= 7 THEN '1-7'
                WHEN days_overdue <= 30 THEN '8-30'
                WHEN days_overdue <= 90 THEN '31-90'
                ELSE '91+' END AS age_band""",
        "replacement_cost",
    )


def rental_duration_percentiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the exact median, p90 and p99 of days out for each film, to help review its ``rental_duration``.

    Percentiles are derived from a histogram of days out, which avoids collecting or sorting a film's rentals.
    """
    tables = open_source(spark, source)
    rentals = tables.rentals.filter("return_date IS NOT NULL").join(
        tables.inventory, "inventory_id"
    )
    days = elapsed_days("rental_date", "return_date").alias("days")
    histogram = summarize(rentals, ["film_id", days], rentals=count("*"))
    film_window = Window.partitionBy("film_id")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("rentals").over(film_window.orderBy("days")),
            "returned": F.sum("rentals").over(film_window),
        }
    )
    percentiles = {
        name: expr(f"min(days) FILTER (WHERE reached * 100 >= returned * {percent})")
        for name, percent in {"median_days": 50, "p90_days": 90, "p99_days": 99}.items()
    }
    film_percentiles = summarize(
        cumulative, ["film_id"], returned_count=F.sum("rentals"), **percentiles
    )
    return tables.films.select("film_id", "rental_duration").join(
        film_percentiles, "film_id"
    )


def return_survival_curve(
    spark: SparkSession, source: SourceLike, as_of: date = REPORT_DAY
) -> DataFrame:
    """Estimate the fraction of rentals still open after each number of days, per ``rental_duration``.

    Uses the Kaplan-Meier estimator (Kaplan and Meier, 1958). Open rentals are right-censored: they count as at risk
    for their observed duration instead of being dropped or treated as returned.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    rentals = rentals_of_listed_films(open_source(spark, source), "rental_duration")
    observed = rentals.filter(col("rental_date") < as_of_ts).filter(
        "return_date IS NULL OR return_date >= rental_date"
    )
    histogram = summarize(
        observed,
        [
            "rental_duration",
            elapsed_days("rental_date", least("return_date", as_of_ts)).alias(
                "days_out"
            ),
        ],
        rentals=count("*"),
        returned_count=count_if(col("return_date") <= as_of_ts),
    )
    duration_window = Window.partitionBy("rental_duration")
    risk_table = histogram.withColumn(
        "at_risk", F.sum("rentals").over(duration_window.orderBy(desc("days_out")))
    )
    return project(
        risk_table,
        "rental_duration",
        "days_out",
        "at_risk",
        "returned_count",
        open_count=expr("rentals - returned_count"),
        share_still_out=product(expr("1 - returned_count / at_risk")).over(
            duration_window.orderBy("days_out")
        ),
    )
