"""Late-return prediction at checkout time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from starloom.functions.dates import day_of, timestamp_ntz_literal
from starloom.functions.values import zero_if_null
from starloom.models.learning import with_probability
from starloom.operators.aggregates import summarize
from starloom.operators.projection import project
from starloom.plans.scratch import materialize
from starloom.sources.operational import Source, SourceLike, open_source
from starloom.sources.views import rentals_of_listed_films
from starloom.warehouse.facts import late_return_flag, rental_time_columns

# The smoothing constants shrink the features of customers with few returns towards typical values.
_FEATURES = (
    "ln((past_late + 0.5) / (past_returns - past_late + 2))",
    "past_stretch / (past_returns + 3)",
    "1 / (past_returns + 1)",
    "rental_duration",
    "int(weekday(rental_date) >= 4)",
)


def late_return_model(
    spark: SparkSession, source: SourceLike, cutoff: date = date(2026, 1, 1)
) -> DataFrame:
    """Predict late returns: train on rentals completed before the cutoff and score those started on or after it.

    ``probability`` uses only features available at checkout: the customer's return history, the film's allowed
    rental duration and the weekday. ``is_late_return`` is the actual outcome.
    """
    rentals = materialize(
        _with_return_history(_returned_rentals(open_source(spark, source)))
    )
    train_df = rentals.filter(col("known_at") < timestamp_ntz_literal(cutoff))
    scoring_df = rentals.filter(col("rental_date") >= timestamp_ntz_literal(cutoff))
    predictions = with_probability(scoring_df, train_df, _FEATURES, "is_late_return")
    return predictions.select("rental_id", "is_late_return", "probability")


def _returned_rentals(source: Source) -> DataFrame:
    """Select the returned rentals and their outcomes.

    ``stretch`` is the log ratio of actual to allowed days; it also distinguishes early returns from last-minute ones.
    """
    rentals = rentals_of_listed_films(source, "rental_duration").filter(
        "return_date IS NOT NULL"
    )
    return project(
        rentals.withColumns(rental_time_columns()),
        "rental_id",
        "customer_id",
        "rental_date",
        "rental_duration",
        known_at=greatest("rental_date", "return_date"),
        is_late_return=late_return_flag(),
        stretch=expr(
            "log1p(greatest(rental_duration_days, 0)) - log1p(greatest(rental_duration, 0))"
        ),
    )


def _with_return_history(rentals: DataFrame) -> DataFrame:
    """Add running totals of the customer's outcomes known before the checkout day, which excludes the rental's own.

    Outcomes are pre-aggregated by day, so each customer's window partition has at most one row per calendar day.
    """
    checkouts = rentals.withColumn("day", day_of("rental_date"))
    # The second event is all zeros; it only ensures that the checkout day has a row to join to.
    events_expr = "stack(2, date(known_at), 1, is_late_return, stretch, day, 0, 0, 0D) AS (day, returns, late, stretch)"
    sums = {name: F.sum(name) for name in ("returns", "late", "stretch")}
    daily_totals = summarize(
        checkouts.selectExpr("customer_id", events_expr), ["customer_id", "day"], **sums
    )

    prior_days_window = (
        Window.partitionBy("customer_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        f"past_{name}": zero_if_null(total.over(prior_days_window))
        for name, total in sums.items()
    }
    return checkouts.join(
        project(daily_totals, "customer_id", "day", **running_totals),
        ["customer_id", "day"],
    )
