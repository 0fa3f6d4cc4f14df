"""Daily revenue forecasts per store, over a horizon of a few weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    least,
    lit,
    median,
    pmod,
    weekday,
    when,
)

from starloom.functions.dates import Period, date_literal, day_of
from starloom.functions.values import to_money, zero_if_null, safe_divide
from starloom.operators.aggregates import summarize
from starloom.operators.joins import enrich
from starloom.operators.projection import project
from starloom.plans.scratch import materialize
from starloom.sources.operational import SourceLike, open_source
from starloom.sources.views import payments_with_copy

FORECAST_PERIOD = Period(date(2026, 12, 1), date(2026, 12, 28))

_LEVEL_DAYS = 8 * 7
_SHARE_DAYS = 26 * 7
_YEAR_DAYS = 52 * 7
_SEASONAL_FACTOR_BOUNDS = (0.5, 2.0)


def store_revenue_forecast(
    spark: SparkSession, source: SourceLike, period: Period = FORECAST_PERIOD
) -> DataFrame:
    """Forecast each listed store's daily revenue for the period from earlier payments, alongside the actual revenue.

    A single store's daily revenue is too noisy to model directly. The forecast is therefore the recent chain-wide
    revenue for that weekday, times a seasonal factor from prior years, times the store's share of chain revenue.
    The first two use medians to be robust to demand spikes and mistyped amounts.
    """
    tables = open_source(spark, source)
    payments = (
        payments_with_copy(tables)
        .filter(col("payment_date") < period.end)
        .filter("store_id IS NOT NULL")
    )
    daily = materialize(
        summarize(
            payments,
            ["store_id", day_of("payment_date").alias("forecast_day")],
            revenue=F.sum("amount"),
        )
    )
    days_ago = datediff(date_literal(period.first_day), "forecast_day")
    history = daily.withColumns(
        {"days_ago": days_ago, "weekday": weekday("forecast_day")}
    ).filter("days_ago > 0")
    chain_revenue = summarize(
        history, ["days_ago", "weekday"], revenue=F.sum("revenue").cast("double")
    )

    weekday_levels = summarize(
        chain_revenue.filter(f"days_ago <= {_LEVEL_DAYS}"),
        ["weekday"],
        level=median("revenue"),
    )
    recent_history = history.filter(f"days_ago <= {_SHARE_DAYS}")
    store_revenue = summarize(recent_history, ["store_id"], takings=F.sum("revenue"))

    days = project(tables.stores, "store_id", forecast_day=explode(period.days))
    days = enrich(
        days.withColumn("weekday", weekday("forecast_day")),
        weekday_levels,
        "weekday",
        "level",
    )
    days = enrich(
        enrich(days, store_revenue, "store_id", "takings"),
        daily,
        ["store_id", "forecast_day"],
        "revenue",
    )
    store_share = safe_divide("takings", recent_history.agg(F.sum("revenue")).scalar())
    forecast = (
        col("level")
        * _compute_seasonal_factor(chain_revenue, period).scalar()
        * store_share
    )
    return project(
        days,
        "store_id",
        "forecast_day",
        revenue=to_money("revenue"),
        forecast=greatest(zero_if_null(forecast), lit(0.0)),
    )


def _compute_seasonal_factor(chain_revenue: DataFrame, period: Period) -> DataFrame:
    """Compute the ratio of median revenue in the same period of prior years to that of the preceding weeks.

    Returns a single value clamped to ``_SEASONAL_FACTOR_BOUNDS``, or 1 if there is no such history.
    """
    revenue = col("revenue")
    day_of_season = pmod(-col("days_ago"), _YEAR_DAYS)
    in_season = day_of_season < period.day_count
    in_baseline = (day_of_season >= _YEAR_DAYS - _LEVEL_DAYS) & (
        col("days_ago") > _YEAR_DAYS
    )
    ratio = safe_divide(
        median(when(in_season, revenue)), median(when(in_baseline, revenue))
    )
    low, high = map(lit, _SEASONAL_FACTOR_BOUNDS)
    return chain_revenue.agg(least(greatest(coalesce(ratio, lit(1.0)), low), high))
