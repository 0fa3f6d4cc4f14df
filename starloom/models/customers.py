"""Customer churn prediction and segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    datediff,
    expr,
    lit,
    when,
)

from starloom.functions.dates import date_literal, day_of
from starloom.models.learning import with_cluster, with_probability
from starloom.operators.aggregates import summarize
from starloom.operators.projection import union_with_label
from starloom.plans.scratch import materialize
from starloom.reports.customers import customer_measures
from starloom.reports.periods import REPORT_DAY
from starloom.sources.operational import SourceLike, open_source
from starloom.warehouse.schema import CALENDAR

_ACTIVE_MONTHS = 12
_HORIZON_MONTHS = 6

# The last feature is the expected number of visits since the latest one, given the customer's historical visit rate.
_CHURN_FEATURES = (
    "log1p(recent_visits)",
    "log1p(quarter_rentals)",
    "idle_days",
    "log1p(idle_days)",
    "log1p(known_days)",
    "log1p(idle_days * visits / (known_days - idle_days + 30))",
)

_SEGMENT_FEATURES = (
    "log1p(recency_days)",
    "log1p(rental_count)",
    "log1p(greatest(spent, 0))",
)


def customer_churn_model(
    spark: SparkSession, source: SourceLike, cutoff: date = date(2026, 7, 1)
) -> DataFrame:
    """Return the churn probability and actual outcome for each customer active in the year before the cutoff.

    Churn means no rentals in the six months from the cutoff. The model is trained on a snapshot from six months
    earlier, whose labels are fully observed by the cutoff.
    """
    rentals = open_source(spark, source).rentals
    visits = summarize(
        rentals,
        ["customer_id", day_of("rental_date").alias("day")],
        rentals=F.count("*"),
    )
    cutoff_date = date_literal(cutoff)
    snapshot_dates = {
        "training": add_months(cutoff_date, -_HORIZON_MONTHS),
        "scoring": cutoff_date,
    }
    snapshots = materialize(
        union_with_label(
            "role",
            {
                role: build_churn_snapshot(visits, day)
                for role, day in snapshot_dates.items()
            },
        )
    )
    predictions = with_probability(
        snapshots.filter("role = 'scoring'"),
        snapshots.filter("role = 'training'"),
        _CHURN_FEATURES,
        "churned",
    )
    return predictions.select("customer_id", "recent_rentals", "churned", "probability")


def build_churn_snapshot(visits: DataFrame, as_of: Column) -> DataFrame:
    """Build features for recently active customers from data before ``as_of``; only ``churned`` uses later data."""
    day = col("day")

    def in_month_range(start: int, end: int) -> Column:
        return (day >= add_months(as_of, start)) & (day < add_months(as_of, end))

    # Dates before the warehouse calendar come from a POS terminal with a reset clock and must not inflate tenure.
    is_valid_day = (day >= date_literal(CALENDAR.first_day)) | in_month_range(
        -_ACTIVE_MONTHS, 0
    )
    past_day = when(is_valid_day & (day < as_of), day)
    return summarize(
        visits,
        ["customer_id"],
        recent_rentals=F.sum(when(in_month_range(-_ACTIVE_MONTHS, 0), col("rentals"))),
        recent_visits=count_if(in_month_range(-_ACTIVE_MONTHS, 0)),
        quarter_rentals=F.sum(when(in_month_range(-3, 0), col("rentals")).otherwise(0)),
        visits=F.count(past_day),
        idle_days=datediff(as_of, F.max(past_day)),
        known_days=datediff(as_of, F.min(past_day)),
        churned=(count_if(in_month_range(0, _HORIZON_MONTHS)) == 0).cast("int"),
    ).filter("recent_rentals > 0")


def customer_segments(
    spark: SparkSession, source: SourceLike, count: int = 5, as_of: date = REPORT_DAY
) -> DataFrame:
    """Segment customers with k-means on standardized, log-transformed recency, frequency and monetary value (RFM).

    The segments are numbered from 1, in no particular order.
    """
    customers = materialize(customer_measures(open_source(spark, source), as_of))
    stats = customers.selectExpr(
        *(
            f"struct(avg({feature}), stddev_pop({feature}))"
            for feature in _SEGMENT_FEATURES
        )
    ).first()
    scaled_features = [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_SEGMENT_FEATURES, stats)
    ]
    return with_cluster(customers, "segment", array(*scaled_features), count)
