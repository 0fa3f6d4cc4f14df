"""Consistency checks for rentals and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, floor, struct

from starloom.functions.dates import elapsed_seconds
from starloom.functions.values import to_money, sum_money
from starloom.operators.aggregates import repartition_for_aggregation, summarize
from starloom.operators.intervals import find_overlapping_pairs
from starloom.operators.projection import project, union_by_name
from starloom.operators.running import lag, with_running_measures
from starloom.sources.operational import SourceLike, open_source
from starloom.sources.views import rentals_with_film


def duplicate_payments(
    spark: SparkSession, source: SourceLike, max_gap_seconds: int = 60
) -> DataFrame:
    """Find payments resubmitted within ``max_gap_seconds`` with the same customer, staff member, rental and amount.

    Each duplicate is returned with the previous matching payment, which may itself be a duplicate. The original
    payment is never reported as a duplicate.
    """
    payments = open_source(spark, source).payments.drop("last_update")
    with_previous = with_running_measures(
        payments,
        {"before": lag(struct("payment_id", "payment_date"))},
        partition_by=["customer_id", "staff_id", "rental_id", "amount"],
        order_by=["payment_date", "payment_id"],
    )
    gap_seconds = elapsed_seconds("before.payment_date", "payment_date")
    return project(
        with_previous.filter(gap_seconds <= max_gap_seconds),
        "payment_id",
        previous_payment_id="before.payment_id",
        customer_id="customer_id",
        amount=to_money("amount"),
        gap_seconds=floor(gap_seconds).cast("int"),
    )


def overlapping_rentals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find pairs of rentals of the same inventory item that overlap in time.

    Rental intervals exclude the return time, and open rentals have no upper bound. Each pair is returned once, lower
    ID first, with the start and end of the overlap. A pair with the same customer is probably a duplicate entry.
    """
    rentals = open_source(spark, source).rentals
    intervals = project(
        rentals,
        "rental_id",
        "inventory_id",
        "customer_id",
        start="rental_date",
        end="return_date",
    )
    return find_overlapping_pairs(intervals, "inventory_id", "rental_id").selectExpr(
        "least(rental_id, later_rental_id) AS rental_id",
        "greatest(rental_id, later_rental_id) AS other_rental_id",
        "inventory_id",
        "later_start AS overlap_start",
        "least(end, later_end) AS overlap_end",
        "customer_id = later_customer_id AS same_customer",
    )


def rental_billing_status(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile each rental's payments against the film's rental rate.

    The status is 'unpaid', 'unpriced', 'short', 'exact' or 'above'. ``paid`` includes refunds and duplicates.
    Payments made by someone other than the renter and payments dated before checkout are also counted separately.
    """
    tables = open_source(spark, source)
    checkouts = project(
        tables.rentals, "rental_id", "rental_date", renter_id="customer_id"
    )
    rental_payments = project(
        tables.payments.join(checkouts, "rental_id"),
        "rental_id",
        "amount",
        by_other=expr("customer_id <> renter_id"),
        early=expr("payment_date < rental_date"),
    )
    # Use a union to handle skew: an outer join from rentals cannot split one rental's payments across tasks.
    rental_rates = rentals_with_film(tables, "rental_rate").select(
        "rental_id", "rental_rate"
    )
    inputs_with_counts = [
        (rental_rates, tables.rentals.count()),
        (rental_payments, tables.payments.count()),
    ]
    totals = summarize(
        union_by_name(
            repartition_for_aggregation(df, ["rental_id"], row_count)
            for df, row_count in inputs_with_counts
        ),
        ["rental_id"],
        rental_rate=F.max("rental_rate"),
        payment_count=count("amount"),
        paid=sum_money("amount"),
        other_payer_count=count_if("by_other"),
        early_count=count_if("early"),
    )
    status_sql = """
        CASE WHEN payment_count = 0 THEN 'unpaid'
             WHEN rental_rate IS NULL THEN 'unpriced'
             WHEN paid < rental_rate THEN 'short'
             WHEN paid = rental_rate THEN 'exact'
             ELSE 'above' END"""
    return totals.withColumn("status", expr(status_sql))
