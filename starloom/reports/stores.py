"""Store and staff performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    desc,
    expr,
    map_from_entries,
    rank,
    struct,
)

from starloom.functions.values import to_money, zero_if_null, share_of_total, sum_money
from starloom.operators.aggregates import (
    bitmap_distinct_count,
    id_bitmap_bucket,
    id_bitmap_agg,
    summarize,
)
from starloom.operators.joins import enrich
from starloom.operators.projection import project, union_by_name
from starloom.sources.operational import SourceLike, open_source
from starloom.sources.views import rentals_with_copy, rentals_with_revenue

_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def store_performance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report inventory, rentals, customers and revenue for every store, grouping unmatched rows under a null store.

    A rental is attributed to the store that owns its copy, and a payment to the store of its rental. ``open_count``
    counts unreturned rentals, and ``customer_count`` counts distinct customers with a rental.
    """
    tables = open_source(spark, source)
    rental_stats = summarize(
        rentals_with_revenue(tables),
        ["store_id", id_bitmap_bucket("customer_id").alias("block")],
        rental_count=count("rental_date"),
        open_count=count("rental_date") - count("return_date"),
        customers=id_bitmap_agg("customer_id"),
        payment_count=F.sum("payment_count"),
        revenue=F.sum("revenue"),
    )
    copy_counts = summarize(tables.inventory, ["store_id"], copy_count=count("*"))
    store_ids = tables.stores.select("store_id")
    combined = enrich(
        union_by_name([rental_stats, copy_counts, store_ids]),
        store_ids,
        "store_id",
        {"listed": "store_id"},
    )

    sums = {
        name: F.sum(name)
        for name in (
            "copy_count",
            "rental_count",
            "open_count",
            "payment_count",
            "revenue",
        )
    }
    bucket_totals = summarize(
        combined,
        [col("listed").alias("store_id"), "block"],
        customers=bit_or("customers"),
        **sums,
    )
    return summarize(
        bucket_totals,
        ["store_id"],
        copy_count=zero_if_null(sums["copy_count"]),
        rental_count=zero_if_null(sums["rental_count"]),
        open_count=zero_if_null(sums["open_count"]),
        customer_count=bitmap_distinct_count("customers"),
        payment_count=zero_if_null(sums["payment_count"]),
        revenue=sum_money("revenue"),
    )


def staff_performance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank staff by revenue within each store, with their total and cross-store rental counts.

    Every staff member gets a row under the store that employs them. Ties share a rank, and ``store_share`` is
    null unless the net revenue of the store's staff is positive.
    """
    tables = open_source(spark, source)
    rental_counts = summarize(
        rentals_with_copy(tables),
        ["staff_id", col("store_id").alias("owner_id")],
        rentals=count("*"),
    )
    payment_totals = summarize(
        tables.payments, ["staff_id"], payments=count("*"), revenue=F.sum("amount")
    )
    activity = union_by_name([rental_counts, payment_totals])
    staff_totals = summarize(
        enrich(tables.staff, activity, "staff_id", activity.columns[1:]),
        ["staff_id", "store_id"],
        rental_count=zero_if_null(F.sum("rentals")),
        other_store_count=zero_if_null(
            expr("sum(rentals) FILTER (WHERE owner_id <> store_id)")
        ),
        payment_count=zero_if_null(F.sum("payments")),
        revenue=sum_money("revenue"),
    )
    store_window = Window.partitionBy("store_id")
    return staff_totals.withColumns(
        {
            "revenue_rank": rank().over(store_window.orderBy(desc("revenue"))),
            "store_share": share_of_total(
                "revenue", to_money(F.sum("revenue").over(store_window))
            ),
        }
    )


def store_traffic_by_hour(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each store's rentals by hour of day and weekday for shift planning, including hours with no rentals."""
    hour_of_week = expr("weekday(rental_date) * 24 + hour(rental_date) AS hour_of_week")
    hourly_counts = summarize(
        rentals_with_copy(open_source(spark, source)),
        ["store_id", hour_of_week],
        rentals=count("*"),
    )
    # The map has at most 168 entries, one per hour of the week.
    count_maps = summarize(
        hourly_counts,
        ["store_id"],
        week=map_from_entries(collect_list(struct("hour_of_week", "rentals"))),
    )
    store_hours = count_maps.withColumn("hour_of_day", expr("explode(sequence(0, 23))"))
    weekday_cols = {
        day: expr(f"coalesce(week[{24 * i} + hour_of_day], 0)")
        for i, day in enumerate(_WEEKDAYS)
    }
    return project(store_hours, "store_id", "hour_of_day", **weekday_cols)
