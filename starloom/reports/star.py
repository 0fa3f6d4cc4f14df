"""Reports that query only the published star schema, including its fallback keys and per-category duplicate rows.

Each report reads the warehouse at the ``warehouse`` path, or first builds one from the source if no path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    when,
)

from starloom.functions.dates import Period
from starloom.functions.values import to_money, zero_if_null, safe_divide, sum_money
from starloom.operators.aggregates import (
    bitmap_distinct_count,
    id_bitmap_bucket,
    id_bitmap_agg,
    summarize,
)
from starloom.operators.joins import enrich
from starloom.operators.projection import union_by_name
from starloom.operators.running import total, with_running_measures
from starloom.plans.scratch import materialize, scratch_folder
from starloom.reports.periods import ALL_TIME, REPORT_SEASON
from starloom.sources.operational import SourceLike
from starloom.warehouse.refresh import published_or_refreshed
from starloom.warehouse.schema import DIM_FILM, DIM_STORE, FACT_PAYMENT, FACT_RENTAL

_EXPORTED_COLUMNS = (
    "rental_key",
    "rental_id",
    "customer_id",
    "customer_country",
    "title",
    "category_name",
    "store_id",
    "store_city",
    "staff_id",
    "rental_day",
    "rental_weekday",
    "return_day",
    "last_payment_day",
    "is_late_return",
    "paid",
)


def star_revenue_report(
    spark: SparkSession,
    source: SourceLike,
    warehouse: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Aggregate total revenue, late-rental revenue and distinct customers by quarter, store and category.

    Payments without a published rental have a null store and category, so revenue reconciles with the fact table
    total for ``period``.
    """
    load = published_or_refreshed(spark, source, warehouse)
    tables = {**load.tables(), FACT_PAYMENT.name: load.table(FACT_PAYMENT, period)}
    rentals = enrich(
        tables["fact_rental"], tables["dim_store"], "store_key", "store_id"
    )
    rentals = enrich(rentals, tables["dim_film"], "film_key", "category_name")
    payments = enrich(
        tables["fact_payment"],
        rentals,
        "rental_key",
        ["store_id", "category_name", "is_late_return"],
    )
    payments = enrich(
        payments,
        tables["dim_date"],
        {"payment_date_key": "date_key"},
        ["year", "quarter"],
    )

    group_cols = ["year", "quarter", "store_id", "category_name"]
    bucket_totals = summarize(
        payments,
        [*group_cols, id_bitmap_bucket("customer_key")],
        rows=count("*"),
        revenue=F.sum("amount"),
        late_revenue=expr("sum(amount) FILTER (WHERE is_late_return = 1)"),
        customers=id_bitmap_agg("customer_key"),
    )
    return summarize(
        bucket_totals,
        group_cols,
        payment_rows=F.sum("rows"),
        revenue=sum_money("revenue"),
        late_revenue=sum_money("late_revenue"),
        customer_count=bitmap_distinct_count("customers"),
    )


def star_store_report(
    spark: SparkSession,
    source: SourceLike,
    warehouse: str | None = None,
    period: Period = REPORT_SEASON,
) -> DataFrame:
    """Report each store's rentals, customers, late rate and revenue for ``period``, with a prior-year comparison.

    Per-category duplicates are counted once. ``returning_count`` counts customers who rented at the store in both
    periods. Payments with no matching published rental are grouped under a null store.
    """
    load = published_or_refreshed(spark, source, warehouse)
    periods = (period, period.year_earlier())
    in_current, in_prior = (
        col("rental_date_key").between(*p.date_keys) for p in periods
    )
    is_returned = in_current & isnotnull("return_date_key")
    customer_stats = summarize(
        load.table(FACT_RENTAL, *periods).dropDuplicates(["rental_id"]),
        ["store_key", "customer_key"],
        rentals=count_if(in_current),
        prior=count_if(in_prior),
        returned=count_if(is_returned),
        late=count_if(is_returned & (col("is_late_return") == 1)),
    )
    payments = enrich(
        load.table(FACT_PAYMENT, *periods),
        load.table(FACT_RENTAL),
        "rental_key",
        "store_key",
    )
    payments = summarize(
        payments,
        ["payment_id", "payment_date_key", "amount"],
        store_key=F.max("store_key"),
    )
    date_key = col("payment_date_key")
    current_amount, prior_amount = (
        when(date_key.between(*p.date_keys), col("amount")) for p in periods
    )
    totals = summarize(
        union_by_name([load.table(DIM_STORE), customer_stats, payments]),
        ["store_key"],
        rental_count=zero_if_null(F.sum("rentals")),
        customer_count=expr("count_if(rentals > 0)"),
        returning_count=expr("count_if(rentals > 0 AND prior > 0)"),
        late_rate=safe_divide(F.sum("late"), F.sum("returned")),
        revenue=sum_money(current_amount),
        prior_rental_count=zero_if_null(F.sum("prior")),
        prior_revenue=sum_money(prior_amount),
    )
    store_cols = ["store_id", "manager_name", "city"]
    return enrich(totals, load.table(DIM_STORE), "store_key", store_cols).select(
        *store_cols, *totals.columns[1:]
    )


def star_film_report(
    spark: SparkSession,
    source: SourceLike,
    warehouse: str | None = None,
    period: Period = REPORT_SEASON,
) -> DataFrame:
    """Report each film's rentals, revenue and revenue rank per category for ``period``, including unrented films.

    A film is counted in full in each of its categories. Duplicate film-category links are counted once.
    """
    load = published_or_refreshed(spark, source, warehouse)
    grain = ["film_id", "category_name"]
    films = load.table(DIM_FILM)
    film_keys = films.select("film_key", *grain)
    rentals = (
        load.table(FACT_RENTAL, period)
        .join(film_keys, "film_key")
        .dropDuplicates([*grain, "rental_id"])
    )
    rental_stats = summarize(
        rentals,
        grain,
        rental_count=count("*"),
        store_count=count_distinct("store_key"),
        late_count=expr("count_if(is_late_return = 1)"),
        mean_days_out=avg("rental_duration_days"),
    )
    rental_keys = load.table(FACT_RENTAL).select("rental_key", "film_key")
    payments = (
        load.table(FACT_PAYMENT, period)
        .join(rental_keys, "rental_key")
        .join(film_keys, "film_key")
    )
    revenue = summarize(
        payments.dropDuplicates([*grain, "payment_id"]), grain, revenue=F.sum("amount")
    )

    report = (
        summarize(films, grain, title=F.max("title"))
        .join(rental_stats, grain, "left")
        .join(revenue, grain, "left")
    )
    report = report.fillna(0, ["rental_count", "store_count", "late_count"]).withColumn(
        "revenue", to_money("revenue")
    )
    report = materialize(report)
    film_counts = summarize(
        report, ["category_name", "revenue"], films=count("*")
    ).withColumn("fall", -col("revenue"))
    film_counts = with_running_measures(
        film_counts,
        {"through": total("films")},
        partition_by=["category_name"],
        order_by=["fall"],
    )
    ranks = film_counts.selectExpr(
        "category_name", "revenue", "through - films + 1 AS category_rank"
    )
    return report.join(ranks, ["category_name", "revenue"]).select(
        *report.columns, "category_rank"
    )


def rental_wide_export(
    spark: SparkSession,
    source: SourceLike,
    warehouse: str | None = None,
    target: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Export the star schema as one denormalized row per rental in ``period``, for tools that cannot join.

    ``target`` must not exist yet. The output is a plain Parquet dataset partitioned by rental year.
    """
    load = published_or_refreshed(spark, source, warehouse)
    tables = {**load.tables(), FACT_RENTAL.name: load.table(FACT_RENTAL, period)}
    dim_date = tables["dim_date"]
    payment_totals = summarize(
        tables["fact_payment"],
        ["rental_key"],
        paid=F.sum("amount"),
        last_paid=F.max("payment_date_key"),
    )

    # Run the joins that may shuffle first, while the rows are still narrow.
    wide_df = enrich(
        tables["fact_rental"], payment_totals, "rental_key", ["paid", "last_paid"]
    )
    customer_cols = {"customer_id": "customer_id", "customer_country": "country"}
    wide_df = enrich(wide_df, tables["dim_customer"], "customer_key", customer_cols)
    wide_df = enrich(
        wide_df, tables["dim_film"], "film_key", ["title", "category_name"]
    )
    wide_df = enrich(
        wide_df,
        tables["dim_store"],
        "store_key",
        {"store_id": "store_id", "store_city": "city"},
    )
    wide_df = enrich(wide_df, tables["dim_staff"], "staff_key", "staff_id")
    rental_date_cols = {
        "rental_day": "full_date",
        "rental_weekday": "day_of_week",
        "rental_year": "year",
    }
    wide_df = enrich(
        wide_df, dim_date, {"rental_date_key": "date_key"}, rental_date_cols
    )
    wide_df = enrich(
        wide_df, dim_date, {"return_date_key": "date_key"}, {"return_day": "full_date"}
    )
    wide_df = enrich(
        wide_df, dim_date, {"last_paid": "date_key"}, {"last_payment_day": "full_date"}
    )

    export_df = wide_df.withColumn("paid", to_money("paid")).select(
        *_EXPORTED_COLUMNS, "rental_year"
    )
    path = target or f"{scratch_folder(spark, 'export')}/rentals"
    export_df.write.parquet(path, partitionBy="rental_year")
    return spark.read.schema(export_df.schema).parquet(path).select(*_EXPORTED_COLUMNS)
