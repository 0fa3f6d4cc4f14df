"""Revenue reports by period, store, geography, film rating and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, grouping_id, lit, row_number, when

from starloom.functions.dates import (
    Period,
    date_names,
    day_of,
    month_index,
    period_start,
)
from starloom.functions.values import to_money, share_of_total, sum_money
from starloom.operators.aggregates import (
    bitmap_distinct_count,
    id_bitmap_bucket,
    id_bitmap_agg,
    summarize,
    with_group_aggregates,
)
from starloom.operators.calendar import fill_missing_days
from starloom.operators.joins import HierarchyLevel, enrich, flatten
from starloom.operators.projection import fill_defaults, project
from starloom.sources.operational import Source, SourceLike, open_source
from starloom.sources.views import payments_with_copy
from starloom.warehouse.dimensions import DEFAULTS, UNKNOWN
from starloom.warehouse.schema import CALENDAR, DIM_FILM


def monthly_revenue(
    spark: SparkSession, source: SourceLike, calendar: Period = CALENDAR
) -> DataFrame:
    """Compute the payment count and revenue for each month in the calendar that has payments."""
    payments = open_source(spark, source).payments.filter(
        calendar.contains("payment_date")
    )
    month = period_start("payment_date", "month").alias("month")
    return summarize(
        payments, [month], payment_count=count("*"), revenue=sum_money("amount")
    ).select(
        F.year("month").alias("year"),
        F.month("month").alias("month_number"),
        date_names("month")["month_name"].alias("month_name"),
        "payment_count",
        "revenue",
    )


def _aggregate_store_revenue(
    source: Source, calendar: Period, period_col: Column
) -> DataFrame:
    payments = payments_with_copy(source).filter(calendar.contains("payment_date"))
    return summarize(payments, ["store_id", period_col], revenue=sum_money("amount"))


def store_revenue_growth(
    spark: SparkSession, source: SourceLike, calendar: Period = CALENDAR
) -> DataFrame:
    """Compute each store's monthly revenue, month-over-month and year-over-year growth, and year-to-date total.

    Only months with payments are returned. A prior month with no payments counts as 0, and growth is null unless
    the prior revenue is positive.
    """
    month = period_start("payment_date", "month").alias("month_start")
    monthly_totals = _aggregate_store_revenue(
        open_source(spark, source), calendar, month
    ).withColumn("index", month_index("month_start"))
    store_window = Window.partitionBy("store_id").orderBy("index")
    ytd_window = Window.partitionBy("store_id", F.year("month_start")).orderBy("index")

    def lagged_revenue(months: int) -> Column:
        return to_money(
            F.sum("revenue").over(store_window.rangeBetween(-months, -months))
        )

    with_previous = monthly_totals.withColumns(
        {
            "previous_month_revenue": lagged_revenue(1),
            "previous_year_revenue": lagged_revenue(12),
        }
    )
    return project(
        with_previous,
        "store_id",
        "month_start",
        "revenue",
        "previous_month_revenue",
        "previous_year_revenue",
        month_growth=share_of_total(
            F.expr("revenue - previous_month_revenue"), "previous_month_revenue"
        ),
        year_growth=share_of_total(
            F.expr("revenue - previous_year_revenue"), "previous_year_revenue"
        ),
        year_to_date=to_money(F.sum("revenue").over(ytd_window)),
    )


def store_daily_revenue_trend(
    spark: SparkSession, source: SourceLike, calendar: Period = CALENDAR
) -> DataFrame:
    """Compute each store's daily revenue with 7-day and 28-day moving averages.

    A store's series runs from its first to its last payment date, with missing days filled with 0. Each average is
    null until a full window is available.
    """
    daily_totals = _aggregate_store_revenue(
        open_source(spark, source),
        calendar,
        day_of("payment_date").alias("payment_day"),
    )
    series = fill_missing_days(daily_totals, ["store_id"], "payment_day").withColumn(
        "revenue", to_money("revenue")
    )
    store_window = Window.partitionBy("store_id").orderBy("payment_day")

    def moving_average(days: int) -> Column:
        total = F.sum("revenue").over(store_window.rowsBetween(1 - days, 0))
        return when(
            row_number().over(store_window) >= days, total.cast("double") / days
        )

    return series.withColumns(
        {"average_7": moving_average(7), "average_28": moving_average(28)}
    )


def revenue_by_geography(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Roll up revenue by customer city, country and grand total. Unknown locations are grouped under null."""
    tables = open_source(spark, source)
    # Each customer has one city, so aggregating by customer first lets later steps use a sum, not a distinct count.
    customer_totals = summarize(
        tables.payments,
        ["customer_id"],
        payment_count=count("*"),
        customer_count=lit(1),
        revenue=F.sum("amount"),
    )
    agg_exprs = {name: F.sum(name) for name in ("payment_count", "customer_count")} | {
        "revenue": sum_money("revenue")
    }
    address_levels = [
        HierarchyLevel(tables.customers, "customer_id", []),
        HierarchyLevel(tables.addresses, "address_id", {"home_id": "city_id"}),
    ]
    city_totals = summarize(
        flatten(customer_totals, address_levels), ["home_id"], **agg_exprs
    )

    geo_levels = [
        HierarchyLevel(
            tables.cities, {"home_id": "city_id"}, ["city_id", "city", "country_id"]
        ),
        HierarchyLevel(
            tables.country, {"country_id": "lookup_id"}, {"country": "name"}
        ),
    ]
    rolled_up = flatten(city_totals, geo_levels).rollup("country_id", "city_id")
    return rolled_up.agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS geo_level"
        ),
        F.expr("if(country_id IS NULL, NULL, max(country)) AS country"),
        F.expr("if(city_id IS NULL, NULL, max(city)) AS city"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    ).select("geo_level", "country_id", "city_id", "country", "city", *agg_exprs)


def revenue_cube(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute revenue and distinct customers by year, store and film rating, including all subtotals.

    ``rolled_up`` is a bitmask of the aggregated dimensions (4 for year, 2 for store, 1 for rating), which
    distinguishes a subtotal from an unknown value.
    """
    tables = open_source(spark, source)
    films = fill_defaults(tables.films, {"rating": DEFAULTS[DIM_FILM]["rating"]})
    rentals = tables.rentals.join(
        enrich(tables.inventory, films, "film_id", "rating"), "inventory_id"
    )
    payments = enrich(tables.payments, rentals, "rental_id", ["store_id", "rating"])

    # Pre-aggregate at the finest grain, with customer IDs as bitmaps, so only these rows expand to 8 grouping sets.
    base_aggregates = summarize(
        payments,
        [
            F.year("payment_date").alias("year"),
            "store_id",
            "rating",
            id_bitmap_bucket("customer_id").alias("block"),
        ],
        payments=count("*"),
        customers=id_bitmap_agg("customer_id"),
        revenue=F.sum("amount"),
    )
    dimensions = ["year", "store_id", "rating"]
    grouping_sets = [
        ["block", *(dim for bit, dim in enumerate(dimensions) if mask >> bit & 1)]
        for mask in range(8)
    ]
    bucket_aggregates = base_aggregates.groupingSets(
        grouping_sets, "block", *dimensions
    ).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("payments").alias("payments"),
        bit_or("customers").alias("customers"),
        F.sum("revenue").alias("revenue"),
    )
    return summarize(
        bucket_aggregates,
        ["rolled_up", *dimensions],
        payment_count=F.sum("payments"),
        customer_count=bitmap_distinct_count("customers"),
        revenue=sum_money("revenue"),
    )


def category_revenue_allocated(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute yearly revenue by category, both in full and with each film's revenue split evenly across its categories.

    Only ``allocated_revenue`` sums to the true total. Payments without a category are grouped under a null category.
    """
    tables = open_source(spark, source)
    year = F.year("payment_date").alias("year")
    film_revenue = summarize(
        payments_with_copy(tables),
        [year, "film_id"],
        payments=count("*"),
        revenue=F.sum("amount"),
    )
    film_categories = with_group_aggregates(
        tables.film_categories.distinct(), ["film_id"], categories=count("*")
    )
    totals = summarize(
        enrich(film_revenue, film_categories, "film_id", ["category_id", "categories"]),
        ["year", "category_id"],
        payment_count=F.sum("payments"),
        full_revenue=sum_money("revenue"),
        allocated_revenue=F.expr("double(sum(revenue / coalesce(int(categories), 1)))"),
    )
    with_category_name = enrich(
        totals, tables.category, {"category_id": "lookup_id"}, {"category_name": "name"}
    )
    return fill_defaults(with_category_name, {"category_name": UNKNOWN}).select(
        "year",
        "category_id",
        "category_name",
        "payment_count",
        "full_revenue",
        "allocated_revenue",
    )
