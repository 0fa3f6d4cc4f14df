"""Film rental and revenue performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr

from starloom.functions.dates import elapsed_days, period_start
from starloom.functions.values import (
    to_money,
    zero_if_null,
    safe_divide,
    share_of_total,
)
from starloom.operators.aggregates import summarize
from starloom.operators.joins import enrich
from starloom.operators.projection import project
from starloom.operators.ranking import top_n_per_group
from starloom.operators.running import row_number, total, with_running_measures
from starloom.plans.scratch import materialize
from starloom.sources.operational import SourceLike, open_source
from starloom.sources.views import payments_with_copy, rentals_with_revenue


def film_performance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each film's copy count, rental count, mean days out, revenue and ratio of revenue to inventory cost.

    Films with no rentals are included, and films in multiple categories are not duplicated. The mean covers
    returned rentals only.
    """
    tables = open_source(spark, source)
    rental_stats = summarize(
        rentals_with_revenue(tables).filter("rental_date IS NOT NULL"),
        ["film_id"],
        rentals=F.count("*"),
        mean_days_out=avg(elapsed_days("rental_date", "return_date")),
        revenue=F.sum("revenue"),
    )
    copy_counts = summarize(tables.inventory, ["film_id"], copies=F.count("*"))
    return project(
        tables.films.join(copy_counts, "film_id", "left").join(
            rental_stats, "film_id", "left"
        ),
        "film_id",
        "title",
        copy_count=zero_if_null("copies"),
        rental_count=zero_if_null("rentals"),
        mean_days_out="mean_days_out",
        revenue=to_money("revenue"),
        payback=safe_divide(to_money("revenue"), expr("copies * replacement_cost")),
    )


def top_films_per_category(
    spark: SparkSession, source: SourceLike, count: int = 10
) -> DataFrame:
    """Return the ``count`` most rented films per category and quarter.

    Ties are broken by lower film ID. Uncategorized films are grouped under a null category.
    """
    tables = open_source(spark, source)
    quarter = period_start("rental_date", "quarter").alias("quarter_start")
    rentals = tables.rentals.join(tables.inventory, "inventory_id")
    rental_counts = summarize(
        rentals, [quarter, "film_id"], rental_count=F.count("*")
    ).join(tables.films, "film_id")
    with_category = enrich(
        rental_counts, tables.film_categories.distinct(), "film_id", "category_id"
    )
    top_films = top_n_per_group(
        with_category,
        ["quarter_start", "category_id"],
        [desc("rental_count"), "film_id"],
        count,
    )
    return top_films.select(
        "quarter_start", "category_id", "place", "film_id", "title", "rental_count"
    )


def film_revenue_concentration(
    spark: SparkSession,
    source: SourceLike,
    tier_a_percent: int = 80,
    tier_b_percent: int = 95,
) -> DataFrame:
    """Rank films by revenue and assign ABC tiers by cumulative revenue share.

    By default, 'A' covers the first 80% of revenue, 'B' the next 15% and 'C' the rest. A film that crosses a
    threshold stays in the higher tier, and ties are broken by lower film ID. If total revenue is not positive, all
    films are 'C'.
    """
    tables = open_source(spark, source)
    film_revenue = summarize(
        payments_with_copy(tables), ["film_id"], earned=F.sum("amount")
    )
    films = materialize(
        project(
            enrich(tables.films, film_revenue, "film_id", "earned"),
            "film_id",
            revenue=to_money("earned"),
        )
    )
    ranked = with_running_measures(
        films.withColumn("negated", -col("revenue")),
        {"place": row_number(), "cumulative": total("revenue")},
        order_by=["negated", "film_id"],
    )
    tier_sql = f"""
        CASE WHEN whole <= 0 THEN 'C'
             WHEN (cumulative - revenue) * 100 < whole * {tier_a_percent} THEN 'A'
             WHEN (cumulative - revenue) * 100 < whole * {tier_b_percent} THEN 'B'
             ELSE 'C' END"""
    return project(
        ranked.withColumns(
            {
                "cumulative": to_money("cumulative"),
                "whole": films.agg(F.sum("revenue")).scalar(),
            }
        ),
        "film_id",
        "revenue",
        "place",
        cumulative_revenue="cumulative",
        cumulative_share=share_of_total("cumulative", "whole"),
        tier=expr(tier_sql),
    )
