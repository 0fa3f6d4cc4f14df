"""Approximate dashboard metrics based on sketches, which need one pass and shuffle only bounded-size summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from starloom.functions.dates import elapsed_seconds, seconds_to_hours, period_start
from starloom.functions.sketches import distinct_sketch
from starloom.operators.aggregates import summarize, compute_partial_aggregates
from starloom.plans.scratch import scratch_folder
from starloom.sources.operational import Source, SourceLike, open_source
from starloom.sources.tables import StoredTable
from starloom.sources.views import rentals_with_copy

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def renter_sketches(source: Source) -> DataFrame:
    """Compute the rental count and a HyperLogLog sketch of customer IDs for each store and month."""
    month = period_start("rental_date", "month").alias("month")
    return summarize(
        rentals_with_copy(source),
        ["store_id", month],
        rentals=count("*"),
        customers=distinct_sketch("customer_id"),
    )


def estimate_renters_by_grain(sketches: DataFrame) -> DataFrame:
    """Merge ``renter_sketches`` output to estimate distinct renters per store and chain-wide, by month and year."""
    grains = [["store_id", "month"], ["store_id", "year"], ["month"], ["year"]]
    grouped = sketches.withColumn("year", trunc("month", "year")).groupingSets(
        grains, "store_id", "month", "year"
    )
    return grouped.agg(
        expr(
            "if(grouping(store_id) = 0, 'store_', 'chain_') || if(grouping(month) = 0, 'month', 'year') AS grain"
        ),
        F.sum("rentals").alias("rental_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
    ).selectExpr(
        "grain",
        "store_id",
        "coalesce(month, year) AS period_start",
        "rental_count",
        "customer_estimate",
    )


def approx_active_customers(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Write a renter sketch per store and month, then estimate distinct renters using only the stored sketches.

    The grains are 'store_month', 'store_year', 'chain_month' and 'chain_year'. Customers are not double-counted at
    coarser grains, and the estimates have a standard error below 1%.
    """
    sketch_table = StoredTable(
        spark, target or scratch_folder(spark, "renter-sketches")
    )
    sketch_table.replace(renter_sketches(open_source(spark, source)))
    return estimate_renters_by_grain(sketch_table.read())


def approx_rental_hours_quantiles(
    spark: SparkSession, source: SourceLike, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of rental duration in hours for each store.

    Each estimate is the actual duration of one of the store's returned rentals, within 0.05% of the target rank.
    """
    returned_rentals = rentals_with_copy(open_source(spark, source)).filter(
        "return_date IS NOT NULL"
    )
    hours = seconds_to_hours(elapsed_seconds("rental_date", "return_date"))
    estimates = percentile_approx(
        hours, [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    store_estimates = summarize(
        returned_rentals, ["store_id"], returned_count=count("*"), estimates=estimates
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return store_estimates.select(
        "*", by_percentile.alias("percentile", "hours_estimate")
    ).select("store_id", "percentile", "returned_count", "hours_estimate")


def approx_dominant_ids(
    spark: SparkSession, source: SourceLike, min_share: float = 0.01
) -> DataFrame:
    """Find hot join keys: customer, staff, film and store IDs that account for a large share of all rentals.

    Every ID with a share of at least ``min_share`` is reported, and none with less than half of that, because the
    error of the frequent-items sketch (Anderson et al., 2017) is below a quarter of ``min_share``.
    """
    id_cols = ("customer_id", "staff_id", "film_id", "store_id")
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    sketches = {
        name: expr(f"approx_top_k_accumulate({name}, {max_items_tracked})")
        for name in id_cols
    }
    partial_aggs = compute_partial_aggregates(
        rentals_with_copy(open_source(spark, source)), rentals=count("*"), **sketches
    )
    map_args = ", ".join(
        f"'{name}', approx_top_k_estimate(approx_top_k_combine({name}), {top_k})"
        for name in id_cols
    )
    # Unlike a global aggregate, grouping by a constant returns no rows when there are no sketches to merge.
    merged = summarize(
        partial_aggs,
        [lit(True)],
        total_rentals=F.sum("rentals"),
        tops=expr(f"map({map_args})"),
    )
    top_k_by_column = merged.selectExpr(
        "total_rentals", "explode(tops) AS (column_name, top)"
    )
    candidates = top_k_by_column.selectExpr(
        "column_name", "inline(top) AS (id_value, rental_estimate)", "total_rentals"
    )
    return candidates.filter(
        f"id_value IS NOT NULL AND rental_estimate >= total_rentals * {0.75 * min_share}"
    )
