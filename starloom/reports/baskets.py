"""Market basket analysis of film rentals. A basket is the set of distinct films in one checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.operators.baskets import Baskets
from starloom.operators.centrality import page_rank
from starloom.operators.itemsets import find_frequent_itemsets
from starloom.operators.joins import enrich
from starloom.operators.projection import project
from starloom.sources.operational import Source, SourceLike, open_source


def build_checkout_baskets(source: Source) -> Baskets:
    """Group rentals into baskets by customer, staff member and timestamp, excluding unknown inventory items."""
    rentals = source.rentals.join(source.inventory, "inventory_id")
    return Baskets(rentals, ["customer_id", "staff_id", "rental_date"], "film_id")


def films_rented_together(
    spark: SparkSession, source: SourceLike, count: int = 5
) -> DataFrame:
    """Return the top ``count`` films most often rented together with each film.

    ``confidence`` is the fraction of the film's baskets that also contain the other film. ``lift`` is the confidence
    divided by the fraction of all baskets that contain the other film.
    """
    baskets = build_checkout_baskets(open_source(spark, source))
    item_counts = baskets.item_counts()
    pairs = enrich(baskets.top_partners(count), item_counts, "item", "baskets")
    pairs = enrich(pairs, item_counts, {"other": "item"}, {"other_baskets": "baskets"})
    return project(
        pairs,
        film_id="item",
        place="place",
        other_film_id="other",
        together_count="together",
        confidence=expr("together / baskets"),
        lift=expr(f"together / baskets * {baskets.count()} / other_baskets"),
    )


def frequent_film_sets(
    spark: SparkSession, source: SourceLike, min_baskets: int = 5
) -> DataFrame:
    """Find film itemsets of any size that appear in at least ``min_baskets`` baskets, as candidates for bundles.

    ``film_ids`` lists the IDs in ascending order, and ``maximal`` flags itemsets with no frequent superset.
    """
    itemsets = find_frequent_itemsets(
        build_checkout_baskets(open_source(spark, source)), min_baskets
    )
    return itemsets.selectExpr(
        "array_join(CAST(items AS ARRAY<STRING>), ',') AS film_ids",
        "size(items) AS film_count",
        "baskets AS basket_count",
        "maximal",
    )


def film_anchor_rank(
    spark: SparkSession, source: SourceLike, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score films by centrality in the co-rental graph, to identify titles that every store should stock.

    Scores are computed with PageRank, weighting each edge by the number of shared baskets, and sum to 1. Films that
    never share a basket with another film are excluded.
    """
    baskets = build_checkout_baskets(open_source(spark, source))
    scores = baskets.partner_counts().join(
        page_rank(baskets, iterations, damping), "item"
    )
    return project(scores, film_id="item", neighbour_count="partners", score="score")
