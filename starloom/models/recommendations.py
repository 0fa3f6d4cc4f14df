"""Generate film recommendations for each customer.

A film's score is its demand in the customer's primary store, boosted if it belongs to one of the customer's
favourite taste clusters. Taste clusters are groups of films rented by the same customers (see ``tastes``).

Within a store and cluster, films therefore rank in the same order for every customer. Each customer's exact top
films can be read from the top of a few shared rankings, which avoids a cross join of customers and films.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    max_by,
    struct,
)

from starloom.functions.dates import timestamp_ntz_literal
from starloom.models.tastes import cluster_films_by_taste
from starloom.operators.aggregates import summarize, with_group_aggregates
from starloom.operators.projection import project, union_by_name
from starloom.operators.ranges import explode_range
from starloom.operators.ranking import top_n_per_group
from starloom.operators.running import row_number, with_running_measures
from starloom.operators.slices import slice_count
from starloom.plans.scratch import materialize
from starloom.sources.operational import SourceLike, open_source
from starloom.sources.views import rentals_of_listed_films

_MAX_FAVOURITE_CLUSTERS = 4
# Smoothing prior: a customer's history is weighed against this many films with the overall taste distribution.
_PRIOR_FILMS = 15
# In a ranking key, ``taste`` 0 means all clusters and ``in_store`` false means chain-wide.
_RANKING_KEYS = ["in_store", "store_id", "taste"]
_ALL_CLUSTERS_KEY = {"taste": 0}
_CHAIN_WIDE_KEY = {"in_store": False, "store_id": 0, "taste": 0}
_FILMS_PER_PAGE = 8


def film_recommendations(
    spark: SparkSession,
    source: SourceLike,
    cutoff: date = date(2026, 7, 1),
    count: int = 10,
) -> DataFrame:
    """Recommend ``count`` films per customer that only other customers rented, using rentals before ``cutoff``."""
    rentals = rentals_of_listed_films(open_source(spark, source)).filter(
        col("rental_date") < timestamp_ntz_literal(cutoff)
    )
    history = materialize(
        rentals.select("customer_id", "film_id", "store_id").distinct()
    )
    history_count = history.count()
    clustered_history = history.join(cluster_films_by_taste(history), "film_id")

    interests = materialize(
        _get_customer_interests(clustered_history, history_count)
    ).withColumn("depth", col("seen") + count)
    max_candidates = interests.agg(F.sum("depth")).first()[0] or 0
    pair_keys = ["customer_id", "film_id"]
    candidates = union_by_name(
        [
            _score_candidates(
                interests, _build_rankings(clustered_history, history_count)
            ),
            project(history, *pair_keys, rented=lit(True)),
        ]
    )
    # A pair appears at most once per ranking and store, so map-side aggregation would only waste memory.
    repartitioned = candidates.repartition(
        slice_count(spark, max_candidates + history_count), *pair_keys
    )
    film_scores = summarize(
        repartitioned, pair_keys, score=F.max("score"), seen=F.count("rented")
    )
    recommendations = top_n_per_group(
        film_scores.filter("seen = 0"),
        ["customer_id"],
        [desc("score"), "film_id"],
        count,
    )
    return recommendations.select("customer_id", "place", "film_id", "score")


def _score_candidates(interests: DataFrame, rankings: DataFrame) -> DataFrame:
    """Score the top ``depth`` films in each interest's ranking, joining pages of films rather than individual rows."""

    def page_index(position_col: str) -> Column:
        return expr(f"({position_col} - 1) div {_FILMS_PER_PAGE}")

    entries = collect_list(struct("position", "film_id", "demand"))
    pages = materialize(
        summarize(
            rankings,
            [*_RANKING_KEYS, page_index("position").alias("page")],
            entries=entries,
        )
    )
    required_pages = explode_range(interests, "page", lit(0), page_index("depth"))
    candidates = required_pages.join(pages, [*_RANKING_KEYS, "page"]).select(
        "customer_id", "boost", "depth", inline("entries")
    )
    return project(
        candidates.filter("position <= depth"),
        "customer_id",
        "film_id",
        score=expr("demand * boost"),
    )


def _build_rankings(clustered_history: DataFrame, size: int) -> DataFrame:
    """Return the films in each ranking with their ``demand`` and ``position``."""
    store_demand = summarize(
        clustered_history, ["store_id", "taste", "film_id"], renters=F.count("*")
    )
    store_demand = with_group_aggregates(
        store_demand, ["film_id"], chain_demand=F.sum("renters") / size
    )
    store_demand = with_group_aggregates(
        store_demand, ["store_id"], store_renters=F.sum("renters")
    )
    store_demand = materialize(
        store_demand.withColumns(
            {
                "in_store": lit(True),
                "demand": expr("renters / store_renters + chain_demand"),
            }
        )
    )
    chain_demand = summarize(store_demand, ["film_id"], demand=F.max("chain_demand"))
    entries = union_by_name(
        [
            store_demand,
            _with_ranking_key(store_demand, _ALL_CLUSTERS_KEY),
            _with_ranking_key(chain_demand, _CHAIN_WIDE_KEY),
        ]
    )
    return with_running_measures(
        project(entries, *_RANKING_KEYS, "film_id", "demand", negated=-col("demand")),
        {"position": row_number()},
        partition_by=_RANKING_KEYS,
        order_by=["negated", "film_id"],
    )


def _get_customer_interests(clustered_history: DataFrame, size: int) -> DataFrame:
    """Return the rankings that supply each customer's candidates.

    Each row has a score multiplier (``boost``) and an upper bound on the number of films in that ranking that the
    customer has already rented (``seen``).
    """
    film_counts = materialize(
        summarize(
            clustered_history, ["customer_id", "store_id", "taste"], seen=F.count("*")
        )
    )
    store_counts = summarize(
        film_counts, ["customer_id", "store_id"], seen=F.sum("seen")
    )
    customers = summarize(
        store_counts,
        ["customer_id"],
        store_id=max_by("store_id", struct("seen", "store_id")),
        seen=F.sum("seen"),
    ).withColumns({"in_store": lit(True), "boost": lit(1.0)})

    # There is one row per taste cluster, which bounds the broadcast size.
    cluster_shares = summarize(film_counts, ["taste"], taste_share=F.sum("seen") / size)
    customer_clusters = summarize(
        film_counts, ["customer_id", "taste"], seen=F.sum("seen")
    ).join(broadcast(cluster_shares), "taste")
    boosted = customer_clusters.selectExpr(
        "customer_id",
        "taste",
        "seen",
        f"1 + seen / ({_PRIOR_FILMS} * taste_share) AS boost",
    )
    favourites = top_n_per_group(
        boosted,
        ["customer_id"],
        [desc("seen"), desc("boost"), "taste"],
        _MAX_FAVOURITE_CLUSTERS,
    )
    primary_store_favourites = favourites.join(
        customers.drop("seen", "boost"), "customer_id"
    )
    return union_by_name(
        [
            primary_store_favourites,
            _with_ranking_key(customers, _ALL_CLUSTERS_KEY),
            _with_ranking_key(customers, _CHAIN_WIDE_KEY),
        ]
    )


def _with_ranking_key(df: DataFrame, ranking_key: dict[str, int]) -> DataFrame:
    return df.withColumns({name: lit(value) for name, value in ranking_key.items()})
