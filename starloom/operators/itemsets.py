"""Frequent itemset mining with no limit on itemset size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, struct

from starloom.operators.aggregates import (
    summarize,
    summarize_for_lookup,
    with_group_aggregates,
)
from starloom.operators.baskets import Baskets
from starloom.operators.joins import enrich
from starloom.operators.projection import project, union_by_name
from starloom.plans.scratch import materialize


def find_frequent_itemsets(baskets: Baskets, min_count: int) -> DataFrame:
    """Return all sets of two or more ``items``, as sorted arrays, that occur in at least ``min_count`` ``baskets``.

    ``maximal`` flags itemsets with no frequent superset. Itemsets grow by one item per level, and only occurrences
    of frequent itemsets are extended, so cost scales with output size. An occurrence in an ordinary basket carries
    the basket's remaining items in ``rest``. An occurrence in a bulk basket is extended only with items that form
    a frequent pair with its most recently added item, ``last``.
    """
    occurrences = _extend_from_arrays(
        baskets.ordinary.selectExpr("slice(items, 1, 0) AS items", "items AS rest")
    )
    if baskets.bulk is not None:
        successors = materialize(
            _orient_pairs_by_degree(materialize(baskets.frequent_pairs(min_count)))
        )
        occurrences = union_by_name(
            [
                occurrences,
                baskets.bulk.selectExpr(
                    "array(item) AS items", "basket", "item AS last"
                ),
            ]
        )

    levels = []
    while True:
        candidates = _extend_from_arrays(occurrences)
        if baskets.bulk is not None:
            candidates = union_by_name(
                [candidates, _extend_by_join(occurrences, successors, baskets.bulk)]
            )
        with_support = with_group_aggregates(candidates, ["items"], baskets=count("*"))
        occurrences = materialize(with_support.filter(col("baskets") >= min_count))
        levels.append(occurrences.select("items", "baskets"))
        if occurrences.filter("rest IS NULL OR size(rest) > 0").isEmpty():
            return _with_maximal_flag(union_by_name(levels).distinct())


def _extend_from_arrays(occurrences: DataFrame) -> DataFrame:
    exploded = occurrences.selectExpr(
        "items", "rest", "posexplode(rest) AS (position, item)"
    )
    return exploded.selectExpr(
        "array_append(items, item) AS items",
        "slice(rest, position + 2, size(rest)) AS rest",
    )


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Keep each pair once, directed from lower to higher degree, so that popular items have few successors."""
    ranks = summarize_for_lookup(pairs, ["item"], rank=struct(count("*"), "item"))
    ranked = enrich(
        enrich(pairs, ranks, "item", "rank"),
        ranks,
        {"other": "item"},
        {"other_rank": "rank"},
    )
    return project(ranked.filter("rank < other_rank"), last="item", item="other")


def _extend_by_join(
    occurrences: DataFrame, successors: DataFrame, bulk_items: DataFrame
) -> DataFrame:
    extensions = occurrences.join(successors, "last").join(
        bulk_items, ["basket", "item"], "left_semi"
    )
    return extensions.selectExpr(
        "sort_array(array_append(items, item)) AS items", "basket", "item AS last"
    )


def _with_maximal_flag(itemsets: DataFrame) -> DataFrame:
    """Flag itemsets with no frequent superset as ``maximal``. Checking supersets one item larger is sufficient."""
    subsets = itemsets.selectExpr(
        "explode(transform(items, item -> array_remove(items, item))) AS items"
    )
    superset_counts = summarize(
        subsets.filter("size(items) > 1"), ["items"], supersets=count("*")
    )
    return project(
        enrich(itemsets, superset_counts, "items", "supersets"),
        "items",
        "baskets",
        maximal=isnull("supersets"),
    )
