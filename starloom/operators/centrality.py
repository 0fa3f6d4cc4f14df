"""PageRank on the item co-occurrence graph, with edges weighted by the number of shared baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from starloom.operators.aggregates import summarize_for_lookup, with_group_aggregates
from starloom.operators.baskets import Baskets
from starloom.operators.projection import project, union_by_name
from starloom.plans.scratch import IterationCheckpointer, materialize

_CHECKPOINT_INTERVAL = 5


def page_rank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item`` that shares a basket, starting from a uniform distribution.

    Ordinary baskets become weighted edges. Bulk baskets need no edges: contributions are summed per basket, and each
    item receives that total minus its own contribution, which gives the same result at linear cost.
    """
    links = project(baskets.ordinary_pairs(), "item", "other", weight="together")
    if baskets.bulk is not None:
        bulk_members = with_group_aggregates(
            baskets.bulk, ["basket"], weight=count("*") - 1
        )
        links = union_by_name([links, bulk_members.filter("weight > 0")])
    links = materialize(
        with_group_aggregates(links, ["item"], total_weight=F.sum("weight"))
    )

    items = links.select("item").distinct()
    uniform_score = 1 / max(items.count(), 1)
    scores = summarize_for_lookup(links, ["item"], score=lit(uniform_score))
    checkpointer = IterationCheckpointer()
    for iteration in range(1, iterations + 1):
        contributions = _compute_contributions(links.join(scores, "item"))
        scores = summarize_for_lookup(
            contributions,
            ["item"],
            score=(1 - damping) * uniform_score + damping * F.sum("amount"),
        )
        # With bulk baskets the scores are read three times, so the plan triples on each iteration unless checkpointed.
        if iteration < iterations and (
            baskets.bulk is not None or iteration % _CHECKPOINT_INTERVAL == 0
        ):
            scores = checkpointer.advance(scores)
    return scores


def _compute_contributions(scored_links: DataFrame) -> DataFrame:
    """Return one row per PageRank contribution, with the receiving ``item`` and the ``amount``."""
    normalized = scored_links.withColumn("unit", expr("score / total_weight"))
    edge_contributions = normalized.filter("other IS NOT NULL").selectExpr(
        "other AS item", "unit * weight AS amount"
    )
    if "basket" not in normalized.columns:
        return edge_contributions
    with_basket_totals = with_group_aggregates(
        normalized.filter("basket IS NOT NULL"), ["basket"], pool=F.sum("unit")
    )
    return union_by_name(
        [
            edge_contributions,
            with_basket_totals.selectExpr("item", "pool - unit AS amount"),
        ]
    )
