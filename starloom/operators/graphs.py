"""Connected components of a graph represented as an edge DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from starloom.operators.aggregates import summarize
from starloom.operators.joins import enrich
from starloom.operators.projection import project
from starloom.plans.scratch import IterationCheckpointer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with its ``component``, identified by a representative node's id.

    ``edges`` has two columns and is undirected. Uses randomized contraction (Bögeholz, Brand and
    Todor, 2020): each node maps to the member of its neighbourhood with the lowest hash, which shrinks the graph
    by a constant factor regardless of topology. Even a long chain takes a logarithmic number of progressively
    cheaper iterations, and a high-degree node is only ever used as an aggregation or lookup key.
    """
    checkpointer = IterationCheckpointer()
    remaining = checkpointer.advance(
        edges.toDF("node", "other").filter("node <> other")
    )
    mappings = []
    while not remaining.isEmpty():
        mappings.append(
            materialize(_compute_contraction_mapping(remaining, seed=len(mappings)))
        )
        remaining = checkpointer.advance(_contract_edges(remaining, mappings[-1]))
    if not mappings:
        return remaining.toDF("node", "component")
    return reduce(_compose_component_mappings, reversed(mappings))


def _compute_contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    ranks = [
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("id"))
        for endpoint in edges.columns
    ]
    candidates = project(edges, node=explode(array(*edges.columns)), best=least(*ranks))
    return summarize(candidates, ["node"], component=F.min("best")["id"])


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped = enrich(edges, mapping, "node", {"left": "component"})
    mapped = enrich(mapped, mapping, {"other": "node"}, {"right": "component"}).filter(
        "left <> right"
    )
    return project(
        mapped, node=least("left", "right"), other=greatest("left", "right")
    ).distinct()


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    composed = enrich(earlier, later, {"component": "node"}, {"final": "component"})
    return project(composed, "node", component=coalesce("final", "component"))
