"""Tests comparing connected components, co-occurrence, frequent itemsets and PageRank with brute-force Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from starloom.operators import baskets
from starloom.operators.baskets import Baskets
from starloom.operators.centrality import page_rank
from starloom.operators.graphs import connected_components
from starloom.operators.itemsets import find_frequent_itemsets
from tests.comparison import assert_same_rows, collect_sorted


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(-300, 300), 600)
    star = [(2**62, leaf) for leaf in range(1_000, 1_200)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, *star, (5_000, 5_000), (7_001, 7_000)],
        "a long, b long",
    )
    members = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {7_000, 7_001},
        {2**62, *range(1_000, 1_200)},
        set(chain),
    ]
    assert all(component in nodes for component, nodes in members.items())


@pytest.fixture(scope="module")
def checkouts():
    rng = random.Random(0)
    small_baskets = [rng.choices(range(-2, 9), k=rng.randint(1, 5)) for _ in range(50)]
    large_baskets = [rng.sample(range(16), 10) for _ in range(4)]
    return [
        *small_baskets,
        *large_baskets,
        [40] * 9,
        list(range(20, 29)),
        *[[30, 31, 32, 33, 34, 35]] * 3,
    ]


@pytest.fixture(params=[1, 4, 100], ids=["nearly all bulk", "mixed", "all ordinary"])
def mined(request, spark, monkeypatch, checkouts):
    monkeypatch.setattr(baskets, "MAX_ORDINARY_ROWS", request.param)
    monkeypatch.setattr(baskets, "PROFILES_PER_BLOCK", 5)
    rows = [
        (checkout_id, film)
        for checkout_id, films in enumerate(checkouts)
        for film in films
    ]
    return Baskets(
        spark.createDataFrame(rows, "checkout int, film long"), ["checkout"], "film"
    )


@pytest.fixture(scope="module")
def partners(checkouts):
    cooccurrence = defaultdict(Counter)
    for films in checkouts:
        for film, neighbor in permutations(set(films), 2):
            cooccurrence[film][neighbor] += 1
    return cooccurrence


def test_partner_counts_and_top_partners(mined, checkouts, partners):
    assert mined.count() == len(checkouts)
    assert collect_sorted(mined.partner_counts()) == sorted(
        (film, len(neighbors)) for film, neighbors in partners.items()
    )
    assert collect_sorted(mined.top_partners(3)) == sorted(
        (film, rank, neighbor, neighbors[neighbor])
        for film, neighbors in partners.items()
        for rank, neighbor in enumerate(
            sorted(neighbors, key=lambda item: (-neighbors[item], item))[:3], start=1
        )
    )


def test_frequent_itemsets(mined, checkouts):
    support = Counter(
        subset
        for films in checkouts
        for size in range(2, 11)
        for subset in combinations(sorted(set(films)), size)
    )
    frequent = [subset for subset, count in support.items() if count >= 3]
    expected = [
        (
            list(itemset),
            support[itemset],
            not any(set(itemset) < set(other) for other in frequent),
        )
        for itemset in frequent
    ]
    assert collect_sorted(find_frequent_itemsets(mined, 3)) == sorted(expected)


def test_page_rank(mined, partners):
    scores = dict.fromkeys(partners, 1 / len(partners))
    for _ in range(7):
        scores = {
            film: 0.15 / len(partners)
            + 0.85
            * sum(
                scores[neighbor] * weight / partners[neighbor].total()
                for neighbor, weight in neighbors.items()
            )
            for film, neighbors in partners.items()
        }
    assert_same_rows(collect_sorted(page_rank(mined, 7, 0.85)), sorted(scores.items()))


def test_large_basket_avoids_pair_explosion(spark):
    large_basket = Baskets(
        spark.range(100_000).selectExpr("1 AS checkout", "id"), ["checkout"], "id"
    )
    assert collect_sorted(
        large_basket.top_partners(2).filter("item IN (1, 99999)")
    ) == [
        (1, 1, 0, 1),
        (1, 2, 2, 1),
        (99_999, 1, 0, 1),
        (99_999, 2, 1, 1),
    ]
    assert collect_sorted(
        large_basket.partner_counts().groupBy("partners").count()
    ) == [(99_999, 100_000)]
    assert find_frequent_itemsets(large_basket, 2).isEmpty()


def test_overlapping_bulk_basket_counts_are_exact_without_materializing_pairs(
    spark, monkeypatch
):
    rng, materialized_dfs = random.Random(1), []
    incidence = np.array([[rng.random() < 0.5 for _ in range(600)] for _ in range(20)])
    original_materialize = baskets.materialize
    monkeypatch.setattr(
        baskets,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    bulk_baskets = Baskets(
        spark.createDataFrame(
            np.argwhere(incidence).tolist(), "checkout int, film long"
        ),
        ["checkout"],
        "film",
    )

    cooccurrence = (incidence.T.astype(int) @ incidence) * (1 - np.eye(600, dtype=int))
    top_neighbors = np.argsort(-cooccurrence, kind="stable")[:, :3].tolist()
    rankings = [
        (film, rank, neighbor)
        for film, neighbors in enumerate(top_neighbors)
        for rank, neighbor in enumerate(neighbors, start=1)
    ]
    expected = [
        (film, rank, neighbor, cooccurrence[film, neighbor])
        for film, rank, neighbor in rankings
    ]
    assert collect_sorted(bulk_baskets.top_partners(3)) == expected
    assert collect_sorted(bulk_baskets.partner_counts()) == list(
        enumerate((cooccurrence > 0).sum(axis=1))
    )
    assert bulk_baskets.frequent_pairs(11).count() == (cooccurrence >= 11).sum()
    assert max(df.count() for df in materialized_dfs) <= incidence.sum()
