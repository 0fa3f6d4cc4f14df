"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison in Python."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import metric_join
from starloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
    partition_signatures,
)
from starloom.llm.metric_join import Sets, join_regions, join_sets
from starloom.llm.queries import similar_document_groups
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_matches_reference_sql,
    apply_random_edits,
    make_documents_df,
    random_words,
    split_on_whitespace,
)

STRICT = SimilarityConfig(3, Fraction(9, 10))


def shingles(text, width):
    words = split_on_whitespace(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def find_similar_pairs(sets, threshold):
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def components(num_nodes, edges):
    groups = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        for node in merged:
            groups[node] = merged
    return groups


def expected_groups(rows, similarity):
    sets = [shingles(text, similarity.width) for _, text in rows]
    groups = components(len(rows), find_similar_pairs(sets, similarity.threshold))
    group_doc_ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    return sort_rows(
        (row[0], len(shingle_set), min(doc_ids, default=None))
        for row, shingle_set, doc_ids in zip(rows, sets, group_doc_ids)
    )


@pytest.fixture(scope="module")
def families():
    """Build loose and tight near-duplicate clusters, a chain of successive edits, exact duplicates, and unrelated texts with a shared passage."""
    rng, texts = random.Random(0), []
    for length, max_edits, cluster_size in [
        (12, 1, 6),
        (64, 2, 12),
        (130, 6, 25),
        (400, 1, 30),
    ]:
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(cluster_size)
        ]
    texts.append(random_words(rng, 90))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    passage = random_words(rng, 40)
    texts += [passage + random_words(rng, rng.randint(1, 30)) for _ in range(25)]
    texts += [
        ["Two", "words"],
        ["two", "WORDS"],
        ["two"],
        ["É"],
        ["é"],
        ["la"] * 50,
        ["la"] * 9,
    ]
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(words))
        for doc_id, words in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("similarity", "task_sets"),
    [(STRICT, 2048), (SimilarityConfig(), 12)],
    ids=["roomy", "tiny tasks"],
)
def test_groups_match_all_pairs_reference(
    spark, monkeypatch, families, similarity, task_sets
):
    monkeypatch.setattr(metric_join, "TASK_SETS", task_sets)
    long_doc_words = random_words(random.Random(1), 30_000)
    rows = [
        *families,
        *EDGE_CASE_ROWS,
        (900, " ".join(long_doc_words)),
        (901, " ".join(long_doc_words[500:])),
    ]
    assert collect_sorted(
        near_duplicate_groups(make_documents_df(spark, rows), similarity)
    ) == expected_groups(rows, similarity)


def test_join_returns_all_similar_pairs_of_distinct_sets(spark, families):
    min_id_by_set = {}
    for doc_id, text in families:
        min_id_by_set.setdefault(shingles(text, 3), doc_id)
    ids = list(min_id_by_set.values())
    membership_df, edges_df = jaccard_join(make_documents_df(spark, families), STRICT)
    assert collect_sorted(membership_df) == [
        (doc_id, min_id_by_set[shingles(text, 3)]) for doc_id, text in families
    ]
    assert collect_sorted(edges_df) == sorted(
        (ids[i], ids[j])
        for i, j in find_similar_pairs(list(min_id_by_set), STRICT.threshold)
    )


def make_clustered_sets(num_clusters, cluster_size):
    rng = random.Random(2)
    return [
        frozenset(
            rng.sample(range(70 * cluster, 70 * cluster + 100), rng.randint(85, 100))
        )
        for cluster in range(num_clusters)
        for _ in range(cluster_size)
    ]


def test_local_join_splits_region_without_losing_pairs(monkeypatch):
    sets = make_clustered_sets(4, 60)
    sizes = []
    original_similarities = Sets.similarities
    monkeypatch.setattr(
        Sets,
        "similarities",
        lambda self, targets: sizes.append(len(self.sizes[targets]))
        or original_similarities(self, targets),
    )
    pair_batches = join_sets(
        Sets.of(pa.chunked_array([[list(elements) for elements in sets]])),
        STRICT.threshold,
        spanning=False,
    )
    assert {
        tuple(pair) for pairs in pair_batches for pair in pairs.T.tolist()
    } == find_similar_pairs(sets, STRICT.threshold)
    assert max(sizes) < len(sets)


def test_distributed_join_splits_large_region_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "TASK_SETS", 16)
    sets = make_clustered_sets(3, 30)
    rows = [
        (0, bytes([i]), len(elements), list(elements))
        for i, elements in enumerate(sets)
    ]
    sets_df = spark.createDataFrame(
        rows, "region long, node binary, size long, elements array<long>"
    )
    members_df = sets_df.drop("elements")
    elements_df = sets_df.select("node", "elements")
    edges = join_regions(
        members_df, lambda _: elements_df, STRICT.threshold, spanning=False
    ).collect()
    assert {tuple(sorted(src + dst)) for src, dst in edges} == find_similar_pairs(
        sets, STRICT.threshold
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([Fraction(9, 10), Fraction(4, 5), Fraction(1, 3)]),
)
def test_sets_at_threshold_share_a_partition_signature(
    num_common, split_fraction, threshold
):
    num_differing = int(num_common / threshold) - num_common
    hashes = np.random.default_rng(num_common).integers(
        0, 2**64, num_common + num_differing, np.uint64
    )
    split_index = int(split_fraction * num_differing)
    left_signatures, right_signatures = (
        partition_signatures(np.sort(subset), threshold)
        for subset in (hashes[: num_common + split_index], hashes[split_index:])
    )
    assert not num_differing or np.intersect1d(left_signatures, right_signatures).size


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(22)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[3:]))]
    assert collect_sorted(
        near_duplicate_groups(make_documents_df(spark, rows), STRICT)
    ) == [(1, 20, 1), (2, 18, 1), (3, 17, 3)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (8, "A text without an ID"), (9, "a text without an id")],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {*EDGE_CASE_ROWS, (8, "A text without an ID")} - {
        (None, "a text without an id")
    }
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == sort_rows(
        expected
    )


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_sample_tables(spark, samples):
    data_dir = samples / "sf0.01"
    assert_matches_reference_sql(
        similar_document_groups(spark, str(data_dir)),
        "similar_document_groups",
        data_dir,
    )
