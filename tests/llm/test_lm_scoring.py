"""Tests for the attention model (against a token-by-token reference and numerical gradients) and its unigram baseline."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starloom.llm import lm_scoring, unigrams
from starloom.llm.attention import (
    Adam,
    Architecture,
    Network,
    Vocabulary,
    Weights,
    Windows,
    initialize_weights,
)
from starloom.llm.batches import counts_to_offsets
from starloom.llm.lm_scoring import AttentionModel, score_documents
from starloom.llm.queries import language_model_scores
from tests.comparison import assert_same_rows, sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_matches_reference_sql,
    make_documents_df,
    random_words,
    split_on_whitespace,
)

SMALL_ARCHITECTURE = Architecture(
    width=4, context=6, classes=5, overlap=2, embeddings=8
)
END_TOKEN_ID = 11


@pytest.fixture(scope="module")
def model():
    vocabulary = Vocabulary.of(
        np.arange(END_TOKEN_ID + 1) ** 2,
        np.arange(END_TOKEN_ID + 1) % 2 == 0,
        SMALL_ARCHITECTURE,
    )
    num_weights = len(initialize_weights(SMALL_ARCHITECTURE, vocabulary))
    return AttentionModel(
        SMALL_ARCHITECTURE,
        vocabulary,
        np.random.default_rng(0).normal(0, 0.7, num_weights),
    )


def next_token_probabilities(model, context_ids):
    weights = Weights.of(model.weights, SMALL_ARCHITECTURE)
    vocabulary = model.vocabulary
    embeddings = (
        weights.embedding[vocabulary.embedding[context_ids]]
        + weights.position[: len(context_ids)]
    )
    attention = np.exp(
        embeddings @ (embeddings[-1] @ weights.query_key) / SMALL_ARCHITECTURE.width
    )
    hidden = np.maximum(
        embeddings[-1] + attention / attention.sum() @ embeddings @ weights.value, 0
    )
    exp_logits = np.exp(hidden @ weights.output + weights.bias)
    return (exp_logits / exp_logits.sum())[vocabulary.token_class] * np.exp(
        vocabulary.within_class
    )


def test_windows_score_each_token_once_with_causal_context(model):
    def reference_score(ids):
        window_starts = [
            max((position - 2) // 4 * 4, 0) for position in range(len(ids))
        ]
        distributions = [
            next_token_probabilities(model, [END_TOKEN_ID, *ids][start : position + 1])
            for position, start in enumerate(window_starts)
        ]
        assert np.allclose(np.sum(distributions, axis=1), 1)
        return sum(math.log10(probs[token]) for probs, token in zip(distributions, ids))

    rng = random.Random(0)
    documents = [
        [*rng.choices(range(END_TOKEN_ID), k=length), END_TOKEN_ID]
        for length in (*range(16), 900)
    ]
    actual = model.log10_probabilities(
        np.concatenate(documents), counts_to_offsets([len(ids) for ids in documents])
    )
    assert actual == pytest.approx([reference_score(ids) for ids in documents])


def test_gradient_matches_finite_differences(model):
    ids = np.array([3, 9, 1, 10, 10, 4, 7, 8, END_TOKEN_ID, 5, END_TOKEN_ID])
    windows = Windows.of(
        ids,
        np.array([0, 9, 11]),
        model.vocabulary,
        SMALL_ARCHITECTURE.context,
        SMALL_ARCHITECTURE.overlap,
    )

    def loss(weights):
        return -Network(SMALL_ARCHITECTURE, weights).log_probabilities(windows).sum()

    steps = np.eye(len(model.weights)) * 1e-6
    numerical_gradient = [
        (loss(model.weights + step) - loss(model.weights - step)) / 2e-6
        for step in steps
    ]
    assert Network(SMALL_ARCHITECTURE, model.weights).gradient(
        windows
    ) == pytest.approx(numerical_gradient, abs=1e-5)


def test_approximate_gradient_is_close_to_exact_gradient(model):
    ids = np.append(
        np.random.default_rng(0).integers(END_TOKEN_ID, size=500), END_TOKEN_ID
    )
    windows = Windows.of(
        ids, np.array([0, len(ids)]), model.vocabulary, SMALL_ARCHITECTURE.context, 0
    )
    weights = model.weights.astype(np.float32)
    exact, approximate = (
        Network(SMALL_ARCHITECTURE, weights, is_approximate).gradient(windows)
        for is_approximate in (False, True)
    )
    assert 0 < np.linalg.norm(approximate - exact) < 0.03 * np.linalg.norm(exact)


def test_attention_learns_dependencies_beyond_previous_token():
    architecture = Architecture(
        width=16, context=4, classes=12, overlap=0, embeddings=12
    )
    vocabulary = Vocabulary.of(np.ones(12), np.zeros(12, bool), architecture)
    ids = np.array([[token, 9, token, END_TOKEN_ID] for token in range(8)]).ravel()
    windows = Windows.of(ids, np.arange(0, 33, 4), vocabulary, 4, 0)
    network = Network(architecture, initialize_weights(architecture, vocabulary))
    optimizer = Adam(network.flat, 0.02)
    for _ in range(300):
        optimizer.step(network.gradient(windows))
    assert np.exp(network.log_probabilities(windows)[:, 2]).min() > 0.9


def test_held_out_text_is_scored_by_word_order_and_excluded_from_training(spark):
    sentence = " the cat sat on a mat and we saw it"
    rows = [(doc_id, sentence * 200) for doc_id in range(10, 200)]
    rows += [
        (1, sentence * 3),
        (2, " " + " ".join(reversed(sentence.split() * 3))),
        (3, " dog" * 30),
        *EDGE_CASE_ROWS,
    ]
    scored_rows = score_documents(
        make_documents_df(spark, rows), col("doc_id").between(1, 3)
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[1] - 10 > scores[2] > scores[3]
    assert len(scored_rows) == len(rows) and all(
        -math.inf < row.score < 0 for row in scored_rows
    )
    assert scores[-1] == scores[-2] and {
        row.n_subwords for row in scored_rows if row.doc_id in (1, 2, 3)
    } == {31}


def test_scores_are_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_TOKENS_PER_SHARD", 5_000)
    rng = random.Random(0)
    rows = [
        *((doc_id, " ".join(random_words(rng, 100, 300))) for doc_id in range(300)),
        *EDGE_CASE_ROWS,
    ]

    def collect_scores(docs):
        scored_df = score_documents(docs, col("doc_id") % 7 == 0)
        return [
            score for _, score in collect_sorted(scored_df.select("doc_key", "score"))
        ]

    single_partition_scores = collect_scores(make_documents_df(spark, rows).coalesce(1))
    monkeypatch.setattr(lm_scoring, "MAX_SLICES", 2)
    assert collect_scores(
        make_documents_df(spark, rows[::-1]).repartition(5)
    ) == pytest.approx(single_partition_scores, rel=1e-6)


def test_subword_distribution_is_uniform_without_training_rows(spark):
    (row,) = score_documents(
        make_documents_df(spark, [(1, "two words")]), lit(True)
    ).collect()
    assert row.perplexity == pytest.approx(50_257, rel=1e-4)


def test_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert language_model_scores(spark, str(tmp_path)).isEmpty()


def test_unigram_baseline_matches_reference_with_small_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(unigrams, "BROADCAST_WORDS", 5)
    rng = random.Random(0)
    rows = [
        *(
            (doc_id, " ".join(random_words(rng, 40, 300)).title())
            for doc_id in range(30)
        ),
        *EDGE_CASE_ROWS,
    ]
    tokens_by_row = {
        row: [*split_on_whitespace(ascii_lower(row[1])), None] for row in rows
    }
    counts = Counter(
        token
        for row in rows
        if row[0] is None or row[0] % 3
        for token in tokens_by_row[row]
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            row[0],
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens),
        )
        for row, tokens in tokens_by_row.items()
    ]
    result_df = unigrams.unigram_scores(
        make_documents_df(spark, rows), col("doc_id") % 3 == 0
    )
    assert_same_rows(collect_sorted(result_df.drop("doc_key")), sort_rows(expected))


def test_sample_tables(spark, samples):
    assert_matches_reference_sql(
        language_model_scores(spark, str(samples / "sf0.01")),
        "unigram_scores",
        samples / "sf0.01",
    )
