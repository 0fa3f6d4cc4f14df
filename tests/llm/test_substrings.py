"""Tests for the FM-index and substring deduplication against brute-force searches in Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import hash_filter, substrings
from starloom.llm.batches import shingle_hashes
from starloom.llm.fm_index import NO_POSITION, SEPARATOR, FMIndex, WaveletTree
from starloom.llm.queries import repeated_passages
from starloom.llm.substrings import deduplicate_substrings
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    apply_random_edits,
    make_documents_df,
    random_words,
    split_on_whitespace,
)


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 300),
    st.integers(0, 300),
    st.integers(1, 5),
    st.integers(1, 9),
    st.randoms(),
)
def test_matching_statistics_agree_with_brute_force(
    text_length, stream_length, alphabet_size, depth, rng
):
    weights = [1, *[12] * alphabet_size]
    text = bytes(
        [*rng.choices(range(alphabet_size + 1), weights, k=text_length), SEPARATOR]
    )
    stream = bytes(
        rng.choices(range(alphabet_size + 2), [*weights, 1], k=stream_length)
    )

    def occurs_in_text(start, length):
        substring = stream[start : start + length]
        return (
            len(substring) == length
            and SEPARATOR not in substring
            and substring in text
        )

    index = FMIndex(np.array(list(text)), np.arange(len(text)), depth)
    match_lengths, match_positions = index.matching_statistics(
        np.array(list(stream), np.int64)
    )
    starts = range(len(stream))
    assert match_lengths.tolist() == [
        max(length for length in range(depth + 1) if occurs_in_text(start, length))
        for start in starts
    ]
    assert match_positions.tolist() == [
        (
            text.find(stream[start : start + depth])
            if occurs_in_text(start, depth)
            else NO_POSITION
        )
        for start in starts
    ]


def test_wavelet_tree_has_correct_ranks_and_near_entropy_size():
    counts = 20_000 // np.arange(2_000, 0, -1) ** 2 + 1
    rng = np.random.default_rng(0)
    symbols = rng.permutation(np.repeat(np.arange(len(counts)), counts))
    tree = WaveletTree(symbols)
    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert entropy <= tree.size < entropy + len(symbols)

    query_symbols = rng.permutation(len(counts))
    positions = rng.integers(0, len(symbols) + 1, len(counts))
    expected = [
        (symbols < symbol).sum() + (symbols[:position] == symbol).sum()
        for symbol, position in zip(query_symbols, positions)
    ]
    assert tree.sorted_rank(query_symbols, positions).tolist() == expected


def expected_deduplicated_rows(rows, window):
    seen, results = set(), {}
    for row in sort_rows(set(rows)):
        words, removed = split_on_whitespace(row[1]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        results[row] = (
            row[0],
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
    return sort_rows(results[row] for row in rows)


@pytest.fixture(scope="module")
def repetitive():
    rng = random.Random(0)
    passage = random_words(rng, 60)
    article = random_words(rng, 700)
    book = random_words(rng, 20_000)
    texts = [
        random_words(rng, 30)
        + passage[rng.randrange(45) :]
        + random_words(rng, rng.randrange(9))
        for _ in range(30)
    ]
    texts += [
        apply_random_edits(rng, article, num_edits) for num_edits in (0, 0, 3, 30)
    ]
    texts += [
        ["la"] * 19,
        ["la"] * 21,
        ["do", "re", "mi"] * 40,
        passage * 3,
        [word.upper() for word in passage],
    ]
    texts += [random_words(rng, 900, vocabulary=2) for _ in range(4)]
    texts += [book, book[9_000:12_000], ["é" * 40 + str(i % 25) for i in range(60)]]
    rng.shuffle(texts)
    rows = [
        (doc_id, rng.choice([" ", "\r\n"]).join(words))
        for doc_id, words in enumerate(texts)
    ]
    return [
        *rows,
        *[(-9, " ".join(passage[20:]))] * 4,
        (None, " ".join(passage[:25])),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    ("window", "max_copies", "slots"),
    [(20, 1_000, 2**19), (20, 3, 1), (3, 50, 2**19)],
    ids=["usual", "hot anchors and a full filter", "short windows"],
)
def test_deduplication_matches_sequential_scan(
    spark, monkeypatch, repetitive, window, max_copies, slots
):
    monkeypatch.setattr(substrings, "MAX_ANCHOR_COPIES", max_copies)
    monkeypatch.setattr(hash_filter, "SLOTS", slots)
    result_rows = deduplicate_substrings(
        make_documents_df(spark, repetitive), window
    ).collect()
    actual = sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in result_rows
    )
    assert actual == expected_deduplicated_rows(repetitive, window)


@pytest.mark.parametrize("bits", [64, 8], ids=["sound hashes", "colliding hashes"])
def test_index_verifies_hot_windows_found_by_multiple_tasks(
    spark, monkeypatch, repetitive, bits
):
    monkeypatch.setattr(substrings, "MAX_ANCHOR_COPIES", 2)
    monkeypatch.setattr(substrings, "MAX_LOT_COPIES", 2 if bits == 64 else 1_000)
    monkeypatch.setattr(substrings, "_SIFTED_BYTES", 2_000)
    monkeypatch.setattr(
        substrings,
        "shingle_hashes",
        lambda *args: shingle_hashes(*args) >> np.uint64(64 - bits),
    )
    rows = [row for row in repetitive if len(row[1] or "") < 10_000]
    result_rows = deduplicate_substrings(make_documents_df(spark, rows)).collect()
    actual = sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in result_rows
    )
    assert actual == expected_deduplicated_rows(rows, substrings.WINDOW_WORDS)


def test_preserves_whitespace_in_remaining_text(spark):
    result_df = deduplicate_substrings(
        make_documents_df(spark, [(2, "Où\n\ta b c  d\n\nend a b c"), (1, "a b c")]), 3
    )
    removed_spans = [{"start": 1, "end": 4}, {"start": 6, "end": 9}]
    assert collect_sorted(result_df) == [
        (1, 3, 0, [], "a b c"),
        (2, 9, 6, removed_spans, "Où\n\td\n\nend "),
    ]


def test_empty_input(spark):
    assert deduplicate_substrings(make_documents_df(spark, [])).isEmpty()


def test_sample_tables(spark, samples):
    assert_matches_reference_sql(
        repeated_passages(spark, str(samples / "sf0.01")),
        "repeated_passages",
        samples / "sf0.01",
    )
