"""Tests for benchmark decontamination against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from starloom.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from starloom.llm.queries import benchmark_contamination
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_matches_reference_sql,
    assert_native_plan,
    apply_random_edits,
    make_documents_df,
    random_words,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def contains(passage, window, rule):
    width = min(rule.shingle, len(window))
    matches = [
        passage[i : i + width] == window[i : i + width]
        for i in range(len(window) - width + 1)
    ]
    return sum(
        matches
    ) * rule.min_containment.denominator >= rule.min_containment.numerator * len(
        matches
    )


def expected_row(row, items, rule):
    words = tokenize(row[1])
    hit_positions = set()
    matched_ids = set()
    for item_id, text in items:
        item_words = tokenize(text)
        for window in (
            item_words[i : i + rule.window]
            for i in range(max(len(item_words) - rule.window + 1, 1))
            if item_words
        ):
            for start in range(len(words) - len(window) + 1):
                if contains(words[start : start + len(window)], window, rule):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add("" if item_id is None else str(item_id))
    return (
        row[0],
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(), ContaminationRule(min_containment=Fraction(2, 3))],
    ids=["exact", "tolerant"],
)
def test_contamination_matches_brute_force_search(spark, rule):
    rng = random.Random(0)
    long_items = [
        random_words(rng, length, vocabulary=30) for length in (13, 14, 30, 30)
    ]
    items = [(i + 8, " ".join(words)) for i, words in enumerate(long_items)]
    items += [
        (8, "École, the ID"),
        (1, "lone"),
        (2, "very SAME"),
        (None, "has no id"),
        (3, None),
        (4, "?!"),
        items[0],
    ]
    items += [(5, "la " * 15), (6, items[2][1])]
    texts = [
        random_words(rng, rng.randrange(3) * 20, 30)
        + apply_random_edits(rng, item, rng.randrange(3))
        + random_words(rng, rng.randrange(2))
        for item in long_items * 6
    ]
    texts += [
        long_items[0][:12],
        long_items[0] * 2,
        ["la"] * 30,
        ["école", "the", "id"],
        ["École", "THE", "id"],
    ]
    texts += [long_items[0] + ["pad"] * 247, long_items[0] + ["pad"] * 248]
    rows = [
        *(
            (doc_id, rng.choice([" ", ",\n", "_"]).join(words))
            for doc_id, words in enumerate(texts)
        ),
        *EDGE_CASE_ROWS,
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), rule
    )
    assert collect_sorted(result_df.select(*COLUMNS)) == sort_rows(
        expected_row(row, items, rule) for row in rows
    )


def test_finds_match_at_end_of_long_document(spark):
    docs = make_documents_df(spark, [(1, "some filler " * 100_000 + "the question")])
    result_df = find_contamination(
        docs, make_benchmark_df(spark, [(7, "The question?")])
    )
    assert collect_sorted(result_df) == [
        (1, 200_002, 2, [{"start": 200_000, "end": 200_002}], ["7"], False)
    ]


def test_drops_only_contaminated_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, "a different one"), (2, "has no id")])
    )
    assert clean_df.columns == docs.columns
    dropped_rows = [
        (-7, "and with a different one"),
        (None, "another text that has no id"),
    ]
    assert collect_sorted(clean_df.select("doc_id", "text")) == sort_rows(
        row for row in EDGE_CASE_ROWS if row not in dropped_rows
    )


def test_empty_tables(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()
    assert collect_sorted(
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        )
    ) == [(1, 2, 0, [], [], False)]


def test_sample_tables(spark, samples):
    result_df = benchmark_contamination(spark, str(samples / "sf0.01"))
    assert_native_plan(result_df)
    assert_matches_reference_sql(
        result_df, "benchmark_contamination", samples / "sf0.01"
    )
