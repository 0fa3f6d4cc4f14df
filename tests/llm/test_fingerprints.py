"""Tests for Merkle fingerprints: equality, similarity and change detection."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import array_except, col, size

from starloom.llm.fingerprints import (
    changed_paragraphs,
    fingerprint_documents,
    sentence_similarity,
)
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    apply_random_edits,
    make_documents_df,
    random_words,
)


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def split_sentences(line):
    sentences, seen_terminator = [""], False
    for character in f"{line}\n":
        if seen_terminator and character not in ".!?。 \t\n\v\f\r":
            sentences = [*sentences, ""]
            seen_terminator = False
        sentences[-1] += character
        seen_terminator |= character in ".!?。"
    return sentences


def reference_root_hash(text):
    sections = [[]]
    for line in (text or "").split("\n"):
        paragraph_hash = digest(
            "paragraph",
            *(
                f"{digest(sentence)}{len(sentence)}"
                for sentence in split_sentences(line)
            ),
        )
        sections[-1].append(paragraph_hash)
        if paragraph_hash[0] in "01" or not line.strip(" \t\v\f\r"):
            sections.append([])
    return digest(
        "document",
        *(
            digest("section", *paragraph_hashes)
            for paragraph_hashes in sections
            if paragraph_hashes
        ),
    )


def compare_fingerprints(spark, pairs):
    pairs_df = spark.createDataFrame(
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "id int, a string, b string",
    )
    trees_df = fingerprint_documents(
        fingerprint_documents(pairs_df, "a", "old"), "b", "new"
    )
    old, new = col("old"), col("new")
    num_changed_sections = size(array_except("new.sections.hash", "old.sections.hash"))
    return [
        row[1:]
        for row in collect_sorted(
            trees_df.select(
                "id",
                sentence_similarity(old, new),
                changed_paragraphs(old, new),
                num_changed_sections,
            )
        )
    ]


def test_root_hashes_are_equal_iff_texts_are_equal(spark):
    texts = [
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "a\r\nb",
        "ab",
        "\n",
        "\n".join(random_words(random.Random(0), 300)),
    ]
    texts += ["a. b", "a.b", "a.\nb", "a.  b", "... a?! . b。c", "."]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = fingerprint_documents(make_documents_df(spark, rows)).select(
        "doc_id", "tree.root"
    )
    assert_native_plan(result_df)
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, reference_root_hash(text)) for doc_id, text in rows
    )
    assert len({reference_root_hash(text) for _, text in rows}) == len(
        {text or "" for _, text in rows}
    )


def test_detects_changed_paragraphs_and_weights_similarity_by_length(spark):
    rng = random.Random(0)
    old = [f"paragraph {i} " + "é" * rng.randrange(30) for i in range(80)]
    versions = [
        apply_random_edits(rng, old, num_edits) for num_edits in (0, 1, 2, 5, 20, 300)
    ]
    results = compare_fingerprints(
        spark, [("\n".join(old), "\n".join(new)) for new in versions]
    )

    def total_length(lines):
        return sum(len(line) + 1 for line in lines)

    for (similarity, changed_indices, _), new in zip(results, versions):
        assert changed_indices == [i for i, line in enumerate(new) if line not in old]
        assert similarity == pytest.approx(
            2
            * total_length(set(old) & set(new))
            / (total_length(set(old)) + total_length(set(new)))
        )


def test_insertion_into_long_document_changes_at_most_two_sections(spark):
    lines = [f"line {i}" for i in range(50_000)]
    ((similarity, changed_indices, num_changed_sections),) = compare_fingerprints(
        spark, [("\n".join(lines), "\n".join([*lines[:7], "news", *lines[7:]]))]
    )
    assert (
        0.999 < similarity < 1 and changed_indices == [7] and num_changed_sections <= 2
    )


def test_similarity_counts_unchanged_sentences_in_edited_paragraph(spark):
    pairs = [("One. Two! Old?", "One. Two! New?"), ("One. Two!", "Six. Ten!")]
    assert compare_fingerprints(spark, pairs) == [
        (pytest.approx(2 / 3), [0], 1),
        (0.0, [0], 1),
    ]


def test_null_text_is_treated_as_empty(spark):
    assert compare_fingerprints(spark, [(None, ""), (None, "a")]) == [
        (1.0, [], 0),
        (0.0, [0], 1),
    ]


def test_empty_input(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()
