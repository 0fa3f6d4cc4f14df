"""Tests for license scanning against brute-force template containment at every word offset."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import pyarrow as pa
import pytest

from starloom.llm.license_templates import TEMPLATES, LicenseTemplate
from starloom.llm.licenses import LicenseScanner, ScanSettings, scan_licenses
from starloom.llm.queries import document_licenses, read_table
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    random_words,
)


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, ScanSettings())


def test_each_template_matches_at_any_offset_and_outranks_similar_templates(scanner):
    rng = random.Random(0)
    for template in TEMPLATES:
        prefixes = ["é 😀 " * rng.randrange(70) for _ in range(6)]
        results = scanner.scan(
            pa.array(
                [f"{prefix}{template.text.upper()} and so on" for prefix in prefixes]
            )
        )
        length = len(template.text.rstrip("."))
        assert results == [
            [(template.license, template.terms, len(prefix), len(prefix) + length, 1.0)]
            for prefix in prefixes
        ]


def test_lsh_finds_all_matches_meeting_containment_threshold():
    rng = random.Random(1)
    originals = [
        random_words(rng, length, 10**6)
        for length in (4, 7, 8, 9, 16, 17, 33, 64, 65, 200)
    ]
    scanner = LicenseScanner(
        [
            LicenseTemplate(str(len(words)), "reserved", " ".join(words))
            for words in originals
        ],
        ScanSettings(),
    )
    outcomes = set()
    for original in originals * 30:
        mutated = [word if rng.random() > 0.1 else "other" for word in original]
        is_contained = 5 * len(
            set(pairwise(original)) & set(pairwise(mutated))
        ) >= 4 * (len(original) - 1)
        (notices,) = scanner.scan(
            pa.array(
                [
                    " ".join(
                        random_words(rng, rng.randrange(300))
                        + mutated
                        + random_words(rng, 400)
                    )
                ]
            )
        )
        assert [notice[0] for notice in notices] == [str(len(original))] * is_contained
        outcomes.add(is_contained)
    assert outcomes == {True, False}


def test_band_count_bounds_false_negative_rate():
    settings = ScanSettings()
    assert all(
        (1 - jaccard**2) ** settings.bands(jaccard) <= settings.max_miss
        for jaccard in (0.05, 0.25, 0.9)
    )


def test_does_not_match_scattered_words_or_across_documents(scanner):
    scattered = (" filler" * 30 + " ").join(
        ["released under", "under the", "the MIT", "MIT license"]
    )
    assert (
        scanner.scan(
            pa.array(
                [scattered, "for all", "rights reserved", "all rights", "reserved"]
            )
        )
        == [[]] * 5
    )


def test_reports_most_restrictive_terms_and_null_for_edge_case_rows(spark):
    multi_license_text = (
        "Licensed under CC BY-NC 4.0.\n"
        + "filler " * 100_000
        + "Released under the MIT License. " * 2
    )
    result_df = scan_licenses(
        make_documents_df(spark, [(1, multi_license_text), *EDGE_CASE_ROWS])
    )
    expected = [
        (1, ["CC-BY-NC-4.0", "MIT"], "non-commercial", 3),
        *((doc_id, [], None, 0) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert collect_sorted(
        result_df.selectExpr("doc_id", "licenses", "terms", "size(notices)")
    ) == sort_rows(expected)


def test_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_sample_tables(spark, samples):
    phrases = {
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "general public license version 3",
        "LicenseRef-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    data_dir = str(samples / "sf0.01")
    result_df = document_licenses(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    for row in result_df.join(read_table(spark, data_dir), "doc_id").collect():
        normalized_text = " ".join(re.findall(r"\w+", row.text.lower()))
        assert row.licenses == ",".join(
            name for name, phrase in phrases.items() if phrase in normalized_text
        )
