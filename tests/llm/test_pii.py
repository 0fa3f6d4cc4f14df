"""Tests for PII detection and redaction against Python reference regexes. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq

from starloom.llm.pii import find_personal_data, redact_personal_data
from starloom.llm.queries import BASE_KINDS, personal_data
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    make_documents_df,
    get_physical_plan,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_digits = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, validator) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if validator(match[0])
    ]


def collect_pii_matches(spark, texts):
    rows = (
        find_personal_data(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"..  --@@+()_%\n",
        "a",
        "é",
        "😀",
        "1",
        "25",
        "256",
        "0" * 12,
        "a@b.c",
        "1.2.3.4",
        " order ",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111111",
        "+1 (555) 555-0100",
        "+49 30",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 14))))
        for doc_id in range(3_000)
    ]
    rows += [*EDGE_CASE_ROWS[:-1], (-9, "é a@b.c 1.1.1.1, " * 700)]
    result_rows = find_personal_data(make_documents_df(spark, rows)).collect()
    spans = sort_rows(
        (row.doc_id, [span[:3] for span in row.spans if span.kind in BASE_KINDS])
        for row in result_rows
    )
    assert spans == sort_rows((doc_id, reference_spans(text)) for doc_id, text in rows)


def test_validates_iban_and_card_checksums(spark):
    valid_iban = "GB82 WEST 1234 5698 7654 32"
    invalid_iban = "GB82 WEST 1234 5698 7654 33"
    texts = [
        f"to {valid_iban}.",
        f"to {invalid_iban}.",
        "4111-1111-1111-1111",
        "4111-1111-1111-1112",
    ]
    assert collect_pii_matches(spark, texts) == [
        [("iban", valid_iban, 0.8)],
        [],
        [("card", texts[2], 0.8)],
        [],
    ]


def test_iban_match_excludes_trailing_uppercase_or_numeric_word(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
        "NO93 8601 1117 947",
    ]
    texts = [
        f"{iban} {suffix}" for iban in ibans for suffix in ("BIC", "2024", "EUR 100")
    ]
    actual = [
        [text for kind, text, _ in spans if kind == "iban"]
        for spans in collect_pii_matches(spark, texts)
    ]
    assert actual == [[iban] for iban in ibans for _ in range(3)]


def test_local_phone_number_requires_context_keyword(spark):
    numbers = ["(555) 555-0100", "555.555.0100", "020 7946 0958"]
    assert collect_pii_matches(spark, [f"Tel: {number}." for number in numbers]) == [
        [("local_phone", n, 0.65)] for n in numbers
    ]
    assert not any(
        collect_pii_matches(
            spark, [*numbers, "call on 2024-01-02", "call 1234 5678 9012 3456"]
        )
    )
    assert collect_pii_matches(spark, ["call +1 (555) 555-0100"]) == [
        [("phone", "+1 (555) 555-0100", 1.0)]
    ]


def test_detects_ipv6_addresses_but_not_timestamps_or_source_code(spark):
    addresses = ["2001:db8::1", "2001:0db8:0:0:0:ff00:42:8329"]
    assert collect_pii_matches(spark, [f"[{address}]:80" for address in addresses]) == [
        [("ipv6", a, 0.7)] for a in addresses
    ]
    assert not any(
        collect_pii_matches(
            spark,
            [
                "12:30:45",
                "face::add",
                "1::2::3",
                "1:::2:3",
                "00:1a:2b:3c:4d:5e",
                "1:" * 9_999,
            ],
        )
    )


def test_context_adjusts_score_but_never_suppresses_high_confidence_kinds(spark):
    key = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"
    texts = [
        f'TOKEN = "{key}"',
        f"commit {key}",
        "ssn 123-45-6789",
        "123-45-6789",
        "Amex 378282246310005",
    ]
    texts += ["host 10.0.0.1", "version 10.0.0.1", f"token {'far ' * 20}{key}"]
    assert collect_pii_matches(spark, texts) == [
        [("secret", key, 0.65)],
        [],
        [("ssn", "123-45-6789", 0.65)],
        [],
        [("short_card", "378282246310005", 0.65)],
        [("ip", "10.0.0.1", 1.0)],
        [("ip", "10.0.0.1", 0.5)],
        [],
    ]


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " x@y.z",
        "1." * 20_000 + "@",
    ]
    assert [len(matches) for matches in collect_pii_matches(spark, texts)] == [
        0,
        0,
        1,
        5_000,
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    cases = {
        "😀 ann@example.com, 10.0.0.1.": "😀 [EMAIL], [IP].",
        "1.1.1.1_2.2.2.2@example.com end": "[EMAIL] end",
        "4111111111111111+1 555 555 0100": "[CARD][PHONE]",
    }
    docs = make_documents_df(spark, [*enumerate(cases), *EDGE_CASE_ROWS])
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert collect_sorted(redacted_df.select("doc_id", "text")) == sort_rows(
        [*enumerate(cases.values()), *EDGE_CASE_ROWS]
    )


def test_empty_input(spark):
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()


def test_sample_tables(spark, samples):
    def expected_row(doc):
        spans = reference_spans(doc["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return (
            doc["doc_id"],
            *(sum(span[0] == kind for span in spans) for kind in BASE_KINDS),
            digest,
        )

    result_df = personal_data(spark, str(samples / "sf0.01"))
    assert_native_plan(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    docs = pq.read_table(samples / "sf0.01" / "documents.parquet").to_pylist()
    assert collect_sorted(result_df.drop("spans")) == sort_rows(map(expected_row, docs))
