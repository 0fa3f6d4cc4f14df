"""Tests comparing column expressions with plain Python equivalents."""

from __future__ import annotations

import random
import sys
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from starloom.functions import dates
from starloom.functions.dates import Period
from starloom.functions.text import join_text, normalize_match_key, strip_text
from starloom.functions.values import (
    exceeds_flag,
    flag_label,
    nullable_int,
    sentinel_key,
    share_of_total,
)


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_elapsed_time_matches_python_across_dst_transitions(spark):
    rng = random.Random(0)
    starts = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 11, 1, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    deltas = [
        timedelta(days=days, microseconds=micros)
        for days in (-400, -1, 0, 4, 900_000)
        for micros in (-1, 0, 1)
    ]
    deltas += [timedelta(seconds=rng.uniform(-1e6, 1e6)) for _ in range(50)]
    rows = [(str(start), str(start + delta)) for start in starts for delta in deltas]
    start = dates.as_timestamp("a")
    end = dates.as_timestamp("b")

    assert (
        evaluate(spark, "a string, b string", rows, dates.elapsed_days(start, end))
        == [delta.days for delta in deltas] * 3
    )
    expected_seconds = [
        Decimal(delta // timedelta(microseconds=1)) / 10**6 for delta in deltas
    ] * 3
    assert (
        evaluate(spark, "a string, b string", rows, dates.elapsed_seconds(start, end))
        == expected_seconds
    )


def test_calendar_attributes_in_session_timezone_dst_gap(spark):
    strings_df = spark.createDataFrame([("2026-03-08 02:30:01",), (None,)], "t string")
    timestamps_df = strings_df.select(dates.as_timestamp("t").alias("t"))
    attributes = [*dates.date_parts("t").values(), *dates.date_names("t").values()]
    actual = timestamps_df.select(
        dates.date_key("t"), dates.hour_start("t").cast("string"), *attributes
    ).collect()
    assert list(map(tuple, actual)) == [
        (20260308, "2026-03-08 02:00:00", 8, 3, 1, 2026, "Sunday", "March"),
        (None,) * 8,
    ]


@pytest.mark.parametrize("convert", [dates.as_timestamp, dates.as_date])
def test_conversion_raises_on_invalid_date(spark, convert):
    with pytest.raises(PySparkException, match="2025-02-30"):
        evaluate(spark, "t string", [("2025-02-30",)], convert("t"))


def test_period():
    assert Period.years(2005, 2026).day_count == 8_035
    assert Period.parse("2024-02-28..2024-03-01").date_keys == (20240228, 20240301)
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2026, 1, 2), date(2026, 1, 1))


def test_strip_text_matches_python_strip(spark):
    padding = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace()
    ]
    padding += ["\N{ZERO WIDTH SPACE}", "\N{ZERO WIDTH NO-BREAK SPACE}"]
    texts = [f"{char}{char}a{char}b{char}" for char in padding]
    assert evaluate(
        spark, "t string", [(text,) for text in texts], strip_text("t")
    ) == [text.strip() for text in texts]


def test_join_text_returns_default_when_any_part_is_null(spark):
    rows = [("Dee", "Fox"), ("Dee", None), ("", "")]
    assert evaluate(
        spark, "a string, b string", rows, join_text("a", "b", default="?")
    ) == ["Dee Fox", "?", " "]


def test_match_key_lowercases_and_trims_only_spaces(spark):
    rows = [(" ÉMILE ",), ("\tA",), ("  ",), (None,)]
    assert evaluate(spark, "t string", rows, normalize_match_key("t")) == [
        "émile",
        "\ta",
        None,
        None,
    ]


def test_flag_label_is_active_only_when_flag_equals_one(spark):
    assert (
        evaluate(spark, "f int", [(1,), (0,), (2,), (None,)], flag_label("f"))
        == ["Active"] + ["Inactive"] * 3
    )


def test_exceeds_flag_is_never_null(spark):
    rows = [(4, 3), (3, 3), (None, 3), (None, -1), (30, None)]
    assert evaluate(spark, "a int, b int", rows, exceeds_flag("a", "b")) == [
        1,
        0,
        0,
        1,
        0,
    ]


def test_nullable_ids(spark):
    floats = [(7.9,), (float("nan"),), (None,)]
    assert evaluate(spark, "v double", floats, nullable_int("v")) == [7, None, None]
    assert evaluate(spark, "v double", floats, sentinel_key("v")) == [7, -1, -1]
    assert evaluate(spark, "v bigint", [(2**53 + 1,)], sentinel_key("v")) == [2**53 + 1]


def test_share_of_total_is_null_for_non_positive_total(spark):
    assert evaluate(
        spark, "a int, b int", [(1, 4), (1, 0), (1, -4)], share_of_total("a", "b")
    ) == [0.25, None, None]
