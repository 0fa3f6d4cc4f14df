"""Tests for lookup joins and projections."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from starloom.operators import joins, key_filters
from starloom.operators.joins import HierarchyLevel
from starloom.operators.projection import cast_keys, drop_optional, fill_defaults
from tests.comparison import collect_sorted


@pytest.fixture
def copies(spark):
    return spark.createDataFrame(
        [(1, 10), (2, 20), (3, 99), (4, None)], "copy bigint, film bigint"
    )


@pytest.fixture
def film_keys(spark):
    rows = [(10, 5, "a"), (20, 7, "c"), (20, 6, "b"), (None, 8, "d")]
    return spark.createDataFrame(rows, "film bigint, key bigint, note string")


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [(1, 5, "a"), (2, 6, "b"), (2, 7, "c"), (3, 1, None), (4, 1, None)]),
        (
            {"on_duplicate": "first", "default": None},
            [(1, 5, "a"), (2, 6, "b"), (3, None, None), (4, None, None)],
        ),
    ],
)
def test_lookup_key(copies, film_keys, options, expected):
    result_df = joins.lookup_key(
        copies, film_keys, "film", "key", carry="note", **options
    )
    assert collect_sorted(result_df.select("copy", "key", "note")) == expected


def test_lookup_key_raises_on_duplicate_business_keys_in_error_mode(copies, film_keys):
    with pytest.raises(ValueError, match="film 20 has 2"):
        joins.lookup_key(copies, film_keys, "film", "key", on_duplicate="error")


def test_map_attribute_uses_last_match(copies, film_keys):
    result_df = joins.map_attribute(copies, film_keys, "film", "note", order_by=["key"])
    assert collect_sorted(result_df.select("copy", "note")) == [
        (1, "a"),
        (2, "c"),
        (3, None),
        (4, None),
    ]


def test_enrich_raises_on_column_name_collision(copies):
    with pytest.raises(ValueError, match="rename"):
        joins.enrich(copies, copies, "copy", "film")


def test_flatten_keeps_unmatched_rows(spark, copies):
    films_df = spark.createDataFrame(
        [(10, "Alpha", 1), (20, "Beta", 9)],
        "film bigint, title string, language bigint",
    )
    languages_df = spark.createDataFrame([(1, "English")], "id bigint, name string")
    flattened_df = joins.flatten(
        copies,
        [
            HierarchyLevel(films_df, "film", "title"),
            HierarchyLevel(languages_df, {"language": "id"}, {"spoken": "name"}),
        ],
    )
    expected = [
        (1, "Alpha", "English"),
        (2, "Beta", None),
        (3, None, None),
        (4, None, None),
    ]
    assert collect_sorted(flattened_df.select("copy", "title", "spoken")) == expected


@pytest.mark.parametrize("limit", [0, 100], ids=["shuffled", "broadcast"])
def test_key_filters_use_null_safe_equality(copies, film_keys, monkeypatch, limit):
    monkeypatch.setattr(key_filters, "MAX_BROADCAST_KEYS", limit)
    assert collect_sorted(key_filters.semi_join(copies, film_keys, ["film"])) == [
        (1, 10),
        (2, 20),
        (4, None),
    ]
    assert collect_sorted(key_filters.anti_join(copies, film_keys, ["film"])) == [
        (3, 99)
    ]


@pytest.mark.usefixtures("tiny_limits")
def test_as_of_join_uses_effective_version_even_if_value_is_null(spark):
    events_df = spark.createDataFrame(
        [(1, 4, 1), (1, 5, 2), (1, 9, 3), (2, 9, 4), (None, 9, 5)],
        "who int, at int, id int",
    )
    version_rows = [
        (1, None, None, "first"),
        (1, 5, 8, "won"),
        (1, 5, 7, "lost"),
        (1, 8, 1, None),
    ]
    version_rows += [(2, 10, 1, "too late"), (None, 0, 1, "nobody's")]
    versions_df = spark.createDataFrame(
        version_rows, "who int, since int, edit int, state string"
    )
    result_df = joins.as_of_join(
        events_df, versions_df, "who", ("at", "id"), ("since", "edit"), ["state"]
    )
    assert collect_sorted(result_df.select("id", "state")) == [
        (1, "first"),
        (2, "won"),
        (3, None),
        (4, None),
        (5, None),
    ]


def test_cast_keys_casts_to_bigint_and_raises_on_null_id(spark, copies):
    mixed_types_df = spark.createDataFrame([("7", 8.0, 9)], "a string, b double, c int")
    assert cast_keys(mixed_types_df, "a", "b", "c").dtypes == [
        ("a", "bigint"),
        ("b", "bigint"),
        ("c", "bigint"),
    ]
    assert collect_sorted(cast_keys(mixed_types_df, "a", "b", "c")) == [(7, 8, 9)]
    with pytest.raises(PySparkException, match="required id film is null"):
        cast_keys(copies, "film").collect()


def test_defaults_replace_null_and_nan_only(spark):
    df = spark.createDataFrame(
        [(None, float("nan")), ("", 2.0)], "rating string, length double"
    )
    filled_df = fill_defaults(drop_optional(df, "absent"), {"rating": "G", "length": 0})
    assert collect_sorted(filled_df) == [("", 2.0), ("G", 0.0)]
