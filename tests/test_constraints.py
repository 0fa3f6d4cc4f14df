"""Tests for schema conformance and constraint validation."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from starloom.operators import constraints, slices
from starloom.operators.conform import conform_to_schema
from starloom.operators.spec import Between, Field, MaxLength, TableSpec
from tests.comparison import collect_sorted

SHELVES = TableSpec(
    "shelves", (Field("shelf", LongType()), Field("name", StringType()))
)
BOXES = TableSpec(
    "boxes",
    (
        Field("box", LongType(), Between(0, 3, optional=True)),
        Field("label", StringType(), MaxLength(2)),
        Field("shelf", LongType(), required=False, parent=SHELVES),
        Field(
            "year",
            IntegerType(),
            Between(1901, 2155, also=(0,)),
            required=False,
            default=0,
        ),
    ),
)


@pytest.fixture
def boxes(spark):
    rows = [
        (1, "😀😀", 1, 0),
        (2, "abc", 9, 1900),
        (2, None, None, None),
        (4, "", 1, 2155),
        (None, "a ", 2, 1901),
    ]
    return spark.createDataFrame(rows, BOXES.schema)


@pytest.fixture
def parents(spark):
    return {
        "shelves": spark.createDataFrame(
            [(1, "a"), (1, "b"), (2, "c"), (None, "d")], SHELVES.schema
        )
    }


def test_conform_matches_by_name_and_fills_only_missing_columns(spark):
    row = (float("nan"), "x", "a", f"{2**53 + 1}.0")
    batch_df = spark.createDataFrame(
        [row], "shelf double, extra string, label string, box string"
    )
    conformed_df = conform_to_schema(batch_df, BOXES.fields)
    assert conformed_df.schema.simpleString() == BOXES.schema.simpleString()
    assert (
        collect_sorted(conformed_df)
        == collect_sorted(conform_to_schema(conformed_df, BOXES.fields))
        == [(2**53 + 1, "a", None, 0)]
    )


def test_conform_does_not_replace_explicit_null_with_default(boxes):
    assert collect_sorted(conform_to_schema(boxes, BOXES.fields)) == collect_sorted(
        boxes
    )


@pytest.mark.parametrize(
    ("given", "value", "wanted"),
    [
        ("string", "seven", IntegerType()),
        ("string", "1.5", IntegerType()),
        ("bigint", 2**31, IntegerType()),
        ("double", 1.5, IntegerType()),
        ("double", float("inf"), LongType()),
        ("string", "1000.00", DecimalType(5, 2)),
        ("decimal(6,3)", Decimal("1.005"), DecimalType(5, 2)),
    ],
)
def test_conform_raises_on_invalid_or_lossy_cast(spark, given, value, wanted):
    with pytest.raises(PySparkException, match="cannot hold"):
        conform_to_schema(
            spark.createDataFrame([(value,)], f"v {given}"), [Field("v", wanted)]
        ).collect()


def test_conform_raises_on_missing_required_column(boxes):
    with pytest.raises(ValueError, match="label"):
        conform_to_schema(boxes.drop("label"), BOXES.fields)


def test_duplicate_keys(boxes):
    result_df = constraints.count_duplicate_keys(boxes, ["box", "label"])
    assert collect_sorted(result_df) == [("box", 5, 1, 1, 1), ("label", 5, 1, 0, 0)]


def test_duplicate_key_check_scales_partitions_with_row_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(slices, "MAX_ROWS_PER_SLICE", 100)
    for row_count in (1_000, 3_000):
        df = spark.range(row_count).selectExpr(
            "id AS box", "if(id < 10, NULL, string(id % 2)) AS label"
        )
        result_df = constraints.count_duplicate_keys(df, ["box", "label"])
        result_df.explain()
        assert (
            re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
            == [str(row_count // 100)] * 2
        )
        assert collect_sorted(result_df) == [
            ("box", row_count, 0, 0, 0),
            ("label", row_count, 10, 2, row_count - 12),
        ]


def test_find_orphan_rows(boxes, parents):
    assert collect_sorted(constraints.find_orphan_rows(boxes, BOXES, parents)) == [
        ("shelf", 2, "shelves", 9)
    ]


def test_violations_by_column(boxes):
    assert collect_sorted(constraints.null_violations(boxes, BOXES)) == [
        ("box", 1, None),
        ("label", 1, 2),
    ]
    assert collect_sorted(constraints.count_domain_violations(boxes, BOXES)) == [
        ("box", 1, 4),
        ("label", 1, 2),
        ("year", 1, 2),
    ]


@pytest.mark.parametrize(
    ("optional_bounds", "of_box_four"), [(False, ""), (True, "domain:box")]
)
def test_violations_by_row(boxes, parents, optional_bounds, of_box_four):
    joined_df, orphan_rules = constraints.join_parent_tables(boxes, BOXES, parents)
    validated_df = constraints.with_violations(
        joined_df, BOXES, orphan_rules, optional_bounds
    )
    assert collect_sorted(validated_df.select("box", "violations")) == [
        (None, "null:box"),
        (1, ""),
        (2, "domain:label,domain:year,orphan:shelf"),
        (2, "null:label"),
        (4, of_box_four),
    ]
