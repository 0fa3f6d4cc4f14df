"""Constraint checks on all seven warehouse tables, run before invalid rows are rejected."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.dates import Period
from starloom.operators.constraints import (
    count_domain_violations,
    count_duplicate_keys,
    null_violations,
    find_orphan_rows,
)
from starloom.operators.projection import union_with_label
from starloom.operators.spec import TableSpec
from starloom.plans.scratch import materialize
from starloom.sources.operational import SourceLike
from starloom.warehouse.loading import build_tables
from starloom.warehouse.schema import CALENDAR, FACT_PAYMENT, FACTS, TABLES


def _check_each_table(
    tables: Mapping[str, DataFrame],
    check: Callable[[DataFrame, TableSpec], DataFrame],
    specs: Sequence[TableSpec] = TABLES,
) -> DataFrame:
    return union_with_label(
        "table_name", {spec.name: check(tables[spec.name], spec) for spec in specs}
    )


def check_primary_key(
    spark: SparkSession, source: SourceLike, calendar: Period = CALENDAR
) -> DataFrame:
    """Count nulls and duplicates in each table's primary key and business key.

    Duplicate business keys are expected when a film has multiple category links; primary keys should be unique.
    """
    tables = build_tables(spark, source, calendar)
    tables[FACT_PAYMENT.name] = materialize(tables[FACT_PAYMENT.name])
    return _check_each_table(
        tables,
        lambda df, spec: count_duplicate_keys(
            df, [spec.primary_key, spec.business_key]
        ),
    )


def check_foreign_key(
    spark: SparkSession, source: SourceLike, calendar: Period = CALENDAR
) -> DataFrame:
    """Return the fact rows that violate any of the eight declared foreign keys."""
    tables = build_tables(spark, source, calendar)
    return _check_each_table(
        tables, lambda df, spec: find_orphan_rows(df, spec, tables), FACTS
    )


def check_not_null(
    spark: SparkSession, source: SourceLike, calendar: Period = CALENDAR
) -> DataFrame:
    """Count nulls in each required column and report the key of the first violating row."""
    tables = build_tables(spark, source, calendar)
    return _check_each_table(tables, null_violations).withColumnRenamed(
        "bad_rows", "null_rows"
    )


def check_domain(
    spark: SparkSession, source: SourceLike, calendar: Period = CALENDAR
) -> DataFrame:
    """Count values outside each column's declared length or range and report the key of the first violating row.

    ``optional_bound`` flags the ID range constraints, which a refresh only enforces on request.
    """

    def check_table(df: DataFrame, spec: TableSpec) -> DataFrame:
        optional_bound_cols = [
            field.name
            for field in spec.fields
            if field.bound is not None and field.bound.optional
        ]
        is_optional = (
            col("column_name").isin(optional_bound_cols).alias("optional_bound")
        )
        return count_domain_violations(df, spec).select(
            "column_name", is_optional, "bad_rows", "first_row_key"
        )

    return _check_each_table(build_tables(spark, source, calendar), check_table)
