"""Relational constraint checks (NOT NULL, domain, primary key and foreign key) as Spark jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.values import zero_if_null
from starloom.operators.aggregates import (
    repartition_for_aggregation,
    compute_column_metrics,
    summarize,
)
from starloom.operators.joins import enrich
from starloom.operators.projection import union_with_label
from starloom.operators.spec import Bound, TableSpec

VIOLATIONS_COLUMN = "violations"
"""Column listing the rules a row violates, e.g. ``'null:city,domain:email'``, or '' for a valid row."""

RULE_KINDS = ("null", "domain", "orphan")


def null_rules(spec: TableSpec) -> dict[str, Column]:
    """Return the NOT NULL violation condition for each required column."""
    return {field.name: isnull(field.name) for field in spec.fields if field.required}


def domain_rules(spec: TableSpec, optional_bounds: bool) -> dict[str, Column]:
    """Return the out-of-bounds condition for each bounded column."""
    return {
        field.name: field.bound.broken_by(field.name)
        for field in spec.fields
        if field.bound is not None and (optional_bounds or not field.bound.optional)
    }


def join_parent_tables(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Join each foreign key to its parent table without duplicating rows.

    Returns the joined DataFrame and, for each foreign key, a condition that identifies its orphan rows.
    """
    orphan_rules = {}
    for field in spec.foreign_keys:
        key = field.parent.primary_key
        match_col = f"_parent_{field.name}"
        # Re-derive the key as an aggregate so that AQE can still split a hot key on the left side.
        parent_keys = (
            parents[field.parent.name].groupBy(key).agg(F.max(key).alias(match_col))
        )
        df = enrich(df, parent_keys, {field.name: match_col}, match_col)
        orphan_rules[field.name] = isnotnull(field.name) & isnull(match_col)
    return df, orphan_rules


def with_violations(
    df: DataFrame,
    spec: TableSpec,
    orphan_rules: Mapping[str, Column],
    optional_bounds: bool = False,
    extra_bounds: Mapping[str, Bound] | None = None,
) -> DataFrame:
    """Check all row-level rules in one pass and return the declared columns plus ``violations``.

    ``orphan_rules`` maps each foreign key to a condition that is true when its parent row is missing.
    ``extra_bounds`` holds additional bounds by column, such as those of the target table.
    """
    foreign_key_rules = {
        field.name: orphan_rules[field.name] for field in spec.foreign_keys
    }
    bound_rules = domain_rules(spec, optional_bounds)
    for name in spec.columns:
        if extra_bounds and name in extra_bounds:
            bound_rules[name] = extra_bounds[name].broken_by(name) | bound_rules.get(
                name, lit(False)
            )
    rules_by_kind = zip(RULE_KINDS, (null_rules(spec), bound_rules, foreign_key_rules))
    violations = [
        when(condition, f"{kind}:{name}")
        for kind, rules in rules_by_kind
        for name, condition in rules.items()
    ]
    return df.select(
        *spec.columns, concat_ws(",", *violations).alias(VIOLATIONS_COLUMN)
    )


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of null and duplicate counts for each column in ``keys``.

    Columns: ``column_name``, ``row_count``, ``null_rows``, ``repeated_values`` and their ``surplus_rows``. Keys are
    nearly unique, so each is aggregated separately in small partitions. Materialize ``df`` first if it is expensive.
    """
    total_rows, frequency = df.count(), col("_rows")

    def compute_key_metrics(key: str) -> DataFrame:
        value_counts = summarize(
            repartition_for_aggregation(df.select(key), [key], total_rows),
            [key],
            _rows=count("*"),
        )
        non_null_frequency = when(isnotnull(key), frequency)
        return summarize(
            value_counts,
            [],
            row_count=zero_if_null(F.sum(frequency)),
            null_rows=zero_if_null(F.sum(when(isnull(key), frequency))),
            repeated_values=count_if(non_null_frequency > 1),
            surplus_rows=zero_if_null(F.sum(non_null_frequency - 1)),
        )

    return union_with_label(
        "column_name", {key: compute_key_metrics(key) for key in keys}
    )


def find_orphan_values(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null ``foreign_key`` values absent from ``parent`` as ``missing_id``, with their ``row_count``."""
    value_counts = summarize(
        child.filter(isnotnull(foreign_key)),
        [col(foreign_key).alias("missing_id")],
        row_count=count("*"),
    )
    return value_counts.join(
        parent.select(col(parent_key).alias("missing_id")), "missing_id", "left_anti"
    )


def find_orphan_rows(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per input row and non-null foreign key with no matching parent, in one pass over ``df``.

    Columns: ``column_name``, ``row_key``, ``parent_table`` and ``missing_value``.
    """
    joined, orphan_rules = join_parent_tables(df, spec, parents)
    check_results = [
        struct(
            lit(field.name).alias("column_name"),
            col(spec.primary_key).alias("row_key"),
            lit(field.parent.name).alias("parent_table"),
            col(field.name).cast("bigint").alias("missing_value"),
            orphan_rules[field.name].alias("broken"),
        )
        for field in spec.foreign_keys
    ]
    orphans = joined.filter(array_contains(array(*orphan_rules.values()), True))
    return orphans.select(inline(array(*check_results))).filter("broken").drop("broken")


def null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the null count (``bad_rows``) and lowest violating row key for each required column."""
    return _count_by_column(df, spec.primary_key, null_rules(spec))


def count_domain_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``bad_rows`` and the lowest violating row key for each bounded column, including optional bounds."""
    return _count_by_column(
        df, spec.primary_key, domain_rules(spec, optional_bounds=True)
    )


def _count_by_column(df: DataFrame, key: str, rules: Mapping[str, Column]) -> DataFrame:
    row_key = col(key).cast("bigint")
    return compute_column_metrics(
        df,
        {
            name: {
                "bad_rows": count_if(is_violation),
                "first_row_key": F.min(when(is_violation, row_key)),
            }
            for name, is_violation in rules.items()
        },
    )
