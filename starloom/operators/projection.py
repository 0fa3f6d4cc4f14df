"""Select, rename, cast and fill columns. None of these operators drop rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error
from pyspark.sql.types import StructType

from starloom.functions.values import ColumnOrName, nullable_int


def project(df: DataFrame, *columns: str, **named_exprs: ColumnOrName) -> DataFrame:
    """Select ``columns``, followed by aliased columns, each given as an existing column name or an expression."""
    return df.select(*columns, *named_exprs.values()).toDF(*columns, *named_exprs)


def drop_optional(df: DataFrame, *names: str) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    return df.drop(*names)


def cast_keys(df: DataFrame, *names: str) -> DataFrame:
    """Cast required id columns to bigint, failing the job on a null id.

    A null id would otherwise miss its lookup and be silently assigned the fallback key.
    """
    dtypes = dict(df.dtypes)
    id_exprs = {
        name: name if dtypes[name] == "bigint" else nullable_int(name) for name in names
    }
    return df.withColumns(
        {
            name: coalesce(value, raise_error(f"required id {name} is null"))
            for name, value in id_exprs.items()
        }
    )


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, str | int | float]
) -> DataFrame:
    """Replace nulls, and NaNs in floating-point columns, with per-column defaults."""
    return df.fillna(dict(defaults)) if defaults else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column that contains each one's key in ``dfs``."""
    return union_by_name(
        df.select(lit(name).alias(label), "*") for name, df in dfs.items()
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)
