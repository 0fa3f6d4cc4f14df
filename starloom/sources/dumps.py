"""Parse CSV dumps into typed tables and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    from_csv,
    isnotnull,
    isnull,
    lit,
    raise_error,
    size,
    split,
    translate,
    when,
)
from pyspark.sql.types import DecimalType, LongType, StringType, TimestampNTZType

from starloom.operators.conform import try_exact_cast
from starloom.operators.projection import project
from starloom.operators.spec import Field
from starloom.sources.tables import PartitionedTable

BAD_COLUMN = "bad_column"
ORIGINAL_TEXT = "original_text"
WRONG_FIELD_COUNT = "(field count)"

# The columns of a payment dump, in file order.
PAYMENT_DUMP_FIELDS = (
    Field("payment_id", LongType()),
    Field("customer_id", LongType()),
    Field("staff_id", LongType()),
    Field("rental_id", LongType(), required=False),
    Field("payment_date", TimestampNTZType()),
    Field("amount", DecimalType(18, 2)),
)


class IngestResult(NamedTuple):
    """The stored output of an ingest: valid typed rows, and quarantined rows with their raw text."""

    good: DataFrame
    bad: DataFrame


def read_dump(spark: SparkSession, path: str, fields: Sequence[Field]) -> DataFrame:
    """Parse CSV files with a header and one record per line into the declared schema.

    Missing or unparseable values become null. ``bad_column`` names the first column that is unparseable, or
    required but missing, and is null for valid rows. ``original_text`` holds the raw input line.
    """
    names = [field.name for field in fields]
    lines = spark.read.text(path).toDF(ORIGINAL_TEXT).filter(~_is_header(names))

    # Parse every value as a string first: an id like '17.0' must not be converted through a float.
    string_schema = ", ".join(f"`{name}` string" for name in (*names, "_malformed"))
    parsed = from_csv(
        ORIGINAL_TEXT,
        string_schema,
        {"columnNameOfCorruptRecord": "_malformed", "escape": '"'},
    )
    casts = {
        field.name: try_exact_cast(
            col("_text")[field.name], StringType(), field.data_type
        )
        for field in fields
    }
    typed_df = project(
        lines.withColumn("_text", parsed), ORIGINAL_TEXT, "_text", **casts
    )

    field_errors = [
        when(
            isnull(field.name)
            & (lit(field.required) | col("_text")[field.name].isNotNull()),
            field.name,
        )
        for field in fields
    ]
    first_error = coalesce(
        *field_errors, when(isnotnull("_text._malformed"), WRONG_FIELD_COUNT)
    )
    return typed_df.select(*names, first_error.alias(BAD_COLUMN), ORIGINAL_TEXT)


def _is_header(names: Sequence[str]) -> Column:
    """Match header lines, raising an error on a different column order, which would silently swap ids."""
    actual = split(translate(ORIGINAL_TEXT, '" ', ""), ",")
    expected = lit(list(names))
    has_all_names = col(ORIGINAL_TEXT).contains(names[0]) & (
        size(array_except(expected, actual)) == 0
    )
    order_error = raise_error(
        concat(lit(f"expected the columns {','.join(names)}, found "), ORIGINAL_TEXT)
    )
    return (
        when(~has_all_names, False)
        .when(actual == expected, True)
        .otherwise(order_error)
    )


def ingest_dump(
    spark: SparkSession, path: str, fields: Sequence[Field], target: str
) -> IngestResult:
    """Parse a dump once and overwrite ``target``, writing valid and invalid rows to separate partitions."""
    is_invalid = isnotnull(BAD_COLUMN)
    table = PartitionedTable(
        spark,
        target,
        "verdict",
        when(is_invalid, "bad").otherwise("good"),
        regroup=False,
    )
    table.replace(
        read_dump(spark, path, fields).withColumn(
            ORIGINAL_TEXT, when(is_invalid, col(ORIGINAL_TEXT))
        )
    )
    return IngestResult(
        table.read_partition("good").drop(BAD_COLUMN, ORIGINAL_TEXT),
        table.read_partition("bad"),
    )
