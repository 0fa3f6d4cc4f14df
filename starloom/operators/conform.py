"""Conform a loosely typed batch to a table's declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from starloom.functions.text import strip_zero_fraction
from starloom.functions.values import fail_on_invalid_conversion
from starloom.operators.spec import Field


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select the declared columns by name, in schema order, and cast them to their declared types.

    NaN becomes null and nulls are preserved. A missing column takes its default, or null if it is
    optional. A missing required column with no default raises an error, as does a value that cannot
    be cast losslessly. Undeclared columns are dropped.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    missing = [
        field.name
        for field in fields
        if field.name not in source_types and field.required and field.default is None
    ]
    if missing:
        raise ValueError(
            f"the batch lacks the required columns {missing}, which have no default"
        )
    return df.select(
        *(_conform_column(field, source_types.get(field.name)) for field in fields)
    )


def try_exact_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast ``value``, returning null if it cannot be parsed or the cast would change its numeric value."""
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return strip_zero_fraction(value).try_cast(target_type)
    converted = value.try_cast(target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, DecimalType):
        return when(converted.cast("double") == value.try_cast("double"), converted)
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return when(converted.try_cast(source_type) == value, converted)
    return converted


def _conform_column(field: Field, source_type: DataType | None) -> Column | str:
    if source_type is None:
        return lit(field.default).cast(field.data_type).alias(field.name)
    is_float = isinstance(source_type, (FloatType, DoubleType))
    if source_type == field.data_type and not is_float:
        return field.name
    value = when(~isnan(field.name), col(field.name)) if is_float else col(field.name)
    message = f"{field.name} is {field.data_type.simpleString()} and cannot hold"
    return fail_on_invalid_conversion(
        try_exact_cast(value, source_type, field.data_type), value, message
    ).alias(field.name)
