"""Column expressions for labels, flags, monetary amounts and casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnan,
    lit,
    raise_error,
    try_divide,
    when,
)
from pyspark.sql.types import DataType

ColumnOrName = Column | str

MONEY = "decimal(18,2)"


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def flag_label(
    flag: ColumnOrName,
    match: int = 1,
    true_label: str = "Active",
    false_label: str = "Inactive",
) -> Column:
    """Return ``true_label`` where the flag equals ``match``, and ``false_label`` for any other value or null."""
    return when(to_column(flag) == match, true_label).otherwise(false_label)


def exceeds_flag(value: ColumnOrName, threshold: ColumnOrName) -> Column:
    """Return 1 where ``value`` exceeds ``threshold``, else 0. A null value counts as 0; a null threshold gives 0."""
    return when(zero_if_null(value) > to_column(threshold), 1).otherwise(0)


def nullable_int(value: ColumnOrName) -> Column:
    """Cast to a 64-bit integer, truncating any fractional part. Return null for both null and NaN."""
    return when(~isnan(value), checked_cast(value, "bigint"))


def sentinel_key(key: ColumnOrName, sentinel: int = -1) -> Column:
    """Return an integer join key with missing values replaced by ``sentinel``."""
    return coalesce(nullable_int(key), lit(sentinel))


def checked_cast(value: ColumnOrName, data_type: DataType | str) -> Column:
    """Cast to ``data_type``, failing on invalid values regardless of ANSI mode."""
    return fail_on_invalid_conversion(
        to_column(value).try_cast(data_type), value, f"cannot convert to {data_type}"
    )


def fail_on_invalid_conversion(
    converted: Column, original: ColumnOrName, message: str
) -> Column:
    """Return ``converted``, failing the job if it is null where ``original`` is not."""
    error = raise_error(concat(lit(f"{message}: "), to_column(original).cast("string")))
    return coalesce(converted, when(to_column(original).isNotNull(), error))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def to_money(value: ColumnOrName) -> Column:
    """Cast an amount to the ``MONEY`` decimal type, treating null as 0."""
    return zero_if_null(value).cast(MONEY)


def sum_money(value: ColumnOrName) -> Column:
    """Return the sum as the ``MONEY`` decimal type, or 0 if there are no non-null values."""
    return to_money(F.sum(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null where the denominator is 0."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def share_of_total(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``value / total``, or null if the total is not positive (refunds can make it negative)."""
    return when(to_column(total) > 0, safe_divide(value, total))
