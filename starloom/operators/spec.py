"""Table specifications: columns, data types, keys and constraints."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import encode, expr, length, octet_length
from pyspark.sql.types import DataType, StructField, StructType


@dataclass(frozen=True)
class MaxLength:
    """A maximum string length, measured in Unicode code points, UTF-8 bytes or UTF-16 code units."""

    limit: int
    in_bytes: bool = False
    optional: bool = False
    in_utf16: bool = False

    def broken_by(self, name: str) -> Column:
        """Return a predicate that is true if the column value exceeds the length limit, and null for null input."""
        if self.in_utf16:
            return octet_length(encode(name, "UTF-16BE")) > 2 * self.limit
        return (octet_length(name) if self.in_bytes else length(name)) > self.limit


@dataclass(frozen=True)
class Between:
    """An inclusive range constraint, with additional allowed values listed in ``also``.

    Violations of an ``optional`` constraint are always reported, but it is only enforced when a load opts in.
    """

    low: int | Decimal
    high: int | Decimal
    also: tuple[int, ...] = ()
    optional: bool = False

    def broken_by(self, name: str) -> Column:
        """Return a predicate that is true if the column value is out of range, and null for null input."""
        exclusions_sql = "".join(f" AND `{name}` <> {value}" for value in self.also)
        return expr(f"`{name}` NOT BETWEEN {self.low} AND {self.high}{exclusions_sql}")


Bound = MaxLength | Between


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` applies when a batch omits the column, not to null values."""

    name: str
    data_type: DataType
    bound: Bound | None = None
    required: bool = True
    default: int | str | None = None
    parent: TableSpec | None = None
    """The table whose primary key this column references, if it is a foreign key."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition. The first column is the primary key and the second is the business key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def primary_key(self) -> str:
        """The name of the primary key column."""
        return self.fields[0].name

    @property
    def business_key(self) -> str:
        """The name of the column that identifies the row in the source system. Values may not be unique."""
        return self.fields[1].name

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that must reference a row in another table."""
        return [field for field in self.fields if field.parent is not None]

    @property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable because Parquet does not enforce constraints."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )
