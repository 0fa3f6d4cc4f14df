"""Schemas and shared read access for the rental chain's operational tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, year
from pyspark.sql.types import DataType, DateType, IntegralType, StructField, StructType

from starloom.functions.values import checked_cast, nullable_int
from starloom.plans.scratch import materialize
from starloom.sources.stores import FolderStore, TableStore

LOOKUP_KINDS = ("country", "language", "category")

_PERSON_COLUMNS_DDL = (
    "first_name string, last_name string, email string, active int, address_id bigint"
)

# The columns required by the jobs. Source tables may have additional columns.
TABLE_SCHEMAS = {
    "lookup_names": "lookup_id bigint, kind string, name string",
    **dict.fromkeys(LOOKUP_KINDS, "lookup_id bigint, name string"),
    "cities": "city_id bigint, city string, country_id bigint",
    "addresses": "address_id bigint, address string, district string, city_id bigint",
    "stores": "store_id bigint, manager_staff_id bigint, address_id bigint",
    "staff": f"staff_id bigint, store_id bigint, {_PERSON_COLUMNS_DDL}",
    "customers": f"customer_id bigint, {_PERSON_COLUMNS_DDL}",
    "customer_changes": (
        f"change_id bigint, customer_id bigint, op string, changed_at timestamp_ntz, logged_at timestamp_ntz, {_PERSON_COLUMNS_DDL}"
    ),
    "films": (
        "film_id bigint, title string, description string, release_year int, language_id bigint, "
        "rental_duration int, rental_rate decimal(4,2), length int, replacement_cost decimal(5,2), rating string"
    ),
    "film_categories": "film_id bigint, category_id bigint",
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint",
    "rentals": (
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
        "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz"
    ),
    "payments": (
        "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(5,2), "
        "payment_date timestamp_ntz, last_update timestamp_ntz"
    ),
}


class SourceError(LookupError):
    """Raised when a required table or column is missing."""


@dataclass(frozen=True)
class TableMapping:
    """A table's physical name and its column renames, from physical to canonical name."""

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)


SINGULAR_TABLE_MAPPINGS = {
    "country": TableMapping("country", {"country_id": "lookup_id", "country": "name"}),
    "language": TableMapping("language", {"language_id": "lookup_id"}),
    "category": TableMapping("category", {"category_id": "lookup_id"}),
    "cities": TableMapping("city"),
    "addresses": TableMapping("address"),
    "stores": TableMapping("store"),
    "customers": TableMapping("customer"),
    "films": TableMapping("film"),
    "film_categories": TableMapping("film_category"),
    "rentals": TableMapping("rental"),
    "payments": TableMapping("payment"),
}
"""Mappings for a database with singular table names and three separate lookup tables."""


class _TableDescriptor:
    """A descriptor on ``Source`` that reads the table with the same name as the attribute."""

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, source: Source, owner: type) -> DataFrame:
        return source.table(self._name)


class Source:
    """A reader for the operational tables in a directory or database.

    Countries, languages and categories are stored in three tables, or in ``lookup_names`` distinguished by ``kind``.
    With ``verify``, each table's schema is read, validated and cast to the types in ``TABLE_SCHEMAS``. Otherwise
    files are assumed to match, which saves a Spark job per table.
    """

    country = _TableDescriptor()
    language = _TableDescriptor()
    category = _TableDescriptor()
    cities = _TableDescriptor()
    addresses = _TableDescriptor()
    stores = _TableDescriptor()
    staff = _TableDescriptor()
    customers = _TableDescriptor()
    customer_changes = _TableDescriptor()
    films = _TableDescriptor()
    film_categories = _TableDescriptor()
    inventory = _TableDescriptor()
    rentals = _TableDescriptor()
    payments = _TableDescriptor()

    def __init__(
        self,
        store: TableStore,
        mappings: Mapping[str, TableMapping] | None = None,
        verify: bool = True,
    ) -> None:
        self._store = store
        self._names = mappings or {}
        self._verify = verify or bool(mappings)
        self._tables: dict[str, DataFrame] = {}
        self._whole_tables: dict[str, DataFrame] = {}

    def __str__(self) -> str:
        return str(self._store)

    def table(self, name: str) -> DataFrame:
        """Return a table's required columns. Live tables are snapshotted first, so all steps see the same rows."""
        if name not in self._tables:
            self._tables[name] = self._steady(self._typed(name))
        return self._tables[name]

    def rows_where(self, name: str, condition: Column) -> DataFrame:
        """Like ``table``, but filter by ``condition``, pushing it down to a live table before snapshotting."""
        if name in self._tables:
            return self._tables[name].filter(condition)
        return self._steady(self._typed(name).filter(condition))

    def with_tables(self, **overrides: DataFrame) -> Source:
        """Return a copy of this source with the given tables overridden. Overrides must match the expected schemas."""
        new_source = Source(self._store, self._names, self._verify)
        new_source._tables, new_source._whole_tables = (
            self._tables | overrides,
            self._whole_tables | overrides,
        )
        return new_source

    def whole(self, name: str) -> DataFrame:
        """Return a table with all of its columns in their stored types."""
        if name not in self._whole_tables:
            df = self._read(name, trust=False)
            missing = [
                column for column in _get_schema(name).names if column not in df.columns
            ]
            if missing:
                raise SourceError(
                    f"table {name} in {self._store} lacks the columns {missing}"
                )
            self._whole_tables[name] = df
        return self._whole_tables[name]

    def lookup_tables(self) -> tuple[str, ...]:
        """Return the names of the lookup tables (one or three) for countries, languages and categories."""
        return ("lookup_names",) if self._store.exists("lookup_names") else LOOKUP_KINDS

    def _typed(self, name: str) -> DataFrame:
        df = self.whole(name) if self._verify else self._read(name, trust=True)
        if df.schema == _get_schema(name):
            return df
        source_types = {column.name: column.dataType for column in df.schema}
        return df.select(
            *(
                _coerce_column(target_field, source_types)
                for target_field in _get_schema(name)
            )
        )

    def _steady(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._store.is_live else df

    def _read(self, name: str, trust: bool) -> DataFrame:
        mapping = self._names.get(name, TableMapping(name))
        if self._store.exists(mapping.table):
            df = self._store.read(mapping.table, _get_schema(name) if trust else None)
            return (
                df.withColumnsRenamed(dict(mapping.columns)) if mapping.columns else df
            )
        if name in LOOKUP_KINDS:
            lookups = (
                self.table("lookup_names") if trust else self.whole("lookup_names")
            )
            return lookups.filter(col("kind") == name).drop("kind")
        raise SourceError(f"table {mapping.table} is missing from {self._store}")


SourceLike = Source | str
"""A ``Source``, or the path to a directory containing the tables."""


def open_source(
    spark: SparkSession, source: SourceLike, verify: bool = False
) -> Source:
    """Create a ``Source`` from a directory path, or return an existing ``Source`` unchanged."""
    return (
        source
        if isinstance(source, Source)
        else Source(FolderStore(spark, str(source)), verify=verify)
    )


@cache
def _get_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def _coerce_column(
    target_field: StructField, source_types: Mapping[str, DataType]
) -> Column | str:
    """Cast a column to its target type.

    Databases may return years as dates and flags as booleans, and exports may store nullable ids as floats.
    """
    source_type = source_types[target_field.name]
    if source_type == target_field.dataType:
        return target_field.name
    column = col(target_field.name)
    if isinstance(target_field.dataType, IntegralType) and isinstance(
        source_type, DateType
    ):
        column = year(column)
    elif isinstance(target_field.dataType, IntegralType) and source_type.typeName() in (
        "float",
        "double",
    ):
        column = nullable_int(column)
    return checked_cast(column, target_field.dataType).alias(target_field.name)
