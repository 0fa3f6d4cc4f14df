"""The table storage interface, a file-based implementation, and backend-independent load helpers."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.operators.conform import conform_to_schema
from starloom.operators.keys import assign_surrogate_keys, get_max_key
from starloom.operators.spec import TableSpec
from starloom.sources.files import Location
from starloom.sources.tables import StoredTable


class TableStore(Protocol):
    """A storage backend for named tables, such as a directory or a database."""

    is_live: bool
    """Whether the data behind a DataFrame can change after it is read from this store."""

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str, expected_schema: StructType | None = None) -> DataFrame:
        """Read the full table with its stored schema. A store may use ``expected_schema`` to skip schema inference."""

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table."""

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``."""


class FolderStore:
    """A directory of tables managed by this library and read-only ``<name>.parquet`` datasets."""

    is_live = False

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Location(spark, path)

    def __str__(self) -> str:
        return self._root.path

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._dataset(name).exists() or self._table(name).exists

    def read(self, name: str, expected_schema: StructType | None = None) -> DataFrame:
        """Read the full table. For plain Parquet datasets, ``expected_schema`` avoids a schema inference job."""
        dataset = self._dataset(name)
        if not dataset.exists():
            return self._table(name).read()
        return self.spark.read.load(dataset.path, "parquet", expected_schema)

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._writable(name, schema).create()

    def append(self, name: str, rows: DataFrame) -> None:
        """Atomically append rows to a table."""
        self._writable(name).append(rows)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Atomically overwrite a table with ``rows``. A failed write leaves the existing data intact."""
        self._writable(name).replace(rows)

    def _dataset(self, name: str) -> Location:
        return self._root / f"{name}.parquet"

    def _table(self, name: str, schema: StructType | None = None) -> StoredTable:
        return StoredTable(self.spark, (self._root / name).path, schema)

    def _writable(self, name: str, schema: StructType | None = None) -> StoredTable:
        if self._dataset(name).exists():
            raise PermissionError(
                f"{self._dataset(name).path} is a plain dataset, which is only ever read"
            )
        return self._table(name, schema)


def create_tables(store: TableStore, specs: Iterable[TableSpec]) -> None:
    """Create any missing tables in ``specs``, leaving existing tables unchanged."""
    for spec in specs:
        store.create(spec.name, spec.schema)


def replace_table(store: TableStore, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Conform ``rows`` to the declared schema, overwrite the table, and return the stored result."""
    store.replace(spec.name, conform_to_schema(rows, spec.fields))
    return store.read(spec.name)


def append_rows(store: TableStore, spec: TableSpec, batch: DataFrame) -> None:
    """Append a batch to an existing table without deduplication, matching columns by name.

    If the batch has no primary key column, surrogate keys are assigned in business key order, starting after the
    highest existing key.
    """
    if spec.primary_key in batch.columns:
        store.append(spec.name, conform_to_schema(batch, spec.fields))
        return
    next_key = get_max_key(store.read(spec.name), spec.primary_key) + 1
    store.append(
        spec.name,
        assign_surrogate_keys(
            conform_to_schema(batch, spec.fields[1:]),
            spec.primary_key,
            spec.columns[1:],
            next_key,
        ),
    )


def read_key_map(store: TableStore, spec: TableSpec) -> DataFrame:
    """Return the mapping between a table's surrogate keys and business keys."""
    return store.read(spec.name).select(spec.primary_key, spec.business_key)
