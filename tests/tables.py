"""Helpers for writing small operational test tables. All people, places and addresses in the tests are fictional."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.operational import TABLE_SCHEMAS, LOOKUP_KINDS

Rows = Mapping[str, Sequence[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}

_WRITE_DATE = "2027-01-06"

# A small, clean rental chain dataset whose warehouse can be computed by hand. Column order follows ``TABLE_SCHEMAS``.
SAMPLE_TABLES: Rows = {
    "lookup_names": [
        (1, "country", "Canada"),
        (2, "country", "Peru"),
        (3, "language", " English\t"),
        (4, "category", "Action"),
        (5, "category", "Drama"),
    ],
    "cities": [(1, "Northport", 1), (2, "Southvale", 2)],
    "addresses": [
        (1, "1 Elm St", "North", 1),
        (2, "2 Oak St", None, 2),
        (3, "3 Ash St", "West", 1),
    ],
    "stores": [(7, 5, 1), (8, 99, 2)],
    "staff": [
        (5, 8, "Dee", "Fox", "dee@example.com", 1, 3),
        (6, 7, "Eli", "Roy", None, 0, 3),
    ],
    "customers": [
        (30, "Cy", "Ng", "cy@example.com", None, 3),
        (10, "Ana", "Ruiz", "ana@example.com", 1, 1),
        (20, "Bo", "李", None, 2, 2),
    ],
    "films": [
        (100, "Alpha", "First", 2006, 3, 3, "0.99", 90, "19.99", "PG"),
        (200, "Beta", None, None, 3, 5, "2.99", None, "9.99", None),
    ],
    "film_categories": [(100, 4)],
    "inventory": [(1, 100, 7), (2, 200, 8)],
    "rentals": [
        (11, "2005-05-24 22:00:00", 1, 10, "2005-05-28 21:59:59", 5, _WRITE_DATE),
        (12, "2005-05-24 22:00:00", 1, 10, "2005-05-28 22:00:00", 5, _WRITE_DATE),
        (13, "2005-06-01 09:00:00", 2, 20, None, 6, _WRITE_DATE),
        (14, "2005-06-01 09:00:00", 2, 30, "2005-06-01 08:00:00", 6, _WRITE_DATE),
        (15, "2008-02-29 12:00:00", 99, 99, "2008-03-30 12:00:00", 99, _WRITE_DATE),
        (16, "2026-12-31 10:00:00", 1, 20, "2027-01-05 10:00:00", 6, _WRITE_DATE),
    ],
    "payments": [
        (21, 10, 5, 11, "2.99", "2005-05-24 22:00:00", _WRITE_DATE),
        (22, 10, 5, 11, "1.00", "2005-05-28 22:00:00", _WRITE_DATE),
        (23, 20, 6, None, "4.99", "2005-06-01 09:00:00", _WRITE_DATE),
        (24, 99, 99, 77, "0.00", "2005-06-02 00:00:00", _WRITE_DATE),
        (25, 20, 6, 13, "999.99", "2005-06-30 23:59:59", _WRITE_DATE),
    ],
}


def with_rows(tables: Rows, **extra_rows: Sequence[tuple]) -> Rows:
    """Return a copy of ``tables`` with the extra rows appended."""
    return {
        **tables,
        **{name: [*tables.get(name, []), *rows] for name, rows in extra_rows.items()},
    }


def write_tables(output_dir: Path, tables: Rows) -> str:
    """Write every operational table as Parquet and return the directory path.

    Tables missing from ``tables`` are written empty. Timestamps and decimals may be given as strings.
    """
    output_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS.keys() - LOOKUP_KINDS:
        columns = re.findall(r"(\w+) (\S+?)(?:, |$)", TABLE_SCHEMAS[name])
        schema = pa.schema(
            (column, _ARROW_TYPES[type_name]) for column, type_name in columns
        )
        rows = [
            dict(zip(schema.names, map(_typed, row, schema.types), strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _typed(value: object, kind: pa.DataType) -> object:
    if isinstance(value, str) and pa.types.is_timestamp(kind):
        return datetime.fromisoformat(value)
    return (
        Decimal(value)
        if isinstance(value, str) and pa.types.is_decimal(kind)
        else value
    )
