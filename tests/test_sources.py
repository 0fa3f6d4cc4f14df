"""Tests for reading operational tables from folders, text dumps and relational databases."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starloom.sources.dumps import PAYMENT_DUMP_FIELDS, ingest_dump
from starloom.sources.operational import Source, open_source
from starloom.sources.stores import FolderStore
from tests.comparison import collect_sorted
from tests.tables import SAMPLE_TABLES, write_tables


def test_source_columns_are_cast_to_schema_types(spark, tmp_path):
    source = open_source(spark, write_tables(tmp_path / "source", SAMPLE_TABLES))
    store = FolderStore(spark, str(tmp_path))
    type_overrides = {
        "films": ("release_year", "make_date(release_year, 1, 1)"),
        "staff": ("active", "active = 1"),
        "payments": ("rental_id", "coalesce(double(rental_id), double('NaN'))"),
        "rentals": ("rental_date", "string(rental_date)"),
    }
    for name, (column, expr) in type_overrides.items():
        store.replace(
            name,
            source.table(name).selectExpr(
                f"* EXCEPT ({column})", f"{expr} AS {column}"
            ),
        )
        assert collect_sorted(Source(store).table(name)) == collect_sorted(
            source.table(name)
        )


def test_ingest_dump_splits_valid_and_malformed_rows(spark, tmp_path):
    # All but the first two lines are intentionally malformed.
    lines = [
        f"1,10,5,{2**53 + 1}.0,2026-03-08 02:30:00.000001,-2.99",
        '2,10,5,,2026-01-01 00:00:00,"1.00"',
        "3,,5,7.0,2025-02-30 10:00:00,n/a",
        "4,10,5,7.5,2026-01-01 00:00:00,1.00",
        "5,10,5,7,2026-01-01 00:00:00,1.005",
        "6,10,5,7,2026-01-01 00:00:00,1,00",
        "7,10",
    ]
    (tmp_path / "dump.csv").write_text(
        "\n".join([",".join(field.name for field in PAYMENT_DUMP_FIELDS), *lines, ""])
    )
    valid_df, malformed_df = ingest_dump(
        spark,
        str(tmp_path / "dump.csv"),
        PAYMENT_DUMP_FIELDS,
        str(tmp_path / "payments"),
    )
    assert collect_sorted(valid_df) == [
        (1, 10, 5, 2**53 + 1, datetime(2026, 3, 8, 2, 30, 0, 1), Decimal("-2.99")),
        (2, 10, 5, None, datetime(2026, 1, 1), Decimal("1.00")),
    ]
    reasons = ["customer_id", "rental_id", "amount", "(field count)", "staff_id"]
    assert collect_sorted(malformed_df.select("original_text", "bad_column")) == list(
        zip(lines[2:], reasons)
    )


def test_ingest_dump_rejects_wrong_column_order(spark, tmp_path):
    (tmp_path / "dump.csv").write_text(
        ",".join(sorted(field.name for field in PAYMENT_DUMP_FIELDS))
    )
    with pytest.raises(Exception, match="found amount,customer_id"):
        ingest_dump(
            spark,
            str(tmp_path / "dump.csv"),
            PAYMENT_DUMP_FIELDS,
            str(tmp_path / "payments"),
        )
