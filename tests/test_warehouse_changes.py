"""Tests for updates, replays and erasures in a published warehouse, using a dataset small enough to verify by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from starloom.plans.scratch import materialized
from starloom.warehouse import corrections, update
from starloom.warehouse.corrections import customer_erasure, quarantine_replay
from starloom.warehouse.schema import FACT_PAYMENT, FACT_RENTAL
from starloom.warehouse.update import update_warehouse
from tests.comparison import collect_sorted
from tests.tables import SAMPLE_TABLES, with_rows, write_tables

DELETE_ANA = (1, 10, "D", "2026-01-01", "2026-01-01", None, None, None, None, None)


def test_update_does_not_materialize_source_only_columns(spark, tmp_path, monkeypatch):
    materialized_columns = []

    def materialized_spy(df):
        materialized_columns.append(set(df.columns))
        return materialized(df)

    monkeypatch.setattr(update, "materialized", materialized_spy)
    source = write_tables(tmp_path / "source", SAMPLE_TABLES)
    warehouse_path = str(tmp_path / "warehouse")
    assert collect_sorted(
        update_warehouse(spark, source, warehouse_path)
    ) == collect_sorted(update_warehouse(spark, source, warehouse_path))
    rental_columns, payment_columns = materialized_columns[-2:]
    assert rental_columns >= set(FACT_RENTAL.columns) and payment_columns >= set(
        FACT_PAYMENT.columns
    )
    assert not rental_columns & {
        "rental_date",
        "return_date",
        "last_update",
        "inventory_id",
        "customer_id",
        "staff_id",
    }
    assert not payment_columns & {"rental_id", "customer_id", "staff_id"}


def find_files_containing(folder, value):
    return {
        file
        for file in folder.rglob("*.parquet")
        if value in str(pq.ParquetFile(file).read().to_pylist())
    }


def test_erasure_leaves_no_erased_pii_in_files_it_wrote(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corrections, "scratch_folder", lambda *_: str(tmp_path / "warehouse")
    )
    source = write_tables(
        tmp_path / "source", with_rows(SAMPLE_TABLES, customer_changes=[DELETE_ANA])
    )
    expected_row = (
        1,
        10,
        "Unknown",
        "Unknown",
        "",
        "Active",
        "Unknown",
        "",
        "Northport",
        "Canada",
        True,
        True,
        D("3.99"),
    )
    assert collect_sorted(customer_erasure(spark, source).filter("erased")) == [
        expected_row
    ]
    assert find_files_containing(
        tmp_path / "warehouse", "cy@example.com"
    ) and not find_files_containing(tmp_path / "warehouse", "Ruiz")
