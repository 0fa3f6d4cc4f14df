"""Tests for the warehouse refresh, using a dataset small enough to verify by hand."""

from __future__ import annotations
from decimal import Decimal as D

import pytest
from starloom.quality.rejections import rejected_rows
from starloom.warehouse import loading
from starloom.warehouse.steps import payment_rental_keys
from tests.comparison import collect_sorted
from tests.tables import SAMPLE_TABLES, with_rows, write_tables

EXPECTED = {
    "dim_customer": [
        (
            1,
            10,
            "Ana",
            "Ruiz",
            "ana@example.com",
            "Active",
            "1 Elm St",
            "North",
            "Northport",
            "Canada",
        ),
        (2, 20, "Bo", "李", "", "Inactive", "2 Oak St", "", "Southvale", "Peru"),
        (
            3,
            30,
            "Cy",
            "Ng",
            "cy@example.com",
            "Inactive",
            "3 Ash St",
            "West",
            "Northport",
            "Canada",
        ),
    ],
    "dim_film": [
        (
            1,
            100,
            "Alpha",
            "First",
            2006,
            "English",
            3,
            D("0.99"),
            90,
            D("19.99"),
            "PG",
            "Action",
        ),
        (2, 200, "Beta", "", 0, "English", 5, D("2.99"), 0, D("9.99"), "G", "Unknown"),
    ],
    "dim_store": [
        (1, 7, "Dee Fox", "1 Elm St", "North", "Northport", "Canada"),
        (2, 8, "Unknown", "2 Oak St", "", "Southvale", "Peru"),
    ],
    "dim_staff": [
        (1, 5, "Dee", "Fox", "dee@example.com", 8, "Active"),
        (2, 6, "Eli", "Roy", "", 7, "Inactive"),
    ],
    "fact_rental": [
        (1, 11, 1, 1, 1, 1, 20050524, 20050528, 3, 0),
        (2, 12, 1, 1, 1, 1, 20050524, 20050528, 4, 1),
        (3, 13, 2, 2, 2, 2, 20050601, None, None, 0),
        (4, 14, 3, 2, 2, 2, 20050601, 20050601, -1, 0),
        (5, 15, 1, 1, 1, 1, 20080229, 20080330, 30, 0),
        (6, 16, 2, 1, 1, 2, 20261231, 20270105, 5, 1),
    ],
    "fact_payment": [
        (1, 21, 1, 1, 1, 20050524, D("2.99")),
        (2, 22, 1, 1, 1, 20050528, D("1.00")),
        (3, 23, 2, 2, None, 20050601, D("4.99")),
        (4, 24, 1, 1, None, 20050602, D("0.00")),
        (5, 25, 2, 2, 3, 20050630, D("999.99")),
    ],
}


@pytest.fixture(scope="module")
def clean_source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("chain"), SAMPLE_TABLES)


def test_rejecting_fallback_dimension_row_rejects_dependent_facts(spark, tmp_path):
    source = write_tables(
        tmp_path, with_rows(SAMPLE_TABLES, customers=[(1, "n" * 46, None, None, 1, 1)])
    )
    assert collect_sorted(rejected_rows(spark, source)) == [
        ("dim_customer", 1, 1, "domain", "first_name"),
        ("dim_customer", 1, 1, "null", "last_name"),
        ("fact_payment", 4, 24, "orphan", "customer_key"),
        ("fact_rental", 5, 15, "orphan", "customer_key"),
    ]


def test_load_fails_on_null_required_id(spark, tmp_path):
    null_customer_rental = (17, "2026-01-01", 1, None, None, 5, "2026-01-01")
    source = write_tables(
        tmp_path, with_rows(SAMPLE_TABLES, rentals=[null_customer_rental])
    )
    with pytest.raises(Exception, match="required id customer_id is null"):
        loading.fact_rental(spark, source)


def test_payments_reference_stored_rental_fact_keys(spark, tmp_path):
    sentinel_rental = (-1, "2005-05-01", 2, 10, None, 5, "2005-05-01")
    source = write_tables(
        tmp_path,
        with_rows(SAMPLE_TABLES, film_categories=[(100, 5)], rentals=[sentinel_rental]),
    )
    expected = [(21, 2), (21, 3), (22, 2), (22, 3), (23, 1), (24, None), (25, 6)]
    for job in (payment_rental_keys, loading.fact_payment):
        assert (
            collect_sorted(job(spark, source).select("payment_id", "rental_key"))
            == expected
        )
