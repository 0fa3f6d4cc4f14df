"""Tests that incremental jobs are idempotent across reruns and overlapping input."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from starloom.expected_sql import build_expected_sql
from starloom.incremental.payments import (
    PaymentFact,
    PaymentKeys,
    load_new_payments,
    payment_month_reload,
    revenue_summary_merge,
)
from starloom.incremental.rentals import RentalFact
from starloom.jobs import JOBS
from starloom.sources.operational import open_source
from starloom.warehouse.loading import TableLoader
from tests.comparison import assert_matches_sql, collect_sorted
from tests.tables import SAMPLE_TABLES, write_tables


@pytest.mark.parametrize(
    "name",
    [
        "calendar_extend",
        "dim_customer_upsert",
        "dim_customer_history",
        "inferred_customers",
        "load_new_payments",
        "revenue_summary_merge",
    ],
)
def test_job_is_idempotent(spark, tmp_path, odd_source, name):
    first_run = collect_sorted(JOBS[name](spark, odd_source, str(tmp_path)))
    assert (
        first_run
        and collect_sorted(JOBS[name](spark, odd_source, str(tmp_path))) == first_run
    )


def as_of_july(source):
    before_cutoff = "last_update < TIMESTAMP_NTZ '2026-07-01'"
    return source.with_tables(
        payments=source.payments.filter(before_cutoff),
        rentals=source.rentals.filter(before_cutoff),
    )


def test_revenue_summary_merges_new_rows_within_same_year(spark, samples, tmp_path):
    source = open_source(spark, str(samples / "sf0.01"))
    revenue_summary_merge(spark, as_of_july(source), str(tmp_path))
    summary_df = revenue_summary_merge(spark, source, str(tmp_path))
    assert_matches_sql(
        summary_df, build_expected_sql("revenue_summary_merge"), samples / "sf0.01"
    )


def test_surrogate_keys_are_stable_after_late_arriving_rentals(
    spark, samples, tmp_path
):
    source = open_source(spark, str(samples / "sf0.01"))
    initial_df = load_new_payments(spark, as_of_july(source), str(tmp_path))
    fact_df = load_new_payments(spark, source, str(tmp_path))
    assert (
        fact_df.count() == source.payments.count()
        and initial_df.exceptAll(fact_df).isEmpty()
    )
    pairs = set(
        collect_sorted(
            fact_df.join(source.payments, "payment_id")
            .select("rental_key", "rental_id")
            .dropna()
        )
    )
    assert (
        len({key for key, _ in pairs})
        == len({rental_id for _, rental_id in pairs})
        == len(pairs)
    )


def test_month_reload_is_idempotent(spark, tmp_path, odd_source):
    first_run = collect_sorted(payment_month_reload(spark, odd_source, str(tmp_path)))
    assert [str(row[0]) for row in first_run if row[1:3] != row[3:]] == ["2026-06-01"]
    assert collect_sorted(payment_month_reload(spark, odd_source, str(tmp_path))) == [
        (row[0], *row[3:] * 2) for row in first_run
    ]


def test_uncommitted_payment_load_exposes_no_rows_and_consumes_no_keys(spark, tmp_path):
    source = open_source(spark, write_tables(tmp_path / "source", SAMPLE_TABLES))
    keys = PaymentKeys.numbered_by_id(spark, source)

    def open_fact():
        return PaymentFact(spark, str(tmp_path / "fact"), keys)

    open_fact().load(source.payments.limit(0))
    open_fact().write(source.payments)
    assert open_fact().read().isEmpty()
    open_fact().load(source.payments)
    stored_df = open_fact().read().select("payment_key", "payment_id", "load_run")
    assert collect_sorted(stored_df) == [(key, 20 + key, 2) for key in range(1, 6)]


def test_rental_merge_preserves_surrogate_keys(spark, tmp_path):
    loader = TableLoader(spark, write_tables(tmp_path / "source", SAMPLE_TABLES))
    rentals_df = loader.source.rentals
    fact = RentalFact(
        spark, str(tmp_path / "fact"), loader.source.inventory, loader.dimensions()
    )

    fact.merge(
        rentals_df.filter("rental_id IN (12, 16)").withColumn(
            "return_date", lit(None).cast("timestamp_ntz")
        ),
        1,
    )
    batch_df = rentals_df.filter("rental_id <= 13")
    fact.merge(batch_df, 2)
    columns = [
        "rental_key",
        "rental_id",
        "rental_duration_days",
        "is_late_return",
        "outcome",
    ]
    assert collect_sorted(fact.changes_since(2).select(*columns)) == [
        (1, 12, 4, 1, "updated"),
        (2, 16, None, 0, "kept"),
        (3, 11, 3, 0, "inserted"),
        (4, 13, None, 0, "inserted"),
    ]

    merged_rows = collect_sorted(fact.read())
    for batch_number in (2, 3):
        fact.merge(batch_df, batch_number)
        assert collect_sorted(fact.read()) == merged_rows
