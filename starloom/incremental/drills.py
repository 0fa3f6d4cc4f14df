"""Failure recovery drill that validates the incremental payment load against the real source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.incremental.payments import PaymentFact, PaymentKeys
from starloom.plans.scratch import scratch_folder
from starloom.sources.operational import SourceLike, open_source


def fact_payment_incremental(
    spark: SparkSession,
    source: SourceLike,
    cutoffs: Sequence[date] = (date(2026, 1, 1), date(2026, 12, 1)),
    interrupted_run: int = 2,
) -> DataFrame:
    """Load the payment fact in one run per cutoff plus a final run for the rest, simulating a failure in one run.

    The interrupted run stages its rows without committing and is then retried. No payment may be lost or duplicated.
    """
    tables = open_source(spark, source)
    path = scratch_folder(spark, "payments")
    keys = PaymentKeys.numbered_by_id(spark, tables)
    for run_number, cutoff in enumerate([*cutoffs, None], start=1):
        if run_number == interrupted_run:
            PaymentFact(spark, path, keys).write(tables.payments, cutoff)
        PaymentFact(spark, path, keys).load(tables.payments, cutoff)
    return PaymentFact(spark, path, keys).read()
