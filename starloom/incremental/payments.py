"""Incremental loads of payments and payment summaries, handling records that can arrive weeks late."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from starloom.functions.dates import day_of, timestamp_ntz_literal, period_start
from starloom.functions.values import to_money, sum_money
from starloom.incremental.batches import yearly_batches
from starloom.operators.aggregates import summarize
from starloom.operators.key_filters import BatchLookupTable
from starloom.operators.keys import assign_surrogate_keys, build_key_map
from starloom.operators.projection import project, union_by_name
from starloom.operators.spec import TableSpec
from starloom.plans.concurrency import run_concurrently
from starloom.plans.scratch import materialize, materialized, scratch_folder
from starloom.sources.operational import Source, SourceLike, open_source
from starloom.sources.tables import (
    KeyedTable,
    PartitionedTable,
    StagedWrite,
    StoredTable,
)
from starloom.warehouse.facts import ParentTables, build_payment_fact
from starloom.warehouse.schema import DIM_CUSTOMER, DIM_STAFF, FACT_PAYMENT, FACT_RENTAL

Time = date | datetime | str


class PaymentKeys:
    """Surrogate key lookups for customers, staff and rentals, reused across payment batches."""

    _MEMBERS = {DIM_CUSTOMER: "customers", DIM_STAFF: "staff", FACT_RENTAL: "rentals"}

    def __init__(self, spark: SparkSession, parents: ParentTables) -> None:
        """Build lookups from ``parents``, the stored tables keyed by name, such as those of a published warehouse."""

        def build_lookup(spec: TableSpec) -> tuple[str, BatchLookupTable]:
            return spec.name, BatchLookupTable(parents[spec.name], spec.business_key)

        self._parents = dict(run_concurrently(spark, build_lookup, self._MEMBERS))

    @classmethod
    def numbered_by_id(cls, spark: SparkSession, source: Source) -> PaymentKeys:
        """Assign one key per row of a static source, so that multi-category films do not duplicate payments."""

        def materialize_key_map(spec: TableSpec) -> tuple[str, DataFrame]:
            source_df = source.table(cls._MEMBERS[spec])
            return spec.name, materialize(
                build_key_map(source_df, spec.business_key, spec.primary_key)
            )

        return cls(
            spark, dict(run_concurrently(spark, materialize_key_map, cls._MEMBERS))
        )

    @classmethod
    def extended(cls, spark: SparkSession, source: Source, folder: str) -> PaymentKeys:
        """Assign one key per row of a growing source, preserving the keys already stored in ``folder``.

        New ids get the next available keys, even if they are lower than existing ids.
        """

        def extend_key_map(spec: TableSpec) -> tuple[str, DataFrame]:
            key_col = spec.primary_key
            id_cols = [spec.business_key]
            table = StoredTable(
                spark,
                f"{folder}/{spec.name}",
                spec.schema[:2],
                identity=key_col,
                order_by=id_cols,
            )
            ids_df = source.table(cls._MEMBERS[spec]).select(*id_cols)
            new_ids_df = (
                materialize(ids_df.join(table.read(), id_cols, "left_anti"))
                if table.exists
                else ids_df
            )
            table.append(
                assign_surrogate_keys(new_ids_df, key_col, id_cols, table.next_key)
            )
            return spec.name, table.read()

        return cls(spark, dict(run_concurrently(spark, extend_key_map, cls._MEMBERS)))

    def fact_rows(self, payments: DataFrame, first_key: int) -> DataFrame:
        """Build ``fact_payment`` rows for a batch. A payment with a null ``rental_id`` matches no rental."""
        parents = {
            name: table.part_for(payments) for name, table in self._parents.items()
        }
        return build_payment_fact(payments, parents, first_key, missing_rental_id=None)


class PendingLoad(NamedTuple):
    """A load whose rows are staged but not yet committed."""

    number: int
    read_until: str | None
    rows: StagedWrite


class PaymentFact:
    """A stored ``fact_payment`` to which each run appends the payments that arrived since the previous run.

    The high watermark tracks ``last_update``, so late-arriving payments are loaded regardless of payment date. Rows
    and watermark are committed atomically, so a run that fails at any point can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str, keys: PaymentKeys) -> None:
        self._table = StoredTable(
            spark,
            path,
            FACT_PAYMENT.schema.add("load_run", "integer"),
            identity="payment_key",
        )
        self._keys = keys

    @property
    def read_until(self) -> str | None:
        """The exclusive high watermark on the arrival time of loaded payments."""
        return self._table.progress.get("read_until")

    def load(self, payments: DataFrame, until: Time | None = None) -> None:
        """Append the payments that arrived since the last run and before ``until``.

        The source must be complete up to ``until``. If omitted, the run reads through the latest arrival, which is
        only safe when there are no concurrent writes to the source.
        """
        self.record(self.write(payments, until))

    def write(self, payments: DataFrame, until: Time | None = None) -> PendingLoad:
        """Stage the new rows without making them visible to readers (the first phase of ``load``)."""
        high_watermark = _get_high_watermark(payments, self.read_until, until)
        batch_df = payments.filter(_arrived_between(self.read_until, high_watermark))
        run_number = self._table.progress.get("runs", 0) + 1
        fact_df = self._keys.fact_rows(batch_df, self._table.next_key)
        return PendingLoad(
            run_number,
            high_watermark,
            self._table.stage(fact_df.withColumn("load_run", lit(run_number))),
        )

    def record(self, pending_load: PendingLoad) -> None:
        """Commit the staged rows with the run number and watermark (the second phase of ``load``)."""
        self._table.append(
            pending_load.rows,
            runs=pending_load.number,
            read_until=pending_load.read_until,
        )

    def read(self) -> DataFrame:
        """Return the fact rows, each with the ``load_run`` that loaded it."""
        return self._table.read()


def _arrived_between(since: Time | None, until: Time | None = None) -> Column:
    arrival_time = col("last_update")
    return (arrival_time >= timestamp_ntz_literal(since) if since else lit(True)) & (
        arrival_time < timestamp_ntz_literal(until) if until else lit(True)
    )


def _get_high_watermark(
    payments: DataFrame, since: str | None, until: Time | None
) -> str | None:
    """Return a run's exclusive high watermark, which never decreases, or None if there are no payments or bounds."""
    upper_bound = (
        timestamp_ntz_literal(until)
        if until
        else F.max("last_update") + expr("INTERVAL 1 MICROSECOND")
    )
    return payments.agg(
        (
            greatest(upper_bound, timestamp_ntz_literal(since))
            if since
            else upper_bound
        ).cast("string")
    ).first()[0]


def load_new_payments(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    until: Time | None = None,
) -> DataFrame:
    """Append payments that arrived since the last run and before ``until`` to the stored payment fact.

    Customer, staff and rental key maps are stored in the target's ``keys`` directory and are append-only, so
    surrogate keys are stable. The rental key is not backfilled for a payment that arrives before its rental.
    """
    tables = open_source(spark, source)
    target = target or scratch_folder(spark, "payments")
    fact = PaymentFact(
        spark, target, PaymentKeys.extended(spark, tables, f"{target}/keys")
    )
    fact.load(
        tables.rows_where("payments", _arrived_between(fact.read_until, until)), until
    )
    return fact.read()


def get_monthly_payments_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the stored payments table, partitioned by month of ``payment_date``."""
    return PartitionedTable(
        spark, path, "month_start", period_start("payment_date", "month")
    )


def payment_month_reload(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    month: date = date(2026, 6, 1),
    first_stored_at: date = date(2026, 7, 1),
) -> DataFrame:
    """Reload one monthly partition to pick up late-arriving payments, and compare all months before and after.

    If the table does not exist, it is initialized with the payments that arrived before ``first_stored_at``.
    """
    payments = open_source(spark, source).payments
    table = get_monthly_payments_table(
        spark, target or scratch_folder(spark, "monthly-payments")
    )
    if not table.exists:
        table.replace(
            payments.filter(col("last_update") < timestamp_ntz_literal(first_stored_at))
        )
    before_df = project(table.read(), "payment_date", before="amount")
    table.replace_partition(month.replace(day=1), payments)
    after_df = project(table.read(), "payment_date", after="amount")
    return summarize(
        union_by_name([before_df, after_df]),
        [period_start("payment_date", "month").alias("month_start")],
        rows_before=count("before"),
        amount_before=sum_money("before"),
        rows_after=count("after"),
        amount_after=sum_money("after"),
    )


class DailyPaymentSummary:
    """A stored summary of payments per day and staff member. Each batch rewrites only the affected days.

    Rows and the ``last_update`` watermark are committed atomically, so every payment is counted exactly once.
    """

    _SCHEMA = (
        "payment_day date, staff_id bigint, payment_count bigint, revenue decimal(18,2), "
        "largest_amount decimal(18,2), batch_count int, last_year int"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ["payment_day", "staff_id"], self._SCHEMA)

    @property
    def read_until(self) -> str | None:
        """The exclusive high watermark on the arrival time of aggregated payments."""
        return self._table.progress.get("read_until")

    def merge(self, payments: DataFrame) -> None:
        """Merge the payments that arrived at or after the watermark, in one batch per arrival year."""
        for year, batch_df in yearly_batches(
            payments.filter(_arrived_between(self.read_until)), "last_update"
        ):
            self._merge_year(batch_df, year)

    def read(self) -> DataFrame:
        """Return the totals; ``batch_count`` is the number of arrival years that contributed to each row."""
        return self._table.read().drop("last_year")

    def _merge_year(self, payments: DataFrame, year: int) -> None:
        batch_summary_df = summarize(
            payments,
            [day_of("payment_date").alias("payment_day"), "staff_id"],
            payment_count=count("*"),
            revenue=sum_money("amount"),
            largest_amount=to_money(F.max("amount")),
            batch_count=lit(1),
            last_year=lit(year),
            last_update=F.max("last_update"),
        )
        with materialized(batch_summary_df) as subtotals_df:
            totals_df = self._table.combined(
                subtotals_df,
                payment_count=F.sum("payment_count"),
                revenue=sum_money("revenue"),
                largest_amount=F.max("largest_amount"),
                batch_count=expr(
                    f"int(sum(batch_count) - count_if(last_year = {year}) + 1)"
                ),
                last_year=F.max("last_year"),
            )
            self._table.upsert(
                totals_df, read_until=_get_high_watermark(subtotals_df, None, None)
            )


def revenue_summary_merge(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    until: Time | None = None,
) -> DataFrame:
    """Merge payments that arrived since the last run into the stored summary of daily revenue per staff member.

    If the source has concurrent writes, set ``until`` to a time up to which it is known to be complete.
    """
    summary = DailyPaymentSummary(
        spark, target or scratch_folder(spark, "daily-takings")
    )
    summary.merge(
        open_source(spark, source).rows_where(
            "payments", _arrived_between(summary.read_until, until)
        )
    )
    return summary.read()
