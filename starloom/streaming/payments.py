"""Streaming jobs that process payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starloom.functions.dates import hour_start
from starloom.functions.values import zero_if_null, sum_money
from starloom.incremental.payments import PaymentKeys
from starloom.operators.aggregates import summarize
from starloom.operators.joins import enrich
from starloom.operators.key_filters import BatchLookupTable, semi_join
from starloom.operators.projection import project, union_by_name
from starloom.plans.scratch import materialize
from starloom.sources.operational import Source
from starloom.sources.tables import KeyedTable, StoredTable
from starloom.streaming.job import StreamJob
from starloom.warehouse.schema import FACT_PAYMENT


class PaymentFactStream(StreamJob):
    """Appends incoming payments to the payment fact table, resolving foreign keys against the stored ``keys``."""

    def __init__(self, spark: SparkSession, target: str, keys: PaymentKeys) -> None:
        super().__init__(spark, target)
        self._keys = keys
        self._fact = StoredTable(
            spark,
            f"{target}/fact_payment",
            FACT_PAYMENT.schema,
            identity="payment_key",
            order_by=["payment_key"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch of payments, assigning surrogate keys from the next available value."""
        if not self._fact.has_batch(batch_id):
            self._fact.append(
                self._keys.fact_rows(batch_df, self._fact.next_key), batch_id
            )

    def result(self) -> DataFrame:
        """Return the payment fact table."""
        return self._fact.read()


class StoreRevenueStream(StreamJob):
    """Maintains hourly revenue per store, updating past hours when payments arrive late."""

    def __init__(self, spark: SparkSession, target: str, source: Source) -> None:
        super().__init__(spark, target)
        rental_stores = source.rentals.join(source.inventory, "inventory_id").select(
            "rental_id", "store_id"
        )
        self._stores = BatchLookupTable(materialize(rental_stores), "rental_id")
        self._totals = KeyedTable(
            spark,
            f"{target}/store_revenue",
            ["hour_start", "store_id"],
            "store_id bigint, hour_start timestamp_ntz, payment_count bigint, revenue decimal(18,2)",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate a batch of payments by store and hour and merge it into the totals."""
        if self._totals.has_batch(batch_id):
            return
        hourly_totals = summarize(
            enrich(batch_df, self._stores.part_for(batch_df), "rental_id", "store_id"),
            ["store_id", hour_start("payment_date").alias("hour_start")],
            payment_count=count("*"),
            revenue=sum_money("amount"),
        )
        self._totals.accumulate(
            hourly_totals,
            batch_id,
            payment_count=F.sum("payment_count"),
            revenue=sum_money("revenue"),
        )

    def result(self) -> DataFrame:
        """Return one row per store and hour with payments. Unmatched payments are grouped under a null ``store_id``."""
        return self._totals.read()


class CounterPaymentStream(StreamJob):
    """Joins rentals to payments made within a window after checkout (default one hour), in any arrival order.

    A payment that arrives before its rental is buffered in an append-only table, which each rental checks once, on
    arrival. Payments whose rental never arrives are therefore not reprocessed by later batches.
    """

    def __init__(
        self, spark: SparkSession, target: str, window_minutes: int = 60
    ) -> None:
        super().__init__(spark, target)
        self._at_counter = f"payment_date BETWEEN rental_date AND rental_date + INTERVAL {window_minutes} MINUTES"
        self._rentals = KeyedTable(
            spark,
            f"{target}/rentals",
            ["rental_id"],
            "rental_id bigint, rental_date timestamp_ntz, payment_count bigint, paid decimal(18,2), "
            "first_payment_date timestamp_ntz",
        )
        payment_schema = (
            "rental_id bigint, payment_date timestamp_ntz, amount decimal(5,2)"
        )
        self._waiting = StoredTable(
            spark, f"{target}/waiting_payments", payment_schema, order_by=["rental_id"]
        )

    @staticmethod
    def merged(rentals: DataFrame, payments: DataFrame) -> DataFrame:
        """Union the rental and payment streams into this job's input, so one checkpoint covers both."""
        rental_payments = payments.filter("rental_id IS NOT NULL").select(
            "rental_id", "payment_date", "amount"
        )
        return union_by_name(
            [rentals.select("rental_id", "rental_date"), rental_payments]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert rentals with their new and buffered payments, and buffer payments whose rental has not arrived."""
        if self._rentals.has_batch(batch_id):
            return
        new_payments = batch_df.filter("payment_date IS NOT NULL").drop("rental_date")
        new_rentals = batch_df.filter("rental_date IS NOT NULL").select(
            "rental_id", "rental_date"
        )
        buffered_payments = semi_join(self._waiting.read(), new_rentals, ["rental_id"])
        rentals = union_by_name([self._rentals.rows_for(new_payments), new_rentals])
        checkouts = rentals.select("rental_id", "rental_date")

        if not self._waiting.has_batch(batch_id):
            self._waiting.append(
                new_payments.join(checkouts, "rental_id", "left_anti"), batch_id
            )

        matched = (
            union_by_name([new_payments, buffered_payments])
            .join(checkouts, "rental_id")
            .filter(self._at_counter)
        )
        increments = project(
            matched,
            "rental_id",
            payment_count=lit(1),
            paid="amount",
            first_payment_date="payment_date",
        )
        totals = summarize(
            union_by_name([rentals, increments]),
            ["rental_id"],
            rental_date=F.max("rental_date"),
            payment_count=zero_if_null(F.sum("payment_count")),
            paid=sum_money("paid"),
            first_payment_date=F.min("first_payment_date"),
        )
        self._rentals.upsert(totals, batch_id)

    def result(self) -> DataFrame:
        """Return the counter payment totals for each rental, including rentals with no matching payments."""
        return self._rentals.read().drop("rental_date")
