"""Maintain current customer state from a CDC stream with duplicate and out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, struct

from starloom.functions.values import flag_label
from starloom.incremental.customers import (
    CHANGE_ORDER_COLUMNS,
    TRACKED_COLUMNS,
    IS_DELETE,
)
from starloom.operators.key_filters import semi_join
from starloom.operators.projection import project, union_by_name
from starloom.sources.operational import TABLE_SCHEMAS
from starloom.sources.tables import KeyedTable, StoredTable
from starloom.streaming.job import StreamJob


class CustomerStream(StreamJob):
    """Applies each customer's latest change. Deletes are kept as tombstones, so older changes cannot undo them.

    Every distinct change is also appended to a change log, which is used to drop duplicates however late they arrive.
    """

    def __init__(self, spark: SparkSession, target: str, customers: DataFrame) -> None:
        """Open the tables, seeding the customer table from ``customers`` on the first run."""
        super().__init__(spark, target)
        self._edits = StoredTable(
            spark,
            f"{target}/edits",
            TABLE_SCHEMAS["customer_changes"],
            order_by=["change_id"],
        )
        self._customers = KeyedTable(
            spark,
            f"{target}/customers",
            ["customer_id"],
            f"{TABLE_SCHEMAS['customer_changes']}, change_count bigint",
        )
        if not self._customers.exists:
            self._customers.append(
                union_by_name(
                    [
                        self._customers.read(),
                        customers.withColumn("change_count", lit(0)),
                    ]
                )
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a batch against the change log and merge the new changes."""
        if self._edits.has_batch(batch_id):
            return
        duplicates = semi_join(self._edits.read(), batch_df, ["change_id"])
        new_changes = self._edits.stage(
            batch_df.distinct().join(duplicates, "change_id", "left_anti")
        )

        if not self._customers.has_batch(batch_id):
            state = struct(*CHANGE_ORDER_COLUMNS, "op", "logged_at", *TRACKED_COLUMNS)
            merged = self._customers.combined(
                new_changes.rows.withColumn("change_count", lit(1)),
                state=max_by(state, struct(*CHANGE_ORDER_COLUMNS)),
                change_count=F.sum("change_count"),
            )
            self._customers.upsert(
                merged.select("customer_id", "state.*", "change_count"), batch_id
            )
        self._edits.append(new_changes, batch_id)

    def result(self) -> DataFrame:
        """Return one row per non-deleted customer, with the latest change and the count of distinct changes."""
        return project(
            self._customers.read().filter(f"NOT ({IS_DELETE})"),
            "customer_id",
            "first_name",
            "last_name",
            email=coalesce("email", lit("")),
            active_status=flag_label("active"),
            address_id="address_id",
            last_change_id="change_id",
            change_count="change_count",
        )
