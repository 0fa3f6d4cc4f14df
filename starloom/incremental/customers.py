"""Incremental updates to the customer dimension from a change log with duplicate and late-arriving records.

Each change record holds the customer's full state. Changes are ordered by ``changed_at``, then
``change_id``, regardless of when they were logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, max_by, struct, when

from starloom.incremental.batches import yearly_batches
from starloom.operators.aggregates import summarize
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.projection import fill_defaults, project, union_by_name
from starloom.operators.ranking import latest_per_key
from starloom.plans.concurrency import run_concurrently
from starloom.plans.scratch import materialize, materialized, scratch_folder
from starloom.sources.operational import Source, SourceLike, open_source
from starloom.sources.tables import KeyedTable
from starloom.warehouse.dimensions import (
    DEFAULTS,
    UNKNOWN,
    describe_customers,
    build_dimension,
)
from starloom.warehouse.schema import DIM_CUSTOMER

CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")
TRACKED_COLUMNS = ("first_name", "last_name", "email", "active", "address_id")
IS_DELETE = "op <=> 'D'"

_ATTRIBUTES = DIM_CUSTOMER.columns[2:]
_NULL_CHANGE_VERSION = (
    "CAST(NULL AS STRUCT<changed_at: TIMESTAMP_NTZ, change_id: BIGINT>)"
)


class CustomerDimension:
    """A stored SCD Type 1 ``dim_customer``: attributes are overwritten and surrogate keys never change.

    Each row tracks the versions of its latest upsert (``edited``) and delete (``removed``). Merging keeps the
    maximum of each, so batch order and duplicates do not affect the attributes. A customer seen only in a
    delete is stored as a tombstone without a surrogate key, in case an older change arrives later.
    """

    def __init__(self, spark: SparkSession, source: Source, path: str) -> None:
        """Open the dimension, initializing it from the source customers if it does not exist."""
        self._source = source
        self._table = KeyedTable(spark, path, ["customer_id"], identity="customer_key")
        if not self._table.exists:
            initial_df = build_dimension(DIM_CUSTOMER, source)
            self._table.append(
                initial_df.selectExpr(
                    "*",
                    f"{_NULL_CHANGE_VERSION} AS edited",
                    f"{_NULL_CHANGE_VERSION} AS removed",
                )
            )

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes. New customers get the next surrogate keys in ``customer_id`` order."""
        merged_df = self._table.combined(
            self._latest_states(changes),
            keys=changes,
            customer_key=F.max("customer_key"),
            attributes=max_by(struct(*_ATTRIBUTES), struct("edited", "customer_key")),
            edited=F.max("edited"),
            removed=F.max("removed"),
        )
        is_new = expr("customer_key IS NULL AND edited IS NOT NULL")
        with materialized(
            merged_df.select(
                "customer_key", "customer_id", "attributes.*", "edited", "removed"
            )
        ) as upserts_df:
            new_df = assign_surrogate_keys(
                upserts_df.filter(is_new),
                "customer_key",
                ["customer_id"],
                self._table.next_key,
            )
            self._table.upsert(upserts_df.filter(~is_new).unionByName(new_df))

    def read(self) -> DataFrame:
        """Return the dimension rows, including soft-deleted customers flagged as ``deleted``."""
        keyed_df = self._table.read().filter("customer_key IS NOT NULL")
        return project(
            keyed_df,
            *DIM_CUSTOMER.columns,
            deleted=expr("coalesce(removed > edited, removed IS NOT NULL)"),
        )

    def _latest_states(self, changes: DataFrame) -> DataFrame:
        change_version = struct(*CHANGE_ORDER_COLUMNS)
        is_delete = expr(IS_DELETE)
        latest_df = summarize(
            changes,
            ["customer_id"],
            state=max_by(struct(*TRACKED_COLUMNS), when(~is_delete, change_version)),
            edited=F.max(when(~is_delete, change_version)),
            removed=F.max(when(is_delete, change_version)),
        )
        states_df = describe_customers(
            latest_df.select("customer_id", "state.*", "edited", "removed"),
            self._source,
        )
        return fill_defaults(
            states_df.select("customer_id", *_ATTRIBUTES, "edited", "removed"),
            DEFAULTS[DIM_CUSTOMER],
        )


def dim_customer_upsert(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Upsert the change log into the stored customer dimension in yearly batches, keeping surrogate keys stable.

    Attributes come from each customer's latest non-delete change. If the latest change is a delete, the row and
    key are retained and flagged as ``deleted``.
    """
    tables = open_source(spark, source)
    dimension = CustomerDimension(
        spark, tables, target or scratch_folder(spark, "customers")
    )
    for _, changes in yearly_batches(tables.customer_changes, "logged_at"):
        dimension.merge(changes)
    return dimension.read()


def customer_refresh_diff(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare full rebuilds of the customer dimension before and after applying the change log.

    Each difference is 'added', 'removed', 'changed', or 'rekeyed' if only the surrogate key differs. Rekeyed rows
    show where stored facts would reference the wrong customer if only the dimension were rebuilt.
    """
    tables = open_source(spark, source)

    def build_snapshot(side: str) -> DataFrame:
        customers = tables.customers
        if side == "new":
            latest_df = latest_per_key(
                union_by_name([customers, tables.customer_changes]),
                ["customer_id"],
                CHANGE_ORDER_COLUMNS,
            )
            customers = materialize(
                latest_df.filter(f"NOT ({IS_DELETE})").select(*customers.columns)
            )
        dimension_df = build_dimension(DIM_CUSTOMER, tables, customers)
        return project(
            dimension_df,
            "customer_id",
            **{f"{side}_key": "customer_key", side: struct(*_ATTRIBUTES)},
        )

    old_df, new_df = run_concurrently(spark, build_snapshot, ["old", "new"])
    change_type_sql = """
        CASE WHEN old_key IS NULL THEN 'added'
             WHEN new_key IS NULL THEN 'removed'
             WHEN old <> new THEN 'changed'
             WHEN old_key <> new_key THEN 'rekeyed' END"""
    changed_columns_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in _ATTRIBUTES
    )
    diff_df = old_df.join(new_df, "customer_id", "full").withColumn(
        "difference", expr(change_type_sql)
    )
    return project(
        diff_df.filter("difference IS NOT NULL"),
        "customer_id",
        "difference",
        "old_key",
        "new_key",
        changed_columns=expr(
            f"if(difference = 'changed', concat_ws(',', {changed_columns_sql}), NULL)"
        ),
    )


class CustomerKeys:
    """Stored customer surrogate keys, with a placeholder (inferred member) for each late-arriving customer."""

    _SCHEMA = (
        "customer_key bigint, customer_id bigint, first_seen timestamp_ntz, rental_count bigint, "
        "payment_count bigint, completed boolean, first_name string, last_name string"
    )

    def __init__(self, spark: SparkSession, customers: DataFrame, path: str) -> None:
        """Open the key table, initializing it from ``customers`` if it does not exist."""
        self._table = KeyedTable(
            spark, path, ["customer_id"], self._SCHEMA, identity="customer_key"
        )
        if not self._table.exists:
            self._table.append(
                union_by_name(
                    [
                        self._table.read(),
                        assign_surrogate_keys(
                            customers, "customer_key", ["customer_id"]
                        ),
                    ]
                )
            )

    def add_placeholders(self, rentals: DataFrame, payments: DataFrame) -> None:
        """Insert placeholders with the next surrogate keys for customers in these facts who have no key yet."""
        facts_df = union_by_name(
            [
                rentals.select("customer_id", "rental_date"),
                payments.select("customer_id", "payment_date"),
            ]
        )
        activity_df = summarize(
            facts_df,
            ["customer_id"],
            first_seen=F.min(coalesce("rental_date", "payment_date")),
            rental_count=count("rental_date"),
            payment_count=count("payment_date"),
        )
        placeholder_defaults = {
            "completed": lit(False),
            "first_name": lit(UNKNOWN),
            "last_name": lit(UNKNOWN),
        }
        with materialized(
            activity_df.join(self._table.read(), "customer_id", "left_anti")
        ) as unmatched_df:
            keyed_df = assign_surrogate_keys(
                unmatched_df, "customer_key", ["customer_id"], self._table.next_key
            )
            self._table.upsert(keyed_df.withColumns(placeholder_defaults))

    def complete(self, changes: DataFrame) -> None:
        """Populate the names of pending placeholders from their latest non-delete change, preserving their keys."""
        latest_df = latest_per_key(
            changes.filter(f"NOT ({IS_DELETE})"), ["customer_id"], CHANGE_ORDER_COLUMNS
        )
        pending_df = (
            self.placeholders().filter("NOT completed").drop("first_name", "last_name")
        )
        self._table.upsert(
            pending_df.join(latest_df, "customer_id").withColumn("completed", lit(True))
        )

    def placeholders(self) -> DataFrame:
        """Return all customers inferred from facts, whether completed or not."""
        return self._table.read().filter("first_seen IS NOT NULL")


def inferred_customers(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Create placeholders for late-arriving customers instead of using key 1, and complete them from the change log.

    Returns the placeholders. Those with no matching change yet are not ``completed`` and are named 'Unknown'.
    """
    tables = open_source(spark, source)
    keys = CustomerKeys(
        spark, tables.customers, target or scratch_folder(spark, "customer-keys")
    )
    keys.add_placeholders(tables.rentals, tables.payments)
    keys.complete(tables.customer_changes)
    return keys.placeholders()
