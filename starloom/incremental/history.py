"""SCD Type 2 customer history and point-in-time joins from facts to customer versions.

The data is skewed: the walk-in account has too many changes and payments to sort in one task, so all window
calculations here are distributed with ``with_running_measures``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from starloom.functions.values import to_money
from starloom.incremental.customers import (
    CHANGE_ORDER_COLUMNS,
    TRACKED_COLUMNS,
    IS_DELETE,
)
from starloom.operators.aggregates import summarize
from starloom.operators.joins import HierarchyLevel, as_of_join, flatten
from starloom.operators.projection import project, union_by_name
from starloom.operators.running import lead, lag, total, with_running_measures
from starloom.plans.scratch import materialize, scratch_folder
from starloom.sources.operational import SourceLike, open_source
from starloom.sources.tables import StoredTable


def build_customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per customer and validity period.

    The ``customers`` row is the initial version, with a null ``valid_from``. For changes with the same timestamp,
    only the highest ``change_id`` applies. No-op changes are skipped, and a delete only closes the current version.
    """
    attributes = struct(*TRACKED_COLUMNS)
    deduplicated_df = summarize(
        changes,
        ["customer_id", col("changed_at").alias("valid_from")],
        state=max_by(when(~expr(IS_DELETE), attributes), "change_id"),
    )
    window_args = {"partition_by": ["customer_id"], "order_by": ["valid_from"]}

    states_df = materialize(
        union_by_name(
            [deduplicated_df, project(customers, "customer_id", state=attributes)]
        )
    )
    lagged_df = with_running_measures(
        states_df, {"before": lag("state")}, **window_args
    )
    transitions_df = materialize(
        lagged_df.filter("NOT (state <=> before)").drop("before")
    )

    version_number = total(isnotnull("state").cast("int"))
    versions_df = with_running_measures(
        transitions_df,
        {"opened": version_number, "valid_to": lead("valid_from")},
        **window_args,
    )
    return versions_df.filter("state IS NOT NULL").selectExpr(
        "customer_id",
        "int(opened) AS version_number",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def dim_customer_history(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Store every version of each customer with its validity period; ``valid_to`` is exclusive."""
    tables = open_source(spark, source)
    history_table = StoredTable(
        spark, target or scratch_folder(spark, "customer-history")
    )
    history_table.replace(
        build_customer_history(tables.customers, tables.customer_changes)
    )
    return history_table.read()


def payment_customer_as_of(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Join each payment to the customer's address as of the payment time.

    ``basis`` is 'original' if the address comes from the initial row and 'changed' if it comes from the change log.
    It is 'deleted' or 'unknown', with no address, if the customer was already deleted or has no matching version.
    """
    tables = open_source(spark, source)
    initial_df = project(
        tables.customers, "customer_id", "address_id", basis=lit("original")
    )
    changes = tables.customer_changes.selectExpr(
        "customer_id",
        *CHANGE_ORDER_COLUMNS,
        f"if({IS_DELETE}, NULL, address_id) AS address_id",
        f"if({IS_DELETE}, 'deleted', 'changed') AS basis",
    )
    address_hierarchy = [
        HierarchyLevel(tables.addresses, "address_id", []),
        HierarchyLevel(tables.cities, "city_id", "city"),
    ]
    enriched_df = as_of_join(
        tables.payments.select("payment_id", "customer_id", "payment_date", "amount"),
        materialize(flatten(union_by_name([initial_df, changes]), address_hierarchy)),
        on="customer_id",
        at=("payment_date", "payment_id"),
        version_at=CHANGE_ORDER_COLUMNS,
        columns=["basis", "change_id", "address_id", "city"],
    )
    return enriched_df.select(
        "payment_id",
        "customer_id",
        to_money("amount").alias("amount"),
        coalesce("basis", lit("unknown")).alias("basis"),
        "change_id",
        "address_id",
        "city",
    )
