"""Correct stored dimension rows without a rebuild. Keys and fact values are never modified.

Each job runs against the warehouse at the path ``warehouse``, or first builds one from the source if none is given.
The next refresh reloads from the source, so a correction persists only if it is also applied upstream.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StringType

from starloom.functions.values import to_money
from starloom.incremental.customers import CHANGE_ORDER_COLUMNS, IS_DELETE
from starloom.operators.aggregates import summarize
from starloom.operators.constraints import VIOLATIONS_COLUMN
from starloom.operators.joins import enrich
from starloom.operators.projection import project, union_with_label
from starloom.operators.ranking import latest_per_key
from starloom.operators.slices import SLICE, Slices
from starloom.operators.spec import TableSpec
from starloom.plans.concurrency import run_concurrently
from starloom.plans.scratch import materialize, scratch_folder
from starloom.sources.operational import SourceLike, open_source
from starloom.warehouse.dimensions import DEFAULTS, MEMBER_DIMENSIONS, UNKNOWN
from starloom.warehouse.publishing import LOADED, VERDICT, Warehouse
from starloom.warehouse.refresh import Refresh
from starloom.warehouse.schema import DIM_CUSTOMER, FACT_PAYMENT, FACTS

# Placeholder values that replace an erased customer's PII.
ERASURE_VALUES = {
    "first_name": UNKNOWN,
    "last_name": UNKNOWN,
    "address": UNKNOWN,
    "email": "",
    "district": "",
}

_LOG = logging.getLogger(__name__)


def quarantine_replay(
    spark: SparkSession, source: SourceLike, warehouse: str | None = None
) -> DataFrame:
    """Replace invalid values in rejected dimension rows with defaults, and publish the rows that now pass validation.

    Fact rows blocked by those rows are published too, and rows that still fail keep their remaining violations.
    Each replacement is logged in the warehouse's ``replaced_values``. Returns every previously rejected row, with
    its ``mended_columns`` and whether it is now ``published``.
    """
    target = _open_warehouse(spark, source, warehouse)
    before = target.published()
    after = target.published()

    def replay_table(spec: TableSpec) -> None:
        repairs = {
            name: when(_has_violation(name), default).otherwise(col(name))
            for name, default in _get_repair_defaults(spec).items()
        }
        revalidated = after.judged(spec, before.rejected(spec).withColumns(repairs))
        slices = Slices.sampled_from(before.rejected(spec).select(spec.primary_key))
        after.replace_rejected(
            spec, slices.distribute(slices.label(revalidated)).drop(SLICE)
        )

    for specs in (MEMBER_DIMENSIONS, FACTS):
        run_concurrently(
            spark,
            replay_table,
            [spec for spec in specs if not before.rejected(spec).isEmpty()],
        )
    replacements = union_with_label(
        "table_name",
        {
            spec.name: _list_replacements(spec, before.rejected(spec))
            for spec in DEFAULTS
        },
    )
    audit_log = target.replaced_values()
    audit_log.append(replacements.subtract(audit_log.read()))
    target.publish(after)

    def build_report(spec: TableSpec) -> DataFrame:
        repaired_columns = concat_ws(
            ",",
            *(when(_has_violation(name), name) for name in _get_repair_defaults(spec)),
        )
        replayed = enrich(
            before.rejected(spec),
            after.rejected(spec),
            spec.primary_key,
            {"still": VIOLATIONS_COLUMN},
        )
        status_columns = {
            "mended_columns": nullif(repaired_columns, lit("")),
            "published": isnull("still"),
        }
        amount_column = {"amount": "amount"} if spec is FACT_PAYMENT else {}
        return project(
            replayed, row_key=spec.primary_key, **status_columns, **amount_column
        )

    return union_with_label(
        "table_name",
        {spec.name: build_report(spec) for spec in (*MEMBER_DIMENSIONS, *FACTS)},
    )


def customer_erasure(
    spark: SparkSession, source: SourceLike, warehouse: str | None = None
) -> DataFrame:
    """Erase the name, address and email of every customer whose latest change is a delete, including rejected rows.

    Returns all stored customers with their revenue. Earlier versions of the dimension written by this run are deleted.
    The library never deletes data written by another run: it logs a warning with those folder paths, and the erasure
    is complete only once you have removed them.
    """
    target = _open_warehouse(spark, source, warehouse)
    latest_changes = latest_per_key(
        open_source(spark, source).customer_changes,
        ["customer_id"],
        CHANGE_ORDER_COLUMNS,
    )
    deleted_ids = materialize(
        project(latest_changes.filter(IS_DELETE), "customer_id", erased=lit(True))
    )

    load = target.published()
    redactions = {
        name: when(col("erased"), value).otherwise(col(name))
        for name, value in ERASURE_VALUES.items()
    }
    redacted = enrich(
        load.offered(DIM_CUSTOMER), deleted_ids, "customer_id", "erased"
    ).withColumns(redactions)
    load.write(DIM_CUSTOMER, redacted.select(*DIM_CUSTOMER.columns, VIOLATIONS_COLUMN))
    customers = enrich(load.offered(DIM_CUSTOMER), deleted_ids, "customer_id", "erased")

    audit_log = target.replaced_values()
    if audit_log.exists:
        matches_customer = expr(
            f"table_name = '{DIM_CUSTOMER.name}' AND row_key = customer_key"
        )
        is_customer_pii = matches_customer & col("column_name").isin(*ERASURE_VALUES)
        audit_log.replace(
            audit_log.read().join(
                customers.filter("erased"), is_customer_pii, "left_anti"
            )
        )
    target.publish(load)
    stale_folders = [
        *target.discard_own_copies(DIM_CUSTOMER),
        *audit_log.unused_folders(),
    ]
    if stale_folders:
        _LOG.warning(
            "these folders may still hold erased values and must be removed: %s",
            ", ".join(stale_folders),
        )

    customer_revenue = summarize(
        load.table(FACT_PAYMENT), ["customer_key"], revenue=F.sum("amount")
    )
    return project(
        enrich(customers, customer_revenue, "customer_key", "revenue"),
        *DIM_CUSTOMER.columns,
        published=col(VERDICT) == LOADED,
        erased=isnotnull("erased"),
        revenue=to_money("revenue"),
    )


def _open_warehouse(
    spark: SparkSession, source: SourceLike, path: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, path or scratch_folder(spark, "warehouse"))
    if path is None:
        Refresh(open_source(spark, source, verify=True), warehouse).run()
    return warehouse


def _get_repair_defaults(spec: TableSpec) -> dict[str, str | int]:
    """Return the defaults for invalid values, in column order. Fact tables and most numeric columns have none."""
    string_defaults = {
        field.name: UNKNOWN
        for field in spec.fields
        if isinstance(field.data_type, StringType)
    }
    defaults = string_defaults | DEFAULTS.get(spec, {})
    return {name: defaults[name] for name in spec.columns if name in defaults}


def _has_violation(name: str) -> Column:
    return col(VIOLATIONS_COLUMN).rlike(f":{name}(,|$)")


def _list_replacements(spec: TableSpec, rejected: DataFrame) -> DataFrame:
    def build_entry(name: str, default: str | int) -> Column:
        values = col(name).cast("string").alias("old_value"), lit(str(default)).alias(
            "new_value"
        )
        return when(
            _has_violation(name), struct(lit(name).alias("column_name"), *values)
        )

    entries = array_compact(
        array(*(build_entry(*item) for item in _get_repair_defaults(spec).items()))
    )
    return rejected.select(col(spec.primary_key).alias("row_key"), inline(entries))
