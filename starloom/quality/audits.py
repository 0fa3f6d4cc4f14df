"""Audit warehouse data introduced by the load itself: fallback keys, category fan-out and default values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from starloom.functions.dates import period_start
from starloom.functions.values import zero_if_null, sentinel_key, sum_money
from starloom.operators.aggregates import (
    compute_column_metrics,
    summarize,
    summarize_for_lookup,
)
from starloom.operators.joins import enrich
from starloom.operators.projection import project, union_with_label
from starloom.operators.spec import TableSpec
from starloom.sources.operational import Source, SourceLike, open_source
from starloom.warehouse.dimensions import (
    DEFAULTS,
    with_dimension_attributes,
    read_dimension_source,
)
from starloom.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_FILM,
    DIM_STAFF,
    DIM_STORE,
    FACT_PAYMENT,
    FACT_RENTAL,
)


def fallback_key_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count, per fact and dimension, the source rows that fall back to key 1 and those that actually match it.

    Key 1 is also assigned to the dimension member with the lowest id, so the warehouse cannot distinguish the two.
    """
    tables = open_source(spark, source)
    rentals_df = tables.rentals.withColumn("rows", lit(1))
    payments_df = tables.payments.withColumn("rows", lit(1))
    rental_counts_df = summarize(rentals_df, ["inventory_id"], rows=count("*"))
    inventory_df = enrich(
        rental_counts_df, tables.inventory, "inventory_id", ["film_id", "store_id"]
    )
    fact_sources = {
        FACT_RENTAL: {
            DIM_CUSTOMER: rentals_df,
            DIM_FILM: inventory_df,
            DIM_STORE: inventory_df,
            DIM_STAFF: rentals_df,
        },
        FACT_PAYMENT: {DIM_CUSTOMER: payments_df, DIM_STAFF: payments_df},
    }

    def audit_fact(fact: TableSpec) -> DataFrame:
        counts_by_key = {
            spec.primary_key: _count_fallbacks(df, spec, tables)
            for spec, df in fact_sources[fact].items()
        }
        return union_with_label("column_name", counts_by_key)

    return union_with_label(
        "table_name", {fact.name: audit_fact(fact) for fact in fact_sources}
    )


def _count_fallbacks(df: DataFrame, dimension: TableSpec, source: Source) -> DataFrame:
    """Return one row of fallback counts. ``df`` has source row counts in ``rows`` and an optional ``amount`` column."""
    business_key = dimension.business_key
    dimension_df = read_dimension_source(dimension, source)
    sum_exprs = {name: F.sum(name) for name in ("rows", "amount") if name in df.columns}
    totals_df = enrich(
        summarize(df, [business_key], **sum_exprs),
        dimension_df,
        business_key,
        {"known_id": business_key},
    )
    flagged_df = totals_df.withColumn(
        "is_lowest", col("known_id") == dimension_df.agg(F.min(business_key)).scalar()
    )

    is_unmatched = isnull("known_id")
    row_count = col("rows")
    amount_aggs = (
        {"fallback_amount": sum_money(when(is_unmatched, col("amount")))}
        if "amount" in sum_exprs
        else {}
    )
    return summarize(
        flagged_df,
        [],
        source_rows=zero_if_null(F.sum(row_count)),
        fallback_rows=zero_if_null(F.sum(when(is_unmatched, row_count))),
        genuine_rows=zero_if_null(F.sum(when(col("is_lowest"), row_count))),
        **amount_aggs,
    )


def fact_source_reconciliation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile both facts with their sources by month, showing the rows and revenue added by category fan-out."""
    tables = open_source(spark, source)
    # Only films with several category links fan out, so the lookups below cover a small subset of inventory and rentals.
    link_counts_df = summarize_for_lookup(
        tables.film_categories, ["film_id"], repeats=count("*")
    ).filter("repeats > 1")
    fanout_films_df = summarize_for_lookup(
        link_counts_df.join(tables.films, "film_id", "left_semi"),
        ["film_id"],
        repeats=F.max("repeats"),
    )
    fanout_inventory_df = tables.inventory.join(fanout_films_df, "film_id")
    fanout_rentals_df = tables.rentals.join(fanout_inventory_df, "inventory_id")

    rentals_df = enrich(tables.rentals, fanout_inventory_df, "inventory_id", "repeats")
    keyed_payments_df = tables.payments.withColumn(
        "rental_id", sentinel_key("rental_id")
    )
    payments_df = enrich(keyed_payments_df, fanout_rentals_df, "rental_id", "repeats")
    fanout_factor = coalesce("repeats", lit(1))

    def aggregate_by_month(
        df: DataFrame, time_column: str, **amount_aggs: Column
    ) -> DataFrame:
        month = period_start(time_column, "month").alias("month_start")
        return summarize(
            df,
            [month],
            source_rows=count("*"),
            fact_rows=F.sum(fanout_factor),
            **amount_aggs,
        )

    amount_aggs = {
        "source_amount": sum_money("amount"),
        "fact_amount": sum_money(col("amount") * fanout_factor),
    }
    monthly_totals = {
        FACT_RENTAL.name: aggregate_by_month(rentals_df, "rental_date"),
        FACT_PAYMENT.name: aggregate_by_month(
            payments_df, "payment_date", **amount_aggs
        ),
    }
    return union_with_label("table_name", monthly_totals).withColumn(
        "balanced", expr("source_rows = fact_rows")
    )


def default_value_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count, per defaulted column, the dimension rows filled with the default and those that already equal it."""
    tables = open_source(spark, source)

    def audit_dimension(spec: TableSpec) -> DataFrame:
        metrics = {
            name: {
                "row_count": count("*"),
                "filled_rows": count_if(isnull(name)),
                "genuine_rows": count_if(col(name) == default),
            }
            for name, default in DEFAULTS[spec].items()
        }
        return compute_column_metrics(
            project(with_dimension_attributes(spec, tables), *metrics), metrics
        )

    return union_with_label(
        "table_name", {spec.name: audit_dimension(spec) for spec in DEFAULTS}
    )
