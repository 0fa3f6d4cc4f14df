"""Latency and completeness checks on source transactions, used to choose an incremental load strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.functions.dates import elapsed_days
from starloom.functions.values import safe_divide, sum_money
from starloom.operators.aggregates import summarize
from starloom.operators.projection import project, union_with_label
from starloom.operators.running import lag, with_running_measures
from starloom.sources.operational import SourceLike, open_source


def payment_arrival_delays(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count payments by arrival delay in whole days, to help size the lookback window for reloads.

    ``share_arrived`` is the cumulative share of payments that reached the database within that delay.
    ``crossed_month`` counts payments that arrived after the end of their payment month, changing a closed period.
    """
    delays_df = summarize(
        open_source(spark, source).payments,
        [elapsed_days("payment_date", "last_update").alias("delay_days")],
        payment_count=count("*"),
        revenue=sum_money("amount"),
        crossed_month=expr("count_if(date(last_update) > last_day(payment_date))"),
    )
    # An unpartitioned window is safe: there is one row per distinct delay, regardless of payment volume.
    running_window = Window.orderBy("delay_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    payment_count = F.sum("payment_count")
    return delays_df.withColumn(
        "share_arrived",
        safe_divide(
            payment_count.over(running_window), payment_count.over(full_window)
        ),
    )


def transaction_id_gaps(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the gaps in the rental and payment id sequences.

    Point-of-sale systems assign consecutive ids, so a large gap suggests rows that were deleted or never extracted.
    """
    tables = open_source(spark, source)
    id_dfs = {
        "rentals": project(tables.rentals, id="rental_id"),
        "payments": project(tables.payments, id="payment_id"),
    }
    lagged_df = with_running_measures(
        union_with_label("table_name", id_dfs),
        {"before": lag("id")},
        partition_by=["table_name"],
        order_by=["id"],
    )
    return lagged_df.filter("before + 1 < id").selectExpr(
        "table_name",
        "before + 1 AS first_missing_id",
        "id - 1 AS last_missing_id",
        "CAST(CAST(id AS DECIMAL(20,0)) - before - 1 AS DECIMAL(20,0)) AS missing_count",
    )
