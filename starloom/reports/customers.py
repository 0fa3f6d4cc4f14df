"""Customer billing, value and retention reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    map_from_entries,
    sequence,
    struct,
    unix_date,
    when,
)

from starloom.functions.dates import (
    Period,
    date_literal,
    day_of,
    elapsed_days,
    timestamp_ntz_literal,
    month_index,
    period_start,
)
from starloom.functions.text import join_text
from starloom.functions.values import to_money, sum_money
from starloom.operators.aggregates import summarize
from starloom.operators.joins import enrich
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.projection import project, union_by_name
from starloom.operators.running import lag, row_number, total, with_running_measures
from starloom.plans.scratch import materialize
from starloom.reports.periods import REPORT_DAY
from starloom.sources.operational import Source, SourceLike, open_source
from starloom.warehouse.dimensions import UNKNOWN
from starloom.warehouse.schema import CALENDAR

_NUM_SCORE_BUCKETS = 5


def customer_invoices(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build one invoice per customer and month, with charges, refunds and a running total.

    Invoice numbers are consecutive, ordered by month and then customer. Unknown customers are also invoiced, and
    refunds stay negative.
    """
    tables = open_source(spark, source)
    payments = tables.payments.withColumn(
        "month_start", period_start("payment_date", "month")
    )
    invoice_keys = ["month_start", "customer_id"]
    invoices = summarize(
        payments,
        invoice_keys,
        payment_count=count("*"),
        charges=to_money(expr("sum(amount) FILTER (WHERE amount > 0)")),
        refunds=to_money(expr("sum(amount) FILTER (WHERE amount < 0)")),
        total=sum_money("amount"),
    )
    numbered_invoices = assign_surrogate_keys(
        invoices,
        "invoice_number",
        invoice_keys,
        spread_like=payments.select(*invoice_keys),
    )
    running_total = F.sum("total").over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    return enrich(
        numbered_invoices, tables.customers, "customer_id", ["first_name", "last_name"]
    ).select(
        "invoice_number",
        "customer_id",
        "month_start",
        join_text("first_name", "last_name", default=UNKNOWN).alias("customer_name"),
        "payment_count",
        "charges",
        "refunds",
        "total",
        to_money(running_total).alias("total_to_date"),
    )


def customer_ledger(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each payment as a ledger line with the customer's running total.

    Lines are ordered by timestamp and then payment ID, so payments with the same timestamp get separate totals.
    A large ledger is distributed across multiple tasks.
    """
    payments = open_source(spark, source).payments.select(
        "payment_id", "customer_id", "payment_date", "amount"
    )
    measures = {
        "line_number": row_number(),
        "running_total": total("amount"),
        "previous_payment_date": lag("payment_date"),
    }
    ledger = with_running_measures(
        payments,
        measures,
        partition_by=["customer_id"],
        order_by=["payment_date", "payment_id"],
    )
    return ledger.withColumns(
        {"amount": to_money("amount"), "running_total": to_money("running_total")}
    )


def customer_measures(source: Source, as_of: date = REPORT_DAY) -> DataFrame:
    """Compute ``recency_days``, ``rental_count`` and ``spent`` for each known customer who rented before ``as_of``."""
    as_of_ts = timestamp_ntz_literal(as_of)
    rentals = source.rentals.filter(col("rental_date") < as_of_ts).select(
        "customer_id", "rental_date"
    )
    payments = source.payments.filter(col("payment_date") < as_of_ts).select(
        "customer_id", "amount"
    )
    measures = summarize(
        union_by_name([rentals, payments]),
        ["customer_id"],
        recency_days=datediff(date_literal(as_of), day_of(F.max("rental_date"))),
        rental_count=count("rental_date"),
        spent=sum_money("amount"),
    )
    return measures.filter("rental_count > 0").join(
        source.customers.select("customer_id"), "customer_id"
    )


def customer_value_scores(
    spark: SparkSession, source: SourceLike, as_of: date = REPORT_DAY
) -> DataFrame:
    """Assign each customer recency, frequency and monetary (RFM) scores from 1 to 5.

    Scores depend on the fraction of customers with a strictly worse value, so ties get the same score. To avoid
    sorting customers, each one is compared against four quintile thresholds taken from a histogram of each measure.
    """
    customers = materialize(customer_measures(open_source(spark, source), as_of))
    score_metrics = {
        "recency_score": "-recency_days",
        "frequency_score": "rental_count",
        "money_score": "spent",
    }
    stack_args = ", ".join(
        f"'{score}', CAST({metric} AS DECIMAL(22,2))"
        for score, metric in score_metrics.items()
    )
    metric_values = customers.selectExpr(
        f"stack({len(score_metrics)}, {stack_args}) AS (score, merit)"
    )
    histogram = with_running_measures(
        summarize(metric_values, ["score", "merit"], customers=count("*")),
        {"at_most": total("customers")},
        partition_by=["score"],
        order_by=["merit"],
        spread_like=metric_values,
    )

    customer_count = customers.count()
    threshold_exprs = [
        expr(
            f"min(merit) FILTER (WHERE at_most * {_NUM_SCORE_BUCKETS} >= {customer_count * bucket})"
        )
        for bucket in range(1, _NUM_SCORE_BUCKETS)
    ]
    thresholds = {
        score: values
        for score, *values in histogram.groupBy("score").agg(*threshold_exprs).collect()
    }
    return customers.withColumns(
        {
            score: expr(
                " + ".join(
                    [
                        "1",
                        *(
                            f"int({metric} > {threshold})"
                            for threshold in thresholds.get(score, [])
                        ),
                    ]
                )
            )
            for score, metric in score_metrics.items()
        }
    )


def cohort_retention(
    spark: SparkSession, source: SourceLike, calendar: Period = CALENDAR
) -> DataFrame:
    """Compute monthly retention through the end of the calendar, with cohorts defined by month of first rental.

    Rentals outside the calendar are ignored, so a reset point-of-sale clock does not create a spurious cohort.
    Months with no active customers are included.
    """
    rentals = open_source(spark, source).rentals.filter(
        calendar.contains("rental_date")
    )
    # The per-customer set and per-cohort map are both bounded by the number of months in the calendar.
    customers = summarize(
        rentals, ["customer_id"], months=collect_set(month_index("rental_date"))
    )
    customer_months = customers.withColumn("cohort", array_min("months")).withColumn(
        "month", explode("months")
    )
    active_counts = summarize(
        customer_months, ["cohort", "month"], customers=count("*")
    )
    cohorts = summarize(
        active_counts,
        ["cohort"],
        active=map_from_entries(collect_list(struct("month", "customers"))),
    )
    cohort_months = cohorts.withColumn(
        "month",
        explode(sequence("cohort", month_index(date_literal(calendar.last_day)))),
    )
    return cohort_months.selectExpr(
        "make_date(int(cohort div 12), cohort % 12 + 1, 1) AS cohort_month",
        "month - cohort AS months_since",
        "active[cohort] AS cohort_size",
        "coalesce(active[month], 0) AS active_count",
        "active_count / cohort_size AS retention",
    )


def customer_activity_spells(
    spark: SparkSession, source: SourceLike, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each customer's rentals on gaps longer than ``max_gap_days``, to track churn and reactivation.

    Rentals are pre-aggregated into buckets of ``max_gap_days`` days, since no such gap fits inside one. With the
    default gap, the window processes about a dozen rows per customer per year, even for the walk-in account.
    """
    buckets = summarize(
        open_source(spark, source).rentals,
        ["customer_id", floor(unix_date(day_of("rental_date")) / max_gap_days)],
        first_rental=F.min("rental_date"),
        last_rental=F.max("rental_date"),
        rentals=count("*"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first_rental")
    with_previous = buckets.withColumn(
        "before", F.lag("last_rental").over(customer_window)
    )
    is_session_start = expr(
        f"before IS NULL OR first_rental - before > INTERVAL {max_gap_days} DAYS"
    )
    return summarize(
        project(
            with_previous,
            *with_previous.columns,
            spell_number=count_if(is_session_start).over(customer_window).cast("int"),
        ),
        ["customer_id", "spell_number"],
        first_rental=F.min("first_rental"),
        last_rental=F.max("last_rental"),
        rental_count=F.sum("rentals"),
        days_away=F.max(when(is_session_start, elapsed_days("before", "first_rental"))),
    )
