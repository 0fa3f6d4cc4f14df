"""Streaming jobs that process checkout and return events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnotnull, lit, struct

from starloom.functions.dates import timestamp_ntz_literal, add_days
from starloom.operators.aggregates import summarize
from starloom.operators.joins import enrich
from starloom.operators.key_filters import BatchLookupTable, prefilter_by_keys
from starloom.operators.projection import project, union_by_name
from starloom.plans.scratch import materialize, materialized
from starloom.sources.operational import Source
from starloom.sources.tables import KeyedTable, StoredTable
from starloom.streaming.job import StreamJob
from starloom.warehouse.facts import late_return_flag, rental_time_columns

RENTAL_EVENT_SCHEMA = (
    "rental_id bigint, customer_id bigint, inventory_id bigint, staff_id bigint, "
    "rental_date timestamp_ntz, return_date timestamp_ntz"
)
"""Checkout events set every column except ``return_date``; return events set only ``rental_id`` and ``return_date``."""

_IS_CHECKOUT = "rental_date IS NOT NULL"


def _copies(source: Source) -> BatchLookupTable:
    inventory = enrich(source.inventory, source.films, "film_id", "rental_duration")
    return BatchLookupTable(materialize(inventory), "inventory_id")


def _get_enriched_checkouts(
    events: DataFrame, inventory: BatchLookupTable
) -> DataFrame:
    checkouts = events.filter(_IS_CHECKOUT).drop("return_date")
    return enrich(
        checkouts,
        inventory.part_for(checkouts),
        "inventory_id",
        ["film_id", "store_id", "rental_duration"],
    )


def _returns(events: DataFrame) -> DataFrame:
    return events.filter("return_date IS NOT NULL").select("rental_id", "return_date")


class RentalFactStream(StreamJob):
    """Inserts a rental at checkout and sets its duration and late flag on return. Events may arrive in any order."""

    _FROM_EVENTS = (
        "customer_id",
        "film_id",
        "store_id",
        "rental_duration",
        "rental_date",
        "return_date",
    )

    def __init__(self, spark: SparkSession, target: str, source: Source) -> None:
        super().__init__(spark, target)
        self._copies = _copies(source)
        self._fact = KeyedTable(
            spark,
            f"{target}/rentals",
            ["rental_id"],
            "rental_id bigint, customer_id bigint, film_id bigint, store_id bigint, rental_date_key int, "
            "return_date_key int, rental_duration_days int, is_late_return int, "
            "rental_duration int, rental_date timestamp_ntz, return_date timestamp_ntz",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of events (``RENTAL_EVENT_SCHEMA``) into the rental fact table."""
        if self._fact.has_batch(batch_id):
            return
        combined = union_by_name(
            [
                self._fact.rows_for(batch_df),
                _get_enriched_checkouts(batch_df, self._copies),
                _returns(batch_df),
            ]
        )
        rentals = summarize(
            combined, ["rental_id"], **{name: F.max(name) for name in self._FROM_EVENTS}
        )
        self._fact.upsert(
            rentals.withColumns(rental_time_columns()).withColumn(
                "is_late_return", late_return_flag()
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per rental whose checkout event has arrived."""
        return (
            self._fact.read()
            .filter("rental_date IS NOT NULL")
            .drop("rental_duration", "rental_date", "return_date")
        )


class OverdueAlertStream(StreamJob):
    """Appends one alert when the event-time watermark passes the deadline of an unreturned rental.

    Events must arrive in event-time order. The watermark (stored as ``clock``) is the maximum event time seen, and the
    deadline is the first instant at which a return would be late. Deadlines and returns are append-only. Each batch
    checks its own checkouts, and the deadlines between the previous and current watermark, against returns once each.
    """

    def __init__(self, spark: SparkSession, target: str, source: Source) -> None:
        super().__init__(spark, target)
        self._copies = _copies(source)
        alert_schema = "rental_id bigint, customer_id bigint, film_id bigint, store_id bigint, deadline timestamp_ntz"
        return_schema = "rental_id bigint, return_date timestamp_ntz"
        self._alerts = StoredTable(
            spark, f"{target}/alerts", alert_schema, order_by=["deadline"]
        )
        self._deadlines = StoredTable(
            spark, f"{target}/deadlines", alert_schema, order_by=["deadline"]
        )
        self._returns = StoredTable(
            spark, f"{target}/returns", return_schema, order_by=["rental_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Advance the watermark with a batch of events (``RENTAL_EVENT_SCHEMA``) and alert on newly overdue rentals."""
        if self._alerts.has_batch(batch_id):
            return
        prev_watermark = timestamp_ntz_literal(
            self._alerts.progress.get("clock", date.min)
        )
        watermark = batch_df.agg(
            greatest(F.max("rental_date"), F.max("return_date"), prev_watermark).cast(
                "string"
            )
        ).first()[0]
        deadline = add_days("rental_date", col("rental_duration") + 1)
        checkouts = (
            _get_enriched_checkouts(batch_df, self._copies)
            .withColumn("deadline", deadline)
            .select(self._alerts.schema.names)
        )
        is_past_due = col("deadline") < timestamp_ntz_literal(watermark)

        if not self._returns.has_batch(batch_id):
            self._returns.append(_returns(batch_df), batch_id)

        newly_due = self._deadlines.read().filter(
            (col("deadline") >= prev_watermark) & is_past_due
        )
        unreturned = [
            self._unreturned(newly_due, newly_due),
            self._unreturned(checkouts, batch_df.filter(_IS_CHECKOUT)),
        ]
        with materialized(union_by_name(unreturned)) as open_rentals:
            if not self._deadlines.has_batch(batch_id):
                self._deadlines.append(open_rentals.filter(~is_past_due), batch_id)
            self._alerts.append(
                open_rentals.filter(is_past_due), batch_id, clock=watermark
            )

    def result(self) -> DataFrame:
        """Return all alerts so far. Alerts are not retracted when a rental is later returned."""
        return self._alerts.read()

    def _unreturned(self, rentals: DataFrame, rental_ids: DataFrame) -> DataFrame:
        """Filter to rentals with no on-time return so far. ``rental_ids`` is a cheap-to-read source of their IDs."""
        returns = project(
            prefilter_by_keys(self._returns.read(), rental_ids, ["rental_id"]),
            "return_date",
            returned="rental_id",
        )
        return rentals.join(
            returns,
            expr("returned = rental_id AND return_date < deadline"),
            "left_anti",
        )


class ShelfAvailabilityStream(StreamJob):
    """Maintains the number of available copies per film and store from a stream of rental rows.

    A copy is checked out if its latest rental, by checkout time and then ID, has no return. Each copy's state holds
    that rental and ``step``, the delta (1, 0 or -1) that its last batch applied to the checked-out count.
    """

    _SHELF = ["film_id", "store_id"]

    def __init__(self, spark: SparkSession, target: str, source: Source) -> None:
        super().__init__(spark, target)
        self._inventory = BatchLookupTable(source.inventory, "inventory_id")
        self._copies = KeyedTable(
            spark,
            f"{target}/copies",
            ["inventory_id"],
            "inventory_id bigint, latest struct<rental_date: timestamp_ntz, rental_id: bigint, returned: boolean>, "
            "step int",
        )
        self._shelves = KeyedTable(spark, f"{target}/shelves", self._SHELF)
        if not self._shelves.exists:
            initial_values = {
                "out_count": lit(0).cast("bigint"),
                "last_rented": lit(None).cast("timestamp_ntz"),
            }
            self._shelves.append(
                summarize(
                    source.inventory,
                    self._SHELF,
                    copy_count=count("*"),
                    **initial_values,
                )
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the state of each copy in a batch of rentals and apply the deltas to the film and store totals."""
        if self._copies.has_batch(batch_id):
            return
        existing = project(
            self._copies.rows_for(batch_df), "inventory_id", "latest", before="latest"
        )
        state = struct(
            "rental_date", "rental_id", isnotnull("return_date").alias("returned")
        )
        states = union_by_name(
            [existing, project(batch_df, "inventory_id", latest=state)]
        )
        out_count_delta = expr(
            "int(NOT max(latest).returned) - coalesce(int(NOT max(before).returned), 0)"
        )
        staged = self._copies.stage(
            summarize(
                states, ["inventory_id"], latest=F.max("latest"), step=out_count_delta
            )
        )

        if not self._shelves.has_batch(batch_id):
            updated_copies = staged.rows.join(
                self._inventory.part_for(staged.rows), "inventory_id"
            )
            deltas = summarize(
                updated_copies,
                self._SHELF,
                out_count=F.sum("step"),
                last_rented=F.max("latest.rental_date"),
            )
            max_aggregates = {
                name: F.max(name) for name in ("copy_count", "last_rented")
            }
            self._shelves.accumulate(
                deltas, batch_id, out_count=F.sum("out_count"), **max_aggregates
            )
        self._copies.upsert(staged, batch_id)

    def result(self) -> DataFrame:
        """Return availability for each film and store combination in the inventory."""
        return self._shelves.read().selectExpr(
            *self._SHELF,
            "copy_count",
            "out_count",
            "copy_count - out_count AS available_count",
            "last_rented",
        )
