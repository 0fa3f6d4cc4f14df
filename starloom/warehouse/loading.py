"""Load individual tables without row validation. See ``refresh`` for the validated rebuild of all seven tables.

Each job overwrites its table under ``target`` (a scratch folder by default) and returns the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import Period
from starloom.operators.joins import OnDuplicate, enrich
from starloom.operators.spec import TableSpec
from starloom.plans.concurrency import run_concurrently
from starloom.plans.scratch import scratch_folder
from starloom.sources.operational import SourceLike, open_source
from starloom.sources.stores import FolderStore, replace_table
from starloom.warehouse.dimensions import (
    MEMBER_DIMENSIONS,
    build_date_dimension,
    build_dimension,
)
from starloom.warehouse.facts import build_payment_fact, build_rental_fact
from starloom.warehouse.schema import (
    CALENDAR,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_FILM,
    DIM_STAFF,
    DIM_STORE,
    FACT_PAYMENT,
    FACT_RENTAL,
)


class TableLoader:
    """Loads tables in dependency order, tracking completed tables in ``stored`` for downstream key lookups."""

    def __init__(
        self, spark: SparkSession, source: SourceLike, target: str | None = None
    ) -> None:
        self.spark = spark
        self.source = open_source(spark, source)
        self.store = FolderStore(spark, target or scratch_folder(spark, "tables"))
        self.stored: dict[str, DataFrame] = {}

    def dimension(self, spec: TableSpec) -> DataFrame:
        """Load one dimension from its source tables."""
        return self._replace(spec, build_dimension(spec, self.source))

    def dimensions(
        self, specs: Sequence[TableSpec] = MEMBER_DIMENSIONS
    ) -> dict[str, DataFrame]:
        """Load several dimensions concurrently."""
        run_concurrently(self.spark, self.dimension, specs)
        return self.stored

    def rentals(self, film_keys: OnDuplicate = "fanout") -> DataFrame:
        """Load the dimensions and then the rental fact."""
        fact_df = build_rental_fact(
            self.source.rentals, self.source.inventory, self.dimensions(), film_keys
        )
        return self._replace(FACT_RENTAL, fact_df)

    def payments(self, film_keys: OnDuplicate = "fanout") -> DataFrame:
        """Load the dimensions, the rental fact and then the payment fact."""
        self.rentals(film_keys)
        return self._replace(
            FACT_PAYMENT, build_payment_fact(self.source.payments, self.stored)
        )

    def _replace(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        self.stored[spec.name] = replace_table(self.store, spec, rows)
        return self.stored[spec.name]


def build_tables(
    spark: SparkSession, source: SourceLike, calendar: Period = CALENDAR
) -> dict[str, DataFrame]:
    """Return all seven tables by name, before validation. Only tables needed for key lookups are written."""
    loader = TableLoader(spark, source)
    loader.rentals()
    payments = build_payment_fact(loader.source.payments, loader.stored)
    return {
        DIM_DATE.name: build_date_dimension(spark, calendar),
        **loader.stored,
        FACT_PAYMENT.name: payments,
    }


def dim_customer(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load the customer dimension with a status label and denormalized geography."""
    return TableLoader(spark, source, target).dimension(DIM_CUSTOMER)


def dim_film(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load the film dimension with language and default values, one row per film and category link."""
    return TableLoader(spark, source, target).dimension(DIM_FILM)


def dim_store(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load the store dimension with the manager's name and the store's geography."""
    return TableLoader(spark, source, target).dimension(DIM_STORE)


def dim_staff(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load the staff dimension with a status label."""
    return TableLoader(spark, source, target).dimension(DIM_STAFF)


def fact_rental(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load the rental fact with keys from the stored dimensions, the rental duration and the late-return flag."""
    return TableLoader(spark, source, target).rentals()


def fact_payment(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load the payment fact with keys from the stored dimensions and rental fact."""
    return TableLoader(spark, source, target).payments()


def facts_without_fanout(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load both facts at source grain to avoid double-counting revenue, and return each payment with its film key."""
    loader = TableLoader(spark, source, target)
    payments = loader.payments(film_keys="first")
    joined_df = enrich(
        payments, loader.stored[FACT_RENTAL.name], "rental_key", "film_key"
    )
    return joined_df.select(
        "payment_key", "payment_id", "rental_key", "film_key", "amount"
    )
