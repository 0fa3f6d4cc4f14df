"""Upsert source data into a published warehouse while preserving existing surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, isnotnull, isnull, lit

from starloom.functions.dates import Period
from starloom.operators.aggregates import id_bitmap_bucket, id_bitmap_agg, summarize
from starloom.operators.key_filters import semi_join
from starloom.operators.keys import assign_surrogate_keys, get_max_key
from starloom.operators.projection import fill_defaults, project
from starloom.operators.running import row_number, with_running_measures
from starloom.operators.spec import TableSpec
from starloom.plans.concurrency import run_concurrently
from starloom.plans.scratch import materialized, scratch_folder
from starloom.sources.operational import Source, SourceLike, open_source
from starloom.warehouse.dimensions import (
    DEFAULTS,
    MEMBER_DIMENSIONS,
    with_dimension_attributes,
)
from starloom.warehouse.facts import (
    IS_REJECTED,
    with_rental_columns,
    with_payment_columns,
)
from starloom.warehouse.publishing import Warehouse
from starloom.warehouse.refresh import Refresh, load_report
from starloom.warehouse.schema import DIM_DATE, DIM_FILM, FACT_PAYMENT, FACT_RENTAL


class WarehouseUpdate(Refresh):
    """A refresh that preserves the primary key of every existing row, whether published or rejected.

    New rows get the next available keys, and rows deleted from the source are retained. All rows are revalidated,
    since a late-arriving customer or film changes the foreign keys of earlier facts. Each rental has one row,
    which uses its film's lowest key.
    """

    def __init__(
        self, source: Source, warehouse: Warehouse, optional_bounds: bool = False
    ) -> None:
        self._stored = warehouse.published()
        if _has_duplicates(self._stored.offered(FACT_RENTAL), "rental_id"):
            raise ValueError(
                "the warehouse repeats rentals by category; rebuild it with film_keys='first'"
            )
        calendar = Period(
            *self._stored.table(DIM_DATE)
            .agg(F.min("full_date"), F.max("full_date"))
            .first()
        )
        super().__init__(source, warehouse, calendar, "first", optional_bounds)
        self._load.folders[DIM_DATE.name] = self._stored.folders[DIM_DATE.name]

    def load_dimensions(self) -> None:
        """Upsert the customer, film, store and staff dimensions. The date dimension is unchanged."""

        def upsert_dimension(spec: TableSpec) -> None:
            source_df = fill_defaults(
                with_dimension_attributes(spec, self._source), DEFAULTS[spec]
            )
            existing_df = self._stored.offered(spec)
            if spec is DIM_FILM:
                self._merge(
                    spec,
                    _number_category_links(source_df, "category_id"),
                    _number_category_links(existing_df, "film_key"),
                    ["film_id", "link"],
                )
            else:
                self._merge(spec, source_df, existing_df, [spec.business_key])

        run_concurrently(self._spark, upsert_dimension, MEMBER_DIMENSIONS)

    def load_rentals(self) -> None:
        """Upsert the rental fact using keys from the updated dimensions."""
        source_df = with_rental_columns(
            self._source.rentals, self._source.inventory, self._dimensions
        )
        self._merge(
            FACT_RENTAL, source_df, self._stored.offered(FACT_RENTAL), ["rental_id"]
        )

    def load_payments(self) -> None:
        """Upsert the payment fact using keys from the updated dimensions and rental fact."""
        parents = {
            **self._dimensions,
            FACT_RENTAL.name: self._load.offered(FACT_RENTAL),
        }
        source_df = with_payment_columns(self._source.payments, parents)
        self._merge(
            FACT_PAYMENT, source_df, self._stored.offered(FACT_PAYMENT), ["payment_id"]
        )

    def _merge(
        self,
        spec: TableSpec,
        rows: DataFrame,
        existing_df: DataFrame,
        identity: Sequence[str],
    ) -> None:
        """Upsert rows, using one full outer join with the existing keys to find matched, new and target-only rows."""
        key = spec.primary_key
        required_columns = [
            name
            for name in rows.columns
            if name in (*spec.columns, *identity) or name.endswith(IS_REJECTED)
        ]
        source_df = project(rows, *required_columns, _in_source=lit(True))
        with materialized(
            source_df.join(existing_df.select(*identity, key), list(identity), "full")
        ) as joined_df:
            incoming_df = joined_df.filter("_in_source").drop("_in_source")
            next_key = get_max_key(self._stored.offered(spec), key) + 1
            new_df = incoming_df.filter(isnull(key))
            inserted_df = assign_surrogate_keys(
                new_df, key, identity, next_key, count_like=new_df
            )
            upserted_df = self._checked(
                spec, incoming_df.filter(isnotnull(key)).unionByName(inserted_df)
            )
            target_only_df = semi_join(
                self._stored.offered(spec),
                joined_df.filter(isnull("_in_source")),
                [key],
            )
            self._load.write(
                spec, upserted_df.unionByName(self._load.judged(spec, target_only_df))
            )


def _has_duplicates(rows: DataFrame, name: str) -> bool:
    bucket_counts = summarize(
        rows,
        [id_bitmap_bucket(name)],
        rows=count(name),
        ids=bit_count(id_bitmap_agg(name)),
    )
    return not bucket_counts.filter("rows > ids").isEmpty()


def _number_category_links(films: DataFrame, order_column: str) -> DataFrame:
    """Number each film's category rows so that its n-th category link keeps its n-th surrogate key."""
    return with_running_measures(
        films, {"link": row_number()}, partition_by=["film_id"], order_by=[order_column]
    )


def update_warehouse(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    optional_bounds: bool = False,
) -> DataFrame:
    """Upsert the current source data into the warehouse at ``target`` and publish it, preserving existing keys.

    Fills in rental returns, links late-arriving customers, films and rentals, and assigns the next keys to new rows.
    Rentals do not fan out by film category. Runs an initial load if nothing is published yet. Returns the same
    report as ``full_refresh``.
    """
    warehouse = Warehouse(spark, target or scratch_folder(spark, "warehouse"))
    tables = open_source(spark, source, verify=True)
    if warehouse.published().has(DIM_DATE):
        return load_report(
            warehouse, WarehouseUpdate(tables, warehouse, optional_bounds).run()
        )
    return load_report(
        warehouse,
        Refresh(
            tables, warehouse, film_keys="first", optional_bounds=optional_bounds
        ).run(),
    )
