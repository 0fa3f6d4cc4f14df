"""Incremental merge of new rentals and returns into the rental fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators.joins import enrich
from starloom.operators.key_filters import BatchLookupTable
from starloom.operators.keys import assign_surrogate_keys
from starloom.plans.scratch import materialized
from starloom.sources.tables import KeyedTable
from starloom.warehouse.facts import ParentTables, with_rental_columns
from starloom.warehouse.schema import DIM_CUSTOMER, FACT_RENTAL


class RentalFact:
    """A persisted ``fact_rental`` table with one row per rental, tracking the first and last batch that wrote it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inventory: DataFrame,
        dimensions: ParentTables,
    ) -> None:
        """Open the fact table. ``dimensions`` maps names to the stored tables used for surrogate key lookups."""
        schema = FACT_RENTAL.schema.add("first_batch", "long").add("last_batch", "long")
        self._table = KeyedTable(
            spark, path, ["rental_id"], schema, identity="rental_key"
        )
        self._dimensions = dimensions
        self._inventory = BatchLookupTable(inventory, "inventory_id")
        self._customers = BatchLookupTable(dimensions[DIM_CUSTOMER.name], "customer_id")

    def merge(self, rentals: DataFrame, batch_id: int) -> None:
        """Upsert a batch of rentals. Existing rows keep their surrogate keys and new rows get the next available ones.

        Only the rows in the batch are written. A batch id that has already been merged is skipped.
        """
        if self._table.has_batch(batch_id):
            return
        batch_col = lit(batch_id).cast("bigint")
        dimensions = {
            **self._dimensions,
            DIM_CUSTOMER.name: self._customers.part_for(rentals),
        }
        existing = self._table.rows_for(rentals)
        with materialized(
            enrich(rentals, existing, "rental_id", ["rental_key", "first_batch"])
        ) as joined:
            new_rentals = joined.filter("rental_key IS NULL").withColumn(
                "first_batch", batch_col
            )
            inserts = assign_surrogate_keys(
                new_rentals, "rental_key", ["rental_id"], self._table.next_key
            )
            upserts = (
                joined.filter("rental_key IS NOT NULL")
                .unionByName(inserts)
                .withColumn("last_batch", batch_col)
            )
            self._table.upsert(
                with_rental_columns(
                    upserts, self._inventory.part_for(rentals), dimensions
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return the fact rows without the batch tracking columns."""
        return self._table.read().select(*FACT_RENTAL.columns)

    def changes_since(self, batch_id: int) -> DataFrame:
        """Return all rows with an ``outcome``: 'inserted' or 'updated' in or after ``batch_id``, otherwise 'kept'."""
        outcome_sql = f"""
            CASE WHEN first_batch >= {batch_id} THEN 'inserted'
                 WHEN last_batch >= {batch_id} THEN 'updated'
                 ELSE 'kept' END"""
        return self._table.read().selectExpr(
            *FACT_RENTAL.columns, f"{outcome_sql} AS outcome"
        )
