"""Common joins of the operational tables. None duplicates or drops rows unless documented."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.operators.aggregates import summarize
from starloom.operators.joins import enrich
from starloom.sources.operational import Source

_COPY_COLUMNS = ["film_id", "store_id"]


def rentals_with_copy(source: Source) -> DataFrame:
    """Return all rentals with ``film_id`` and ``store_id`` from inventory, null if unmatched."""
    return enrich(source.rentals, source.inventory, "inventory_id", _COPY_COLUMNS)


def rentals_with_film(source: Source, *film_columns: str) -> DataFrame:
    """Return all rentals with ``film_id``, ``store_id`` and the given film columns, null where unmatched."""
    inventory = enrich(source.inventory, source.films, "film_id", film_columns)
    return enrich(
        source.rentals, inventory, "inventory_id", [*_COPY_COLUMNS, *film_columns]
    )


def rentals_of_listed_films(source: Source, *film_columns: str) -> DataFrame:
    """Inner join rentals to inventory and the given film columns, dropping rentals with no matching film."""
    inventory = source.inventory.join(
        source.films.select("film_id", *film_columns), "film_id"
    )
    return source.rentals.join(inventory, "inventory_id")


def payments_with_copy(source: Source) -> DataFrame:
    """Return all payments with the ``film_id`` and ``store_id`` of the rented copy, null if unmatched."""
    return enrich(
        source.payments,
        source.rentals.join(source.inventory, "inventory_id"),
        "rental_id",
        _COPY_COLUMNS,
    )


def rentals_with_revenue(source: Source) -> DataFrame:
    """Return all rentals with film and store IDs, plus ``payment_count`` and ``revenue`` (null without payments).

    Payments are aggregated before the join to avoid double counting. Payments with no matching rental
    produce rows with a null ``rental_date``.
    """
    payment_totals = summarize(
        source.payments,
        ["rental_id"],
        payment_count=count("*"),
        revenue=F.sum("amount"),
    )
    return enrich(
        source.rentals.join(payment_totals, "rental_id", "full"),
        source.inventory,
        "inventory_id",
        _COPY_COLUMNS,
    )
