"""Build the rental and payment fact tables.

Both look up surrogate keys in ``parents``, which maps names to stored tables. An unmatched customer, film, store
or staff member gets the fallback key, so no source row is dropped.

A film has one surrogate key per category link. By default (``film_keys='fanout'``) each rental and its payments
fan out to one row per film key, which inflates revenue. ``'first'`` uses the lowest key instead, and
``'error'`` fails on films with multiple keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from starloom.functions.dates import date_key, elapsed_days
from starloom.functions.values import MONEY, exceeds_flag, sentinel_key
from starloom.operators.joins import OnDuplicate, enrich, lookup_key
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.projection import cast_keys, fill_defaults, project
from starloom.operators.spec import TableSpec
from starloom.operators.spread import KeyDistribution
from starloom.plans.scratch import materialize
from starloom.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_FILM,
    DIM_STAFF,
    DIM_STORE,
    FACT_PAYMENT,
    FACT_RENTAL,
    FALLBACK_KEY,
)

ParentTables = Mapping[str, DataFrame]

MISSING_RENTAL_ID = -1

IS_REJECTED = "is_rejected"
"""Optional dimension flag that is carried into facts during key lookup, avoiding a second join for validation."""


def parent_rejected_column(dimension: TableSpec) -> str:
    """Return the name of the fact column holding a dimension's rejection flag, which is null for unmatched rows."""
    return f"{dimension.name}_{IS_REJECTED}"


def rental_time_columns() -> dict[str, Column]:
    """Derive the two date keys and the rental duration in days from ``rental_date`` and ``return_date``."""
    return {
        "rental_date_key": date_key("rental_date"),
        "return_date_key": date_key("return_date"),
        "rental_duration_days": elapsed_days("rental_date", "return_date"),
    }


def late_return_flag() -> Column:
    """Return 1 if a rental exceeds the film's allowed duration. Open rentals and unknown films are never late."""
    return exceeds_flag("rental_duration_days", "rental_duration")


def build_rental_fact(
    rentals: DataFrame,
    inventory: DataFrame,
    parents: ParentTables,
    film_keys: OnDuplicate = "fanout",
) -> DataFrame:
    """Build ``fact_rental``, assigning keys in rental ID and film key order. The store comes from inventory."""
    prepared_df = _prepare_rentals(rentals)
    spread = KeyDistribution(prepared_df, "rental_id")
    joined_df = _with_copies(
        prepared_df,
        materialize(_resolve_copy_keys(inventory, parents, film_keys)),
        spread,
    )
    return _with_primary_key(
        FACT_RENTAL,
        rentals,
        _with_staff_and_customer_keys(joined_df, parents, spread),
        "film_key",
    )


def with_rental_columns(
    rentals: DataFrame, inventory: DataFrame, parents: ParentTables
) -> DataFrame:
    """Add all ``fact_rental`` columns except ``rental_key``, using each film's lowest key to avoid fan-out."""
    return _with_staff_and_customer_keys(
        _with_copies(
            _prepare_rentals(rentals), _resolve_copy_keys(inventory, parents, "first")
        ),
        parents,
    )


def build_payment_fact(
    payments: DataFrame,
    parents: ParentTables,
    first_key: int = 1,
    missing_rental_id: int | None = MISSING_RENTAL_ID,
) -> DataFrame:
    """Build ``fact_payment`` with one row per payment and rental key. Unmatched payments get a null rental key.

    A null ``rental_id`` is replaced with ``missing_rental_id`` for the lookup, unless that is None.
    """
    prepared_df = _prepare_payments(payments, missing_rental_id)
    spread = KeyDistribution(prepared_df, "payment_id")
    joined_df = _with_rental_keys(prepared_df, parents, spread)
    return _with_primary_key(
        FACT_PAYMENT,
        payments,
        _with_staff_and_customer_keys(joined_df, parents, spread),
        "rental_key",
        first_key,
    )


def with_payment_columns(payments: DataFrame, parents: ParentTables) -> DataFrame:
    """Build the ``fact_payment`` rows without assigning ``payment_key``."""
    return _with_staff_and_customer_keys(
        _with_rental_keys(_prepare_payments(payments, MISSING_RENTAL_ID), parents),
        parents,
    )


def _prepare_payments(payments: DataFrame, missing_rental_id: int | None) -> DataFrame:
    return project(
        cast_keys(payments, "payment_id", "customer_id", "staff_id"),
        "payment_id",
        "customer_id",
        "staff_id",
        rental_id=(
            "rental_id"
            if missing_rental_id is None
            else sentinel_key("rental_id", missing_rental_id)
        ),
        payment_date_key=date_key("payment_date"),
        amount=payments["amount"].cast(MONEY),
    )


def _with_rental_keys(
    payments: DataFrame, parents: ParentTables, spread: KeyDistribution | None = None
) -> DataFrame:
    return lookup_key(
        payments,
        parents[FACT_RENTAL.name],
        "rental_id",
        "rental_key",
        default=None,
        spread=spread,
    )


def _with_primary_key(
    spec: TableSpec,
    source_df: DataFrame,
    fact_df: DataFrame,
    fanout_key: str,
    first_key: int = 1,
) -> DataFrame:
    """Assign the surrogate primary key. This runs last so that the output files are sorted by business key."""
    return assign_surrogate_keys(
        fact_df.select(
            *spec.columns[1:],
            *(name for name in fact_df.columns if name.endswith(IS_REJECTED)),
        ),
        spec.primary_key,
        [spec.business_key, fanout_key],
        first_key,
        spread_like=source_df.select(spec.business_key),
    )


def _resolve_copy_keys(
    inventory: DataFrame, parents: ParentTables, film_keys: OnDuplicate
) -> DataFrame:
    """Look up film and store keys per inventory item, so rentals need only one join to get both."""
    id_columns = ("inventory_id", "film_id", "store_id")
    inventory_keys = cast_keys(inventory.select(*id_columns), *id_columns)
    inventory_keys = _with_dimension_key(
        inventory_keys, parents, DIM_FILM, "rental_duration", on_duplicate=film_keys
    )
    return _with_dimension_key(inventory_keys, parents, DIM_STORE).drop(
        "film_id", "store_id"
    )


def _prepare_rentals(rentals: DataFrame) -> DataFrame:
    return cast_keys(
        rentals, "rental_id", "inventory_id", "customer_id", "staff_id"
    ).withColumns(rental_time_columns())


def _with_copies(
    rentals: DataFrame, inventory_keys: DataFrame, spread: KeyDistribution | None = None
) -> DataFrame:
    joined_df = enrich(
        rentals,
        inventory_keys,
        "inventory_id",
        inventory_keys.drop("inventory_id").columns,
        spread,
    )
    flagged_df = joined_df.withColumn("is_late_return", late_return_flag())
    return fill_defaults(
        flagged_df, {"film_key": FALLBACK_KEY, "store_key": FALLBACK_KEY}
    )


def _with_staff_and_customer_keys(
    df: DataFrame, parents: ParentTables, spread: KeyDistribution | None = None
) -> DataFrame:
    return _with_dimension_key(
        _with_dimension_key(df, parents, DIM_STAFF, spread=spread),
        parents,
        DIM_CUSTOMER,
        spread=spread,
    )


def _with_dimension_key(
    df: DataFrame,
    parents: ParentTables,
    spec: TableSpec,
    *attributes: str,
    on_duplicate: OnDuplicate = "fanout",
    spread: KeyDistribution | None = None,
) -> DataFrame:
    dimension = parents[spec.name]
    extra_columns = {name: name for name in attributes}
    if IS_REJECTED in dimension.columns:
        extra_columns[parent_rejected_column(spec)] = IS_REJECTED
    return lookup_key(
        df,
        dimension,
        spec.business_key,
        spec.primary_key,
        FALLBACK_KEY,
        on_duplicate,
        extra_columns,
        spread,
    )
