"""Build the five dimension tables.

Rows with failed lookups or constraint violations are kept; rejecting them is the responsibility of
the refresh. Surrogate keys are assigned in business key order, so they are deterministic across rebuilds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import Period
from starloom.functions.text import join_text, strip_text
from starloom.functions.values import flag_label
from starloom.operators.calendar import date_series, with_calendar_columns
from starloom.operators.joins import HierarchyLevel, bridge_join, enrich, flatten
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.projection import fill_defaults
from starloom.operators.spec import TableSpec
from starloom.sources.operational import Source
from starloom.warehouse.schema import (
    CALENDAR,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_FILM,
    DIM_STAFF,
    DIM_STORE,
)

UNKNOWN = "Unknown"

# Default values for null attributes, per dimension.
DEFAULTS = {
    DIM_CUSTOMER: {"email": "", "district": ""},
    DIM_FILM: {
        "description": "",
        "release_year": 0,
        "length": 0,
        "rating": "G",
        "category_name": UNKNOWN,
    },
    DIM_STORE: {"manager_name": UNKNOWN, "district": ""},
    DIM_STAFF: {"email": ""},
}


def build_date_dimension(spark: SparkSession, period: Period = CALENDAR) -> DataFrame:
    """Build ``dim_date`` with one row per day."""
    return with_calendar_columns(date_series(spark, period)).select(*DIM_DATE.columns)


def with_geography(df: DataFrame, source: Source) -> DataFrame:
    """Add ``address``, ``district``, ``city`` and ``country``, looked up by ``address_id``."""
    return flatten(
        df,
        [
            HierarchyLevel(source.addresses, "address_id", ["address", "district"]),
            HierarchyLevel(source.cities, "city_id", "city"),
            HierarchyLevel(
                source.country, {"country_id": "lookup_id"}, {"country": "name"}
            ),
        ],
    )


def describe_customers(customers: DataFrame, source: Source) -> DataFrame:
    """Add the active status label and geography columns."""
    return with_geography(customers, source).withColumn(
        "active_status", flag_label("active")
    )


def describe_films(films: DataFrame, source: Source) -> DataFrame:
    """Add the language and category name, producing one row per film-category mapping."""
    with_language = enrich(
        films, source.language, {"language_id": "lookup_id"}, {"language": "name"}
    )
    return bridge_join(
        with_language.withColumn("language", strip_text("language")),
        bridge=source.film_categories,
        other=source.category,
        left_key="film_id",
        right_key={"category_id": "lookup_id"},
        columns={"category_name": "name"},
    )


def describe_stores(stores: DataFrame, source: Source) -> DataFrame:
    """Add the manager's name and the store's geography columns."""
    with_manager = enrich(
        stores,
        source.staff,
        {"manager_staff_id": "staff_id"},
        ["first_name", "last_name"],
    )
    return with_geography(with_manager, source).withColumn(
        "manager_name", join_text("first_name", "last_name")
    )


def describe_staff(staff: DataFrame, source: Source) -> DataFrame:
    """Add the active status label."""
    return staff.withColumn("active_status", flag_label("active"))


# Source table name and enrichment function for each dimension except dim_date.
_DIMENSION_SOURCES: dict[
    TableSpec, tuple[str, Callable[[DataFrame, Source], DataFrame]]
] = {
    DIM_CUSTOMER: ("customers", describe_customers),
    DIM_FILM: ("films", describe_films),
    DIM_STORE: ("stores", describe_stores),
    DIM_STAFF: ("staff", describe_staff),
}

MEMBER_DIMENSIONS = tuple(_DIMENSION_SOURCES)


def read_dimension_source(spec: TableSpec, source: Source) -> DataFrame:
    """Read the operational source table for a dimension."""
    return source.table(_DIMENSION_SOURCES[spec][0])


def with_dimension_attributes(
    spec: TableSpec, source: Source, df: DataFrame | None = None
) -> DataFrame:
    """Add a dimension's attributes to its source table, or to ``df`` if given, without defaults or surrogate keys."""
    return _DIMENSION_SOURCES[spec][1](
        read_dimension_source(spec, source) if df is None else df, source
    )


def build_dimension(
    spec: TableSpec, source: Source, df: DataFrame | None = None
) -> DataFrame:
    """Build a complete dimension from its source table, or from a ``df`` with the same schema."""
    df = read_dimension_source(spec, source) if df is None else df
    business_keys = df.select(spec.business_key)
    # Each film-category pair gets its own surrogate key; the other dimensions have exactly one row per source row.
    order_by, count_like = (
        ([*business_keys.columns, "category_id"], None)
        if spec is DIM_FILM
        else (business_keys.columns, business_keys)
    )
    keyed = assign_surrogate_keys(
        with_dimension_attributes(spec, source, df),
        spec.primary_key,
        order_by,
        spread_like=business_keys,
        count_like=count_like,
    )
    return fill_defaults(keyed.select(*spec.columns), DEFAULTS[spec])
