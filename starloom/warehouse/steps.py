"""Individual load steps, each applied to a full table with inputs shown alongside outputs.

Use these to debug an unexpected warehouse value by inspecting how a step transformed the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starloom.functions.dates import (
    Period,
    as_date,
    as_timestamp,
    date_key,
    date_names,
    date_parts,
    elapsed_days,
)
from starloom.functions.text import join_text, strip_text
from starloom.functions.values import flag_label, zero_if_null, sentinel_key
from starloom.operators.aggregates import summarize
from starloom.operators.calendar import date_series
from starloom.operators.joins import enrich, lookup_key, map_attribute
from starloom.operators.keys import build_key_map
from starloom.operators.projection import drop_optional, fill_defaults, project
from starloom.sources.operational import SourceLike, open_source
from starloom.sources.stores import read_key_map
from starloom.warehouse.dimensions import (
    DEFAULTS,
    UNKNOWN,
    with_dimension_attributes,
    with_geography,
)
from starloom.warehouse.facts import late_return_flag
from starloom.warehouse.loading import TableLoader
from starloom.warehouse.schema import CALENDAR, DIM_FILM, FALLBACK_KEY


def whole_table(
    spark: SparkSession, source: SourceLike, table: str = "rentals"
) -> DataFrame:
    """Read one operational table with its source schema, as the extract does."""
    return open_source(spark, source).whole(table)


def addresses_as_landed(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read the addresses, dropping the spatial ``location`` column if present."""
    return drop_optional(open_source(spark, source).whole("addresses"), "location")


def calendar_coverage(
    spark: SparkSession, source: SourceLike, calendar: Period = CALENDAR
) -> DataFrame:
    """Count rentals per calendar date, including dates with none."""
    rentals = open_source(spark, source).rentals
    daily_counts = summarize(
        rentals, [as_date("rental_date").alias("full_date")], rental_count=count("*")
    )
    joined_df = enrich(
        date_series(spark, calendar), daily_counts, "full_date", "rental_count"
    )
    return project(joined_df, "full_date", rental_count=zero_if_null("rental_count"))


def stored_film_keys(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load the film dimension and read back the ID-to-surrogate-key mapping used by the rental fact."""
    loader = TableLoader(spark, source, target)
    loader.dimension(DIM_FILM)
    return read_key_map(loader.store, DIM_FILM)


def film_price_list(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Select each film's rental duration and rate, renamed for store staff."""
    films = open_source(spark, source).films
    return project(
        films, "film_id", "title", days_allowed="rental_duration", fee="rental_rate"
    )


def rental_lookup_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each payment's rental join key, using -1 for counter purchases with no rental."""
    return project(
        open_source(spark, source).payments,
        "payment_id",
        "rental_id",
        lookup_id=sentinel_key("rental_id"),
    )


def film_defaults(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each film's optional attributes, filling nulls with the dimension defaults."""
    films = open_source(spark, source).films
    defaults = {
        name: value
        for name, value in DEFAULTS[DIM_FILM].items()
        if name in films.columns
    }
    return fill_defaults(films.select("film_id", *defaults), defaults)


def customer_statuses(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each customer's ``active`` flag and status label. Only the value 1 maps to 'Active'."""
    return project(
        open_source(spark, source).customers,
        "customer_id",
        "active",
        active_status=flag_label("active"),
    )


def customer_names(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each customer's full name, or 'Unknown' if the first or last name is missing."""
    full_name = join_text("first_name", "last_name", default=UNKNOWN)
    return project(
        open_source(spark, source).customers, "customer_id", full_name=full_name
    )


def customer_geography(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Denormalize each customer's address, city and country. Values are null from the first unmatched join onward."""
    tables = open_source(spark, source)
    return with_geography(tables.customers, tables).select(
        "customer_id", "address", "district", "city", "country"
    )


def film_languages(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each film's raw and trimmed language name."""
    tables = open_source(spark, source)
    joined_df = enrich(
        tables.films,
        tables.language,
        {"language_id": "lookup_id"},
        {"stored_name": "name"},
    )
    return project(
        joined_df, "film_id", "stored_name", language=strip_text("stored_name")
    )


def film_category_rows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per film and category link. This join causes the fan-out in the film dimension."""
    return with_dimension_attributes(DIM_FILM, open_source(spark, source)).select(
        "film_id", "category_id", "category_name"
    )


def rental_copies(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Look up each rental's film and store in inventory. Both are null if the inventory item is unknown."""
    tables = open_source(spark, source)
    joined_df = enrich(
        tables.rentals, tables.inventory, "inventory_id", ["film_id", "store_id"]
    )
    return joined_df.select("rental_id", "inventory_id", "film_id", "store_id")


def rental_store_roles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each rental's inventory store (used by the fact), its manager, and the staff member's store."""
    tables = open_source(spark, source)
    with_owner_store = enrich(
        tables.rentals, tables.inventory, "inventory_id", {"owner_store_id": "store_id"}
    )
    with_manager = enrich(
        with_owner_store,
        tables.stores,
        {"owner_store_id": "store_id"},
        {"owner_manager_id": "manager_staff_id"},
    )
    with_clerk_store = enrich(
        with_manager, tables.staff, "staff_id", {"clerk_store_id": "store_id"}
    )
    return with_clerk_store.select(
        "rental_id", "owner_store_id", "owner_manager_id", "clerk_store_id"
    )


def rental_allowances(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each rental with its film's allowed duration and last category, without category fan-out."""
    tables = open_source(spark, source)
    attributes = ["rental_duration", "category_id"]
    inventory = map_attribute(
        tables.inventory,
        with_dimension_attributes(DIM_FILM, tables),
        "film_id",
        attributes,
        ["category_id"],
    )
    return enrich(tables.rentals, inventory, "inventory_id", attributes).select(
        "rental_id", *attributes
    )


def rental_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Assign consecutive surrogate keys to rentals in ID order, starting at 1."""
    return build_key_map(open_source(spark, source).rentals, "rental_id", "rental_key")


def rental_customer_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each rental's customer ID and customer key. Unknown customers get the fallback key 1."""
    tables = open_source(spark, source)
    key_map = build_key_map(tables.customers, "customer_id", "customer_key")
    joined_df = lookup_key(
        tables.rentals, key_map, "customer_id", "customer_key", FALLBACK_KEY
    )
    return joined_df.select("rental_id", "customer_id", "customer_key")


def payment_rental_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each payment's rental ID with every matching key in the stored rental fact, or null if unmatched."""
    loader = TableLoader(spark, source)
    key_map = project(loader.rentals(), "rental_key", lookup_id="rental_id")
    joined_df = lookup_key(
        rental_lookup_ids(spark, loader.source),
        key_map,
        "lookup_id",
        "rental_key",
        default=None,
    )
    return joined_df.select("payment_id", "rental_id", "rental_key")


def rental_days(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cast rental and return times to timezone-naive timestamps and dates, regardless of source type."""
    return project(
        open_source(spark, source).whole("rentals"),
        "rental_id",
        rented_at=as_timestamp("rental_date"),
        returned_at=as_timestamp("return_date"),
        rental_day=as_date("rental_date"),
        return_day=as_date("return_date"),
    )


def rental_date_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Convert rental and return dates to yyyymmdd date keys."""
    date_keys = {
        "rental_date_key": date_key("rental_date"),
        "return_date_key": date_key("return_date"),
    }
    return project(open_source(spark, source).rentals, "rental_id", **date_keys)


def payment_date_parts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Extract each payment's day, month, quarter and year, even for dates outside ``dim_date``."""
    return project(
        open_source(spark, source).payments, "payment_id", **date_parts("payment_date")
    )


def payment_date_names(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each payment's English weekday and month names, even for dates outside ``dim_date``."""
    return project(
        open_source(spark, source).payments, "payment_id", **date_names("payment_date")
    )


def rental_days_out(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each rental's duration in whole 24-hour periods, or null for open rentals."""
    duration_days = elapsed_days("rental_date", "return_date")
    return project(
        open_source(spark, source).rentals,
        "rental_id",
        rental_duration_days=duration_days,
    )


def rental_late_flags(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each rental's actual duration, allowed duration and the resulting late-return flag."""
    tables = open_source(spark, source)
    inventory = enrich(tables.inventory, tables.films, "film_id", "rental_duration")
    joined_df = enrich(tables.rentals, inventory, "inventory_id", "rental_duration")
    durations_df = joined_df.withColumn(
        "rental_duration_days", elapsed_days("rental_date", "return_date")
    )
    return project(
        durations_df,
        "rental_id",
        "rental_duration_days",
        "rental_duration",
        is_late_return=late_return_flag(),
    )
