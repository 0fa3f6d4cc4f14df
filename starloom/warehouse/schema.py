"""Schemas, keys and constraints for the seven warehouse tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType

from starloom.functions.dates import Period
from starloom.operators.spec import Between, Field, MaxLength, TableSpec

CALENDAR = Period.years(2005, 2026)
"""Default date range for ``dim_date``."""

FALLBACK_KEY = 1
"""Surrogate key for an unmatched customer, film, store or staff member. A real dimension row also has this key."""

# IDs are stored as 64-bit integers. These ranges match the narrower ID types of a relational warehouse.
_BYTE_ID = Between(0, 255, optional=True)
_SHORT_ID = Between(0, 65_535, optional=True)
_INT_ID = Between(-(2**31), 2**31 - 1, optional=True)


def _key(name: str, parent: TableSpec | None = None) -> Field:
    return Field(name, LongType(), parent=parent)


def _id_field(name: str, valid_range: Between) -> Field:
    return Field(name, LongType(), valid_range)


def _text_field(name: str, max_length: int, required: bool = True) -> Field:
    return Field(name, StringType(), MaxLength(max_length), required)


_CONTACT_FIELDS = (
    _text_field("first_name", 45),
    _text_field("last_name", 45),
    _text_field("email", 50, required=False),
)
_STATUS_FIELD = _text_field("active_status", 10)
_GEOGRAPHY_FIELDS = (
    _text_field("address", 50),
    _text_field("district", 20),
    _text_field("city", 50),
    _text_field("country", 50),
)

DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_key", IntegerType()),
        Field("full_date", DateType()),
        _text_field("day_of_week", 10),
        Field("day_of_month", IntegerType()),
        Field("month_number", IntegerType()),
        _text_field("month_name", 15),
        Field("quarter", IntegerType()),
        Field("year", IntegerType()),
    ),
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        _key("customer_key"),
        _id_field("customer_id", _SHORT_ID),
        *_CONTACT_FIELDS,
        _STATUS_FIELD,
        *_GEOGRAPHY_FIELDS,
    ),
)

DIM_FILM = TableSpec(
    "dim_film",
    (
        _key("film_key"),
        _id_field("film_id", _SHORT_ID),
        _text_field("title", 128),
        Field(
            "description",
            StringType(),
            MaxLength(65_535, in_bytes=True),
            required=False,
        ),
        Field(
            "release_year",
            IntegerType(),
            Between(1901, 2155, also=(0,)),
            required=False,
        ),
        _text_field("language", 20),
        Field("rental_duration", IntegerType(), Between(0, 255)),
        Field("rental_rate", DecimalType(4, 2)),
        Field("length", IntegerType(), Between(0, 65_535), required=False),
        Field("replacement_cost", DecimalType(5, 2)),
        _text_field("rating", 10, required=False),
        _text_field("category_name", 25),
    ),
)

DIM_STORE = TableSpec(
    "dim_store",
    (
        _key("store_key"),
        _id_field("store_id", _BYTE_ID),
        _text_field("manager_name", 90),
        *_GEOGRAPHY_FIELDS,
    ),
)

DIM_STAFF = TableSpec(
    "dim_staff",
    (
        _key("staff_key"),
        _id_field("staff_id", _BYTE_ID),
        *_CONTACT_FIELDS,
        _id_field("store_id", _BYTE_ID),
        _STATUS_FIELD,
    ),
)

FACT_RENTAL = TableSpec(
    "fact_rental",
    (
        _key("rental_key"),
        _id_field("rental_id", _INT_ID),
        _key("customer_key", DIM_CUSTOMER),
        _key("film_key", DIM_FILM),
        _key("store_key", DIM_STORE),
        _key("staff_key", DIM_STAFF),
        Field("rental_date_key", IntegerType(), parent=DIM_DATE),
        Field("return_date_key", IntegerType(), required=False),
        Field("rental_duration_days", IntegerType(), required=False),
        Field("is_late_return", IntegerType(), required=False, default=0),
    ),
)

FACT_PAYMENT = TableSpec(
    "fact_payment",
    (
        _key("payment_key"),
        _id_field("payment_id", _SHORT_ID),
        _key("customer_key", DIM_CUSTOMER),
        _key("staff_key", DIM_STAFF),
        Field("rental_key", LongType(), required=False),
        Field("payment_date_key", IntegerType(), parent=DIM_DATE),
        Field(
            "amount", DecimalType(18, 2), Between(Decimal("-999.99"), Decimal("999.99"))
        ),
    ),
)

DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_FILM, DIM_STORE, DIM_STAFF)
FACTS = (FACT_RENTAL, FACT_PAYMENT)
TABLES = (*DIMENSIONS, *FACTS)
"""All tables, in load order."""
