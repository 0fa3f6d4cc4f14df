"""Calendar attributes and elapsed time for store-local timestamps (``timestamp_ntz``)."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    extract,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    sequence,
    trunc,
    year,
)

from starloom.functions.values import ColumnOrName, checked_cast, to_column


@dataclass(frozen=True)
class Period:
    """A date range, inclusive on both ends."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"period starts on {self.first_day}, after its end on {self.last_day}"
            )

    def __str__(self) -> str:
        return f"{self.first_day}..{self.last_day}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period from a string such as ``'2026-01-01..2026-06-30'``."""
        first, last = text.split("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @classmethod
    def years(cls, first_year: int, last_year: int) -> Period:
        """Return the period covering the calendar years ``first_year`` through ``last_year``."""
        return cls(date(first_year, 1, 1), date(last_year, 12, 31))

    @property
    def day_count(self) -> int:
        """The number of days in the period."""
        return (self.last_day - self.first_day).days + 1

    @property
    def date_keys(self) -> tuple[int, int]:
        """The first and last dates as yyyymmdd integers."""
        return int(self.first_day.strftime("%Y%m%d")), int(
            self.last_day.strftime("%Y%m%d")
        )

    @property
    def start(self) -> Column:
        """The inclusive start timestamp."""
        return timestamp_ntz_literal(self.first_day)

    @property
    def end(self) -> Column:
        """The exclusive end timestamp."""
        return add_days(timestamp_ntz_literal(self.last_day), lit(1))

    @property
    def days(self) -> Column:
        """An array of all dates in the period."""
        return sequence(date_literal(self.first_day), date_literal(self.last_day))

    def year_earlier(self) -> Period:
        """Return the period shifted back one year; 29 February becomes the 28th."""
        bounds = (self.first_day, self.last_day)
        return Period(
            *(
                date(
                    day.year - 1, day.month, min(day.day, 28 if day.month == 2 else 31)
                )
                for day in bounds
            )
        )

    def contains(self, timestamp: ColumnOrName) -> Column:
        """Return whether a timestamp or date falls within the period."""
        return (to_column(timestamp) >= self.start) & (to_column(timestamp) < self.end)


def timestamp_ntz_literal(value: date | datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit(datetime)`` would be shifted by the session time zone."""
    return lit(str(value)).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Create a date literal."""
    return lit(value.isoformat()).cast("date")


def as_timestamp(value: ColumnOrName) -> Column:
    """Cast a string or date to ``timestamp_ntz``, preserving nulls and failing on unparseable strings."""
    return checked_cast(value, "timestamp_ntz")


def as_date(value: ColumnOrName) -> Column:
    """Cast a string or timestamp to a date, preserving nulls and failing on unparseable strings."""
    return checked_cast(value, "date")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a ``timestamp_ntz``."""
    return to_column(timestamp).cast("date")


def period_start(timestamp: ColumnOrName, unit: str) -> Column:
    """Truncate a timestamp or date to the first day of its ``'month'``, ``'quarter'`` or ``'year'``."""
    return trunc(day_of(timestamp), unit)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would convert through the session time zone."""
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a sequential month index for use in month arithmetic and window range frames."""
    return year(timestamp) * 12 + month(timestamp) - 1


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date as a yyyymmdd integer, preserving nulls."""
    return year(timestamp) * 10_000 + month(timestamp) * 100 + dayofmonth(timestamp)


def date_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the numeric calendar attributes, keyed by column name."""
    return {
        "day_of_month": dayofmonth(timestamp),
        "month_number": month(timestamp),
        "quarter": quarter(timestamp),
        "year": year(timestamp),
    }


def date_names(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the full English weekday and month names, keyed by column name."""
    timestamp_ntz = to_column(timestamp).cast("timestamp_ntz")
    return {
        "day_of_week": date_format(timestamp_ntz, "EEEE"),
        "month_name": date_format(timestamp_ntz, "MMMM"),
    }


def add_days(timestamp: ColumnOrName, days: ColumnOrName) -> Column:
    """Add ``days`` 24-hour periods to a timestamp."""
    return to_column(timestamp) + make_dt_interval(days)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, floored: minus one hour gives -1.

    ``datediff`` counts date boundaries instead, and ``timestamp_diff`` truncates towards zero.
    """
    elapsed = to_column(end) - to_column(start)
    truncated_days = extract(lit("DAY"), elapsed)
    return truncated_days - (elapsed < make_dt_interval(truncated_days)).cast("int")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def seconds_to_hours(seconds: ColumnOrName) -> Column:
    """Convert seconds to a floating-point number of hours."""
    return to_column(seconds).cast("double") / 3_600
