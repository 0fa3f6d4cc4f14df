"""Default reporting dates and periods."""

from __future__ import annotations

from datetime import date

from starloom.functions.dates import Period

REPORT_DAY = date(2027, 1, 1)
"""Default as-of date. Reports show the state at the start of this day."""

REPORT_YEAR = Period.years(2026, 2026)
SNAPSHOT_PERIOD = Period.years(2024, 2026)
REPORT_SEASON = Period(date(2026, 4, 1), date(2026, 9, 30))
ALL_TIME = Period(date.min, date.max)
