"""Column expressions for cleaning, concatenating and normalizing strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

from starloom.functions.values import ColumnOrName, to_column

# Unicode whitespace plus the separators U+001C to U+001F. The highest such code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))


def strip_text(text: ColumnOrName) -> Column:
    """Strip all leading and trailing Unicode whitespace; ``trim`` only removes U+0020."""
    return btrim(text, lit(WHITESPACE))


def join_text(
    *cols: ColumnOrName, sep: str = " ", default: str | None = None
) -> Column:
    """Concatenate columns with ``sep``. If any is null, return ``default`` rather than a partial string."""
    parts = [part for col in cols for part in (lit(sep), to_column(col))]
    return coalesce(concat(*parts[1:]), lit(default))


def normalize_match_key(text: ColumnOrName) -> Column:
    """Trim and lowercase a string for matching person records. Return null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def strip_zero_fraction(text: ColumnOrName) -> Column:
    """Convert ``'17.0'`` to ``'17'``. Casting through a float instead would corrupt ids above 2^53."""
    has_decimal_point = to_column(text).contains(".")
    return when(
        has_decimal_point, regexp_replace(text, r"(?<=\d)\.0*\s*$", "")
    ).otherwise(to_column(text))
