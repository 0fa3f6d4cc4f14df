"""Lookup joins that preserve every row of the left input.

No lookup forces a broadcast, because dimensions grow with the data: Spark broadcasts the right side when its
measured size allows and shuffles otherwise. In a shuffle join, adaptive query execution (AQE) splits the skewed
partition of a hot key, such as the walk-in customer or a null id, across tasks. Given a ``KeyDistribution``, a
lookup between two large tables sizes its partitions explicitly and salts its hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from starloom.operators.projection import project, union_by_name
from starloom.operators.ranking import latest_per_key
from starloom.operators.running import last_non_null, with_running_measures
from starloom.operators.spread import KeyDistribution

ColumnNames = str | Sequence[str] | Mapping[str, str]
"""Column names, or a mapping from left-side (or output) names to right-side names."""

OnDuplicate = Literal["fanout", "first", "error"]


class HierarchyLevel(NamedTuple):
    """One level of a hierarchy: the lookup table, its join key and the columns to select."""

    table: DataFrame
    on: ColumnNames
    columns: ColumnNames


def _as_mapping(names: ColumnNames) -> dict[str, str]:
    if isinstance(names, Mapping):
        return dict(names)
    return {name: name for name in ([names] if isinstance(names, str) else names)}


def enrich(
    df: DataFrame,
    other: DataFrame,
    on: ColumnNames,
    columns: ColumnNames,
    spread: KeyDistribution | None = None,
) -> DataFrame:
    """Left join ``columns`` from ``other``; unmatched rows get nulls.

    Columns that already exist in ``df`` must be aliased to avoid ambiguity. Pass ``spread``, the key
    distribution of ``df``, to join two large tables in partitions of bounded size.
    """
    join_keys = _as_mapping(on)
    added_columns = _as_mapping(columns)
    conflicts = sorted(added_columns.keys() & set(df.columns))
    if conflicts:
        raise ValueError(f"columns {conflicts} exist on both sides; rename them")
    lookup_df = project(other, **join_keys, **added_columns)
    return (
        df.join(lookup_df, list(join_keys), "left")
        if spread is None
        else spread.left_join(df, lookup_df, list(join_keys))
    )


def flatten(df: DataFrame, levels: Sequence[HierarchyLevel]) -> DataFrame:
    """Denormalize a hierarchy with chained left joins; an unmatched level and all later levels are null.

    The joins start from the last level, where the tables are smallest, so ``df`` is joined only once.
    """
    first, *remaining = levels
    lookup_df = flatten(first.table, remaining) if remaining else first.table
    inherited_columns = {
        name: name for level in remaining for name in _as_mapping(level.columns)
    }
    return enrich(
        df, lookup_df, first.on, _as_mapping(first.columns) | inherited_columns
    )


def bridge_join(
    df: DataFrame,
    bridge: DataFrame,
    other: DataFrame,
    left_key: str,
    right_key: ColumnNames,
    columns: ColumnNames,
) -> DataFrame:
    """Left join through a many-to-many bridge table, returning one row per match, or one row if unmatched."""
    return flatten(
        df,
        [
            HierarchyLevel(bridge, left_key, list(_as_mapping(right_key))),
            HierarchyLevel(other, right_key, columns),
        ],
    )


def lookup_key(
    df: DataFrame,
    keys: DataFrame,
    on: str,
    key: str,
    default: int | None = 1,
    on_duplicate: OnDuplicate = "fanout",
    carry: ColumnNames = (),
    spread: KeyDistribution | None = None,
) -> DataFrame:
    """Look up the surrogate ``key`` for the business key ``on``; unmatched rows get ``default``.

    If a business key has several surrogate keys, ``on_duplicate`` emits a row for each (``fanout``),
    takes the lowest (``first``) or raises (``error``). ``carry`` lists additional columns to select
    from the matching row; they are null for unmatched rows. See ``enrich`` for ``spread``.
    """
    lookup_columns = {key: key} | _as_mapping(carry)
    if on_duplicate == "first":
        keys = latest_per_key(
            keys.select(on, *lookup_columns.values()), [on], [-col(key)]
        )
    elif on_duplicate == "error":
        duplicate = (
            keys.dropna(subset=on).groupBy(on).count().filter(col("count") > 1).first()
        )
        if duplicate is not None:
            raise ValueError(
                f"{on} {duplicate[on]} has {duplicate['count']} values of {key}"
            )
    elif on_duplicate != "fanout":
        raise ValueError(f"unknown on_duplicate {on_duplicate!r}")
    joined_df = enrich(df, keys, on, lookup_columns, spread)
    return (
        joined_df
        if default is None
        else joined_df.withColumn(key, coalesce(key, lit(default)))
    )


def map_attribute(
    df: DataFrame,
    other: DataFrame,
    on: str,
    columns: ColumnNames,
    order_by: Sequence[str],
) -> DataFrame:
    """Like ``enrich``, but avoid fan-out by deduplicating ``other`` to the last row per key by ``order_by``."""
    required_columns = dict.fromkeys([on, *_as_mapping(columns).values(), *order_by])
    return enrich(
        df, latest_per_key(other.select(*required_columns), [on], order_by), on, columns
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    at: tuple[str, str],
    version_at: tuple[str, str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the latest version at or before each row's timestamp, or nulls if there is none.

    ``at`` and ``version_at`` each name a timestamp column and a tiebreaker id; a version with a null timestamp
    is valid from the beginning. The inputs are unioned into one timeline per key, so the cost for a key is the
    sum of its row and version counts rather than their product, and the work is distributed across tasks.
    """
    time_column, tiebreaker = at
    versions_df = project(
        versions.dropna(subset=on),
        on,
        **dict(zip(at, version_at)),
        _version=struct(*columns),
    )
    timeline_df = union_by_name([df, versions_df]).withColumn(
        "_is_row", isnull("_version")
    )
    filled_df = with_running_measures(
        timeline_df,
        {"_version": last_non_null("_version")},
        partition_by=[on],
        order_by=[time_column, "_is_row", tiebreaker],
    )
    return filled_df.filter("_is_row").select(*df.columns, "_version.*")
