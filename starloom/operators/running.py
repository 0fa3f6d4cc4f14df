"""Window functions over groups, or whole tables, that are too large for one task.

A standard window sends each group to a single task. Here the rows are first range-partitioned into slices of
roughly equal size, and the window runs per group and slice. Only groups that span a slice boundary need extra
work: a partial aggregate for each slice, which is carried over to the group's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from starloom.functions.values import ColumnOrName, to_column
from starloom.operators.slices import SLICE, Slices


@dataclass(frozen=True)
class Measure:
    """A window function decomposed into steps that can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    """Evaluate the function locally, as if the slice were the whole group."""
    summarize: Callable[[Column], Column]
    """Compute a partial aggregate of the group's rows in one slice, given their sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute the carry-over from the partial aggregates of the group's other slices."""
    combine: Callable[[Column, Column], Column]
    """Merge the local value and the carry-over (null if there is none) into the final value."""


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def row_number(start: int = 1) -> Measure:
    """Return a measure for the 64-bit row number within each group, starting at ``start``."""
    return Measure(
        within_slice=lambda window: F.row_number().over(window),
        summarize=lambda _: count("*"),
        carry=lambda counts, window: F.sum(counts).over(_before_current_row(window)),
        combine=lambda local, carried: coalesce(carried, lit(0)) + local + (start - 1),
    )


def total(value: ColumnOrName) -> Measure:
    """Return a measure for the cumulative sum of ``value``, including the current row."""
    return Measure(
        within_slice=lambda window: F.sum(value).over(_through_current_row(window)),
        summarize=lambda _: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_before_current_row(window)),
        combine=lambda local, carried: coalesce(local + carried, local, carried),
    )


def max_before(value: ColumnOrName) -> Measure:
    """Return a measure for the running maximum of ``value``, excluding the current row."""
    return Measure(
        within_slice=lambda window: F.max(value).over(_before_current_row(window)),
        summarize=lambda _: F.max(value),
        carry=lambda maxima, window: F.max(maxima).over(_before_current_row(window)),
        combine=greatest,
    )


def last_non_null(value: ColumnOrName) -> Measure:
    """Return a measure for the last non-null ``value`` up to and including the current row (forward fill)."""
    return Measure(
        within_slice=lambda window: last(value, ignorenulls=True).over(
            _through_current_row(window)
        ),
        summarize=lambda sort_key: max_by(
            value, when(to_column(value).isNotNull(), sort_key)
        ),
        carry=lambda last_values, window: last(last_values, ignorenulls=True).over(
            _before_current_row(window)
        ),
        combine=coalesce,
    )


def lag(value: ColumnOrName) -> Measure:
    """Return a measure for ``value`` in the previous row, or null for the first row."""
    return _offset_measure(value, F.lag, max_by)


def lead(value: ColumnOrName) -> Measure:
    """Return a measure for ``value`` in the next row, or null for the last row."""
    return _offset_measure(value, F.lead, min_by)


def _offset_measure(
    value: ColumnOrName,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> Measure:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this slice.
    wrapped = struct(to_column(value).alias("value"))
    return Measure(
        within_slice=lambda window: offset_fn(wrapped).over(window),
        summarize=lambda sort_key: boundary_agg(wrapped, sort_key),
        carry=lambda boundary_values, window: offset_fn(boundary_values).over(window),
        combine=lambda local, carried: coalesce(local, carried)["value"],
    )


def with_running_measures(
    df: DataFrame,
    measures: Mapping[str, Measure],
    *,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Add a column per measure, computed within each group in ascending ``order_by`` order (nulls first).

    ``df`` is shuffled once but scanned several times, so it must be deterministic and should be
    materialized if it is expensive. Alternatively, pass a cheaper DataFrame to sample as ``spread_like``;
    it must contain only the leading sort columns, with roughly the same distribution as in ``df``.
    """
    sort_columns = [*partition_by, *order_by]
    sort_keys_df = df.select(*sort_columns) if spread_like is None else spread_like
    if sort_keys_df.columns != sort_columns[: len(sort_keys_df.columns)] or len(
        sort_keys_df.columns
    ) < len(partition_by):
        raise ValueError(
            f"spread_like must hold the group and leading sort columns of {sort_columns}"
        )

    slices = Slices.sampled_from(sort_keys_df)
    window = Window.partitionBy(*partition_by, SLICE).orderBy(*order_by)
    local_df = slices.distribute(slices.label(df)).withColumns(
        {
            f"_local_{name}": measure.within_slice(window)
            for name, measure in measures.items()
        }
    )

    # At most two groups per slice touch a boundary, and the slice count is capped, which bounds the broadcast size.
    boundary_groups_df = slices.label(slices.in_cut_groups(df, partition_by))
    carries_df = broadcast(
        _compute_slice_carries(boundary_groups_df, measures, order_by, partition_by)
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"_of_{name}")) for name in (SLICE, *partition_by)
    ]
    return local_df.join(carries_df, join_conditions, "left").select(
        *(name for name in df.columns if name not in measures),
        *(
            measure.combine(col(f"_local_{name}"), col(f"_carry_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def _compute_slice_carries(
    labelled_df: DataFrame,
    measures: Mapping[str, Measure],
    order_by: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Return one row per group and slice, with the carry-over from the group's other slices."""
    sort_key = struct(*order_by)
    partial_aggs_df = labelled_df.groupBy(SLICE, *partition_by).agg(
        *(
            measure.summarize(sort_key).alias(f"_summary_{name}")
            for name, measure in measures.items()
        )
    )
    # This window has one row per slice, so it stays small even without partition columns.
    cross_slice_window = Window.partitionBy(*partition_by).orderBy(SLICE)
    return partial_aggs_df.select(
        *(col(name).alias(f"_of_{name}") for name in (SLICE, *partition_by)),
        *(
            measure.carry(col(f"_summary_{name}"), cross_slice_window).alias(
                f"_carry_{name}"
            )
            for name, measure in measures.items()
        ),
    )
