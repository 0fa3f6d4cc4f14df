"""Operators on half-open time intervals, ``[start, end)``.

These use a sweep line over each group's timeline, distributed across tasks by ``with_running_measures``. Cost
scales with input and output size, never quadratically with group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, least, struct

from starloom.functions.dates import Period, elapsed_seconds
from starloom.functions.values import zero_if_null
from starloom.operators.aggregates import summarize
from starloom.operators.projection import project
from starloom.operators.ranges import explode_range
from starloom.operators.running import lead, max_before, total, with_running_measures
from starloom.plans.scratch import materialize


def clip_to_period(
    df: DataFrame, start_col: str, end_col: str, period: Period
) -> DataFrame:
    """Return rows overlapping ``period``, with the overlap as ``start`` and ``end``. A null end is open-ended."""
    clipped = df.withColumns(
        {"start": greatest(start_col, period.start), "end": least(end_col, period.end)}
    )
    return clipped.filter("start < end")


def remove_overlaps(
    intervals: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return non-overlapping intervals that cover the same time per group as the input."""
    coverage = with_running_measures(
        intervals.select(*group_cols, id_col, "start", "end"),
        {"covered_until": max_before("end")},
        partition_by=group_cols,
        order_by=["start", id_col],
    )
    return project(
        coverage, *group_cols, start=greatest("start", "covered_until"), end="end"
    ).filter("start < end")


def concurrency_changes(intervals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each ``time`` a group's active interval count changes, with the count ``before`` and ``after``."""
    events = intervals.selectExpr(
        *group_cols, "stack(2, start, 1, end, -1) AS (time, step)"
    )
    deltas = summarize(events, [*group_cols, "time"], step=F.sum("step")).filter(
        "step <> 0"
    )
    running_counts = with_running_measures(
        materialize(deltas),
        {"after": total("step")},
        partition_by=group_cols,
        order_by=["time"],
    )
    return project(
        running_counts, *group_cols, "time", before=expr("after - step"), after="after"
    )


def seconds_at_concurrency(level: Column, origin: Column) -> Column:
    """Aggregate ``concurrency_changes`` rows into seconds spent at ``level``, as exit times minus entry times."""
    sign = (col("before") == level).cast("int") - (col("after") == level).cast("int")
    return zero_if_null(F.sum(elapsed_seconds(origin, "time") * sign))


def find_overlapping_pairs(
    intervals: DataFrame, group_col: str, id_col: str
) -> DataFrame:
    """Return pairs of overlapping intervals in each group, prefixing the later one's columns with ``later_``.

    A null ``end`` is open-ended. Sorted by start, an interval's later matches are the contiguous range of intervals
    that start before it ends. A sweep finds the bounds of each range, so only overlapping pairs are generated.
    """
    # Ends sort before starts at the same timestamp, so adjacent intervals do not count as overlapping.
    endpoints_expr = (
        "stack(2, false, start, 1, end IS NULL, end, 0) AS (endless, time, opens)"
    )
    events = materialize(_filter_overlapping(intervals, group_col, id_col)).selectExpr(
        "*", endpoints_expr
    )
    running_counts = with_running_measures(
        events,
        {"started": total("opens")},
        partition_by=[group_col],
        order_by=["endless", "time", "opens", id_col],
    )
    match_ranges = materialize(
        summarize(
            running_counts,
            intervals.columns,
            position=F.min("started"),
            last_partner=F.max("started"),
        )
    )

    earlier = explode_range(
        match_ranges, "partner", col("position") + 1, col("last_partner")
    )
    later_cols = {
        f"later_{name}": name for name in intervals.columns if name != group_col
    }
    later = project(match_ranges, group_col, partner="position", **later_cols)
    return earlier.join(later, [group_col, "partner"]).select(
        *intervals.columns, *later_cols
    )


def _filter_overlapping(intervals: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Keep only the intervals that overlap another in their group. There are usually few."""
    with_neighbours = with_running_measures(
        intervals.filter("end IS NULL OR start < end"),
        {
            "reach": max_before(struct(isnull("end").alias("endless"), "end")),
            "next_start": lead("start"),
        },
        partition_by=[group_col],
        order_by=["start", id_col],
    )
    overlaps_earlier = expr("reach.endless OR reach.end > start")
    overlaps_later = expr(
        "next_start IS NOT NULL AND (end IS NULL OR end > next_start)"
    )
    return with_neighbours.filter(overlaps_earlier | overlaps_later).select(
        *intervals.columns
    )
