"""Tests comparing sliced surrogate keys and running measures with Python's sort and Spark's single-task windows."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
)

from starloom.operators import running, slices
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.ranges import explode_range
from tests.comparison import sort_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("tiny_limits")


@pytest.fixture(scope="module")
def events():
    rng = random.Random(0)
    groups = ["hot"] * 6 + [None, "", "a", 'quote"', "é", "😀"]
    times = [None, -1, 0, 2**62]
    values = [None, -2, 5]
    return [
        (rng.choice(groups), rng.choice(times), event_id, rng.choice(values))
        for event_id in range(400)
    ]


def make_events_df(spark, events):
    return spark.createDataFrame(
        events, "name string, time bigint, id bigint, value int"
    )


@pytest.mark.parametrize(
    ("partitions", "rows_per_slice"), [(1, 1_000), (7, 1_000), (3, 5)]
)
def test_keys_follow_sort_order_regardless_of_partitioning(
    spark, events, monkeypatch, partitions, rows_per_slice
):
    monkeypatch.setattr(slices, "MAX_ROWS_PER_SLICE", rows_per_slice)
    keyed_df = assign_surrogate_keys(
        make_events_df(spark, events).repartition(partitions),
        "key",
        ["name", "time", "id"],
        start=2**40,
    )
    assert collect_sorted(keyed_df) == [
        (key, *row) for key, row in enumerate(sort_rows(events), start=2**40)
    ]


def test_keys_are_stable_across_downstream_filters_unions_and_joins(spark):
    keyed_df = assign_surrogate_keys(spark.range(0, 500, 5), "key", ["id"])
    subset_df = keyed_df.filter("id > 480").union(
        keyed_df.join(spark.range(10, 11), "id", "left_semi").select("key", "id")
    )
    assert collect_sorted(subset_df.coalesce(1)) == [
        (3, 10),
        (98, 485),
        (99, 490),
        (100, 495),
    ]


def test_unrepresentative_sample_does_not_affect_keys(spark):
    keyed_df = assign_surrogate_keys(
        spark.range(100), "key", ["id"], spread_like=spark.range(90, 5_000)
    )
    assert collect_sorted(keyed_df) == [(i + 1, i) for i in range(100)]


def test_row_count_mismatch_raises_instead_of_duplicating_keys(spark):
    ids_df = spark.range(100)
    with pytest.raises(Exception, match="more rows than were counted"):
        assign_surrogate_keys(
            ids_df.union(spark.range(1)),
            "key",
            ["id"],
            spread_like=ids_df,
            count_like=ids_df,
        ).collect()


def test_sample_must_contain_leading_sort_columns(spark, events):
    df = make_events_df(spark, events)
    with pytest.raises(ValueError, match="leading"):
        assign_surrogate_keys(df, "key", ["name", "id"], spread_like=df.select("id"))


@pytest.mark.parametrize("group", [[], ["name"], ["name", "value"]])
def test_running_measures_match_native_window_functions(
    spark, events, monkeypatch, group
):
    monkeypatch.setattr(slices, "MAX_ROWS_PER_SLICE", 19)
    df = make_events_df(spark, events)
    window = Window.partitionBy(*group).orderBy("time", "id")
    cases = {
        "number": (running.row_number(), row_number().over(window)),
        "total": (running.total("value"), F.sum("value").over(window)),
        "peak": (
            running.max_before("value"),
            F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        "known": (
            running.last_non_null("value"),
            last("value", ignorenulls=True).over(window),
        ),
        "before": (running.lag("value"), lag("value").over(window)),
        "after": (running.lead("value"), lead("value").over(window)),
    }
    measures = {name: measure for name, (measure, _) in cases.items()}
    actual_df = running.with_running_measures(
        df, measures, partition_by=group, order_by=["time", "id"]
    )
    assert collect_sorted(actual_df) == collect_sorted(
        df.withColumns({name: window_expr for name, (_, window_expr) in cases.items()})
    )


def test_single_group_is_distributed_across_partitions(spark):
    ledger_df = spark.range(20_000).selectExpr(
        "id", "1 AS customer", "TIMESTAMP_NTZ '2026-03-08 02:30:00.000001' AS time"
    )
    measures = {"line": running.row_number()}
    numbered_df = running.with_running_measures(
        ledger_df, measures, partition_by=["customer"], order_by=["time", "id"]
    )
    partition_sizes_df = (
        numbered_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count_if(col("line") > 0))
    )
    assert max(row_count for _, row_count in partition_sizes_df.collect()) < 20_000 / 5


@pytest.mark.parametrize(
    ("rows", "count"),
    [(0, 1), (1_000, 1), (2 * 10**7, 200), (10**11, 25_000), (10**13, 65_536)],
)
def test_slices_respect_min_size_and_max_count_on_large_cluster(
    monkeypatch, rows, count
):
    monkeypatch.setattr(slices, "MIN_ROWS_PER_SLICE", 500)
    mock_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=8_000))
    assert slices.slice_count(mock_spark, rows) == count


@pytest.mark.parametrize(
    ("rows", "most"),
    [(25_000_000, 600_000), (150_000_000, 1_500_000), (10**10, 4_000_000)],
)
def test_slice_size_grows_sublinearly_on_small_cluster(rows, most):
    mock_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    assert rows / slices.slice_count(mock_spark, rows) <= most


def test_explode_range(spark):
    ranges_df = spark.createDataFrame(
        [(1, 5), (7, 7), (3, 2), (4, None)], "first bigint, last bigint"
    )
    exploded_df = explode_range(ranges_df, "n", col("first"), col("last")).select("n")
    assert collect_sorted(exploded_df) == [(1,), (2,), (3,), (4,), (5,), (7,)]
