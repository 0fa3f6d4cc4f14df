"""Scalability tests: plans without Python UDFs or Cartesian products, skew handling, and safe task retries."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from starloom.jobs import JOBS
from starloom.operators.aggregates import (
    repartition_for_aggregation,
    with_group_aggregates,
)
from starloom.operators.constraints import join_parent_tables
from starloom.operators.joins import enrich, lookup_key
from starloom.operators.key_filters import semi_join
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.slices import Slices
from tests.comparison import collect_sorted
from tests.test_constraints import BOXES

REPORTS = [
    name
    for name, job in JOBS.items()
    if re.search(r"reports\.(?!star)|transactions", job.__module__)
]

# Simulate large data: disable automatic broadcast joins and lower the AQE size thresholds to a few kilobytes.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}

LOOKUPS = {
    "enrich": lambda df, lookup_df: enrich(df, lookup_df, "shelf", "key"),
    "lowest key": lambda df, lookup_df: lookup_key(
        df, lookup_df, "shelf", "key", on_duplicate="first"
    ),
    "group totals": lambda df, _: with_group_aggregates(
        df, ["shelf"], boxes=F.count("*")
    ),
    "foreign key": lambda df, lookup_df: join_parent_tables(
        df, BOXES, {"shelves": lookup_df}
    )[0],
}


@pytest.fixture
def cluster(spark):
    session = spark.newSession()
    for name, value in CLUSTER_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cartesian_products(
    cluster, odd_source, plan_of, name
):
    plan = plan_of(JOBS[name](cluster, odd_source))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, odd_source, plan_of):
    plan = plan_of(JOBS["monthly_revenue"](spark, odd_source))
    assert "ReadSchema: struct<amount:decimal(5,2),payment_date:timestamp_ntz>" in plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(payment_date", plan)


@pytest.mark.parametrize("name", LOOKUPS)
def test_skewed_join_key_is_split_across_tasks(cluster, plan_of, name):
    skewed_df = cluster.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS box", "if(id % 3 = 0, 0, id) AS shelf"
    )
    joined_df = LOOKUPS[name](
        skewed_df, cluster.range(60_000).selectExpr("59999 - id AS shelf", "id AS key")
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_semi_join_on_small_batch_does_not_shuffle_table(cluster, tmp_path, plan_of):
    cluster.range(10_000).write.parquet(str(tmp_path / "table"))
    plan = plan_of(
        semi_join(
            cluster.read.parquet(str(tmp_path / "table")),
            cluster.range(9_990, 9_999),
            ["id"],
        )
    )
    assert "hashpartitioning" not in plan and "GreaterThanOrEqual(id,9990)" in plan


def test_semi_join_with_late_key_skips_files_between_key_ranges(
    cluster, tmp_path, plan_of
):
    cluster.range(70_000, numPartitions=70).write.parquet(str(tmp_path / "table"))
    keys_df = cluster.range(69_990, 69_999).union(cluster.range(5, 6))
    matched_df = semi_join(
        cluster.read.parquet(str(tmp_path / "table")), keys_df, ["id"]
    )
    assert "LessThanOrEqual(id,5)" in plan_of(
        matched_df
    ) and "GreaterThanOrEqual(id,69990)" in plan_of(matched_df)
    assert collect_sorted(matched_df) == collect_sorted(keys_df)


def test_key_assignment_runs_upstream_join_once(cluster, plan_of):
    ids_df = cluster.range(20_000).selectExpr("-id AS id")
    keyed_df = assign_surrogate_keys(
        ids_df.join(ids_df.selectExpr("id", "id * 2 AS twice"), "id", "left"),
        "key",
        ["id"],
        spread_like=ids_df,
    )
    assert len(keyed_df.collect()) == 20_000
    final_plan = plan_of(keyed_df).split("== Initial Plan ==")[0]
    assert final_plan.count("SortMergeJoin") == final_plan.count("ReusedExchange") == 1


def test_invoices_aggregate_payments_once(cluster, samples, plan_of):
    invoices_df = JOBS["customer_invoices"](cluster, str(samples / "sf0.01"))
    assert invoices_df.collect()
    final_plan = plan_of(invoices_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == len(
        ["payments", "customers"]
    ), final_plan


def test_repartition_splits_hot_key_and_colocates_small_groups(cluster):
    skewed_df = cluster.range(64_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, -1, id div 4) AS shelf"
    )
    repartitioned = (
        repartition_for_aggregation(skewed_df, ["shelf"], 64_000)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        len(repartitioned) == 64_000
        and repartitioned.groupby("task").size().max() < 64_000 / 4
    )
    assert (
        repartitioned[repartitioned.shelf >= 0].groupby("shelf").task.nunique().max()
        == 1
    )


def test_billing_aggregation_and_joins_run_in_separate_stages(
    cluster, samples, plan_of
):
    plan = plan_of(JOBS["rental_billing_status"](cluster, str(samples / "sf0.01")))
    post_join_plan = plan.split("SortMergeJoin")[0]
    assert "Exchange" in post_join_plan.split("HashAggregate")[-1]
    assert plan.count("REPARTITION_BY_NUM") == len(["rentals", "payments"])


def test_keys_are_deterministic_across_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost executor")

    keyed_df = assign_surrogate_keys(
        spark.range(20_000).selectExpr("-id AS id"), "key", ["id"]
    )
    assert collect_sorted(keyed_df.mapInArrow(fail_first_attempt, keyed_df.schema)) == [
        (key, key - 20_000) for key in range(1, 20_001)
    ]


@pytest.mark.parametrize(
    "name", ["quarantine_replay", "rejection_impact", "full_refresh_restart"]
)
def test_refresh_assigns_fact_keys_with_more_slices_than_cores(
    spark, samples, monkeypatch, name
):
    slice_counts = []
    original_distribute = Slices.distribute

    def distribute_spy(slices: Slices, labelled_df: DataFrame) -> DataFrame:
        if slices.key.names[0] in ("rental_id", "payment_id"):
            slice_counts.append(slices.count)
        return original_distribute(slices, labelled_df)

    monkeypatch.setattr("starloom.operators.slices._GROWTH_PER_SLICE", 10)
    monkeypatch.setattr(Slices, "distribute", distribute_spy)
    JOBS[name](spark, str(samples / "sf0.001"))
    assert min(slice_counts) > spark.sparkContext.defaultParallelism


def join_partition_counts(plan: str, join_key: str) -> list[int]:
    return [
        int(count)
        for count in re.findall(
            rf"hashpartitioning\({join_key}#[^)]*, (\d+)\), REPARTITION_BY_NUM", plan
        )
    ]
