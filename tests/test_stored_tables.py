"""Tests for stored tables with atomic batch commits and their underlying scratch folders."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StringType

from starloom.operators.spec import Field, TableSpec
from starloom.plans.scratch import IterationCheckpointer, scratch_folder
from starloom.sources.files import ConcurrentWriteError, Location
from starloom.sources.stores import (
    FolderStore,
    append_rows,
    create_tables,
    read_key_map,
)
from starloom.sources.tables import KeyedTable, PartitionedTable, StoredTable
from tests.comparison import sort_rows, collect_sorted

NOTES = TableSpec(
    "notes",
    (Field("key", LongType()), Field("id", LongType()), Field("text", StringType())),
)


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(2))
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('broken row'), id) AS id"
    )
    with pytest.raises(Exception, match="broken row"):
        StoredTable(spark, str(tmp_path)).replace(failing_df)
    assert collect_sorted(StoredTable(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    snapshot_df = table.read()
    old_folders = table.folders
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    assert table.unused_folders() == old_folders


def test_staged_rows_are_not_visible_to_readers(spark, tmp_path):
    StoredTable(spark, str(tmp_path), "id long").stage(spark.range(2))
    assert StoredTable(spark, str(tmp_path), "id long").read().isEmpty()


def test_out_of_order_batch_ids_are_tracked(spark, tmp_path):
    for batch_id in (5, 2, 4):
        StoredTable(spark, str(tmp_path)).append(spark.range(1), batch_id)
    table = StoredTable(spark, str(tmp_path))
    assert [batch_id for batch_id in range(8) if table.has_batch(batch_id)] == [2, 4, 5]
    with pytest.raises(ValueError, match="batch 4 is already"):
        table.append(spark.range(1), 4)


def test_append_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(TypeError, match="id:bigint"):
        StoredTable(spark, str(tmp_path), "id long").append(
            spark.range(1).selectExpr("string(id) AS id")
        )


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert StoredTable(spark, str(tmp_path)).read().count() == 1


@pytest.mark.parametrize(
    "change_share", [0, 1_000], ids=["folded into the base", "merged beside the base"]
)
def test_upserts_match_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch, change_share
):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_FOLDERS", 2)
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_SHARE", change_share)
    rng, expected = random.Random(0), {}
    for batch_id in range(7):
        updates = {
            key: rng.choice([batch_id, None])
            for key in rng.sample([None, *range(7)], 3)
        }
        table = KeyedTable(spark, str(tmp_path), ["id"])
        table.upsert(
            spark.createDataFrame(updates.items(), "id int, value int"), batch_id
        )
        expected |= updates
        assert collect_sorted(table.read()) == sort_rows(expected.items())
        assert len(table.folders) <= 3
    for lookup_keys in ([None, 3, 3], [2, 5, 99], []):
        keys_df = spark.createDataFrame([(key,) for key in lookup_keys], "id int")
        assert collect_sorted(table.rows_for(keys_df)) == sort_rows(
            item for item in expected.items() if item[0] in lookup_keys
        )
    assert table.has_batch(0)


def test_appends_are_compacted_and_read_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Location, "names", None)
    for batch_id in range(50):
        StoredTable(spark, str(tmp_path), order_by=["id"]).append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    table = StoredTable(spark, str(tmp_path))
    assert len(table.folders) == 6 + 2 and all(map(table.has_batch, range(50)))
    assert collect_sorted(table.read()) == [(i,) for i in range(50)]


def test_checkpointer_keeps_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    first_file = Location(spark, first_df.inputFiles()[0])
    assert (
        collect_sorted(checkpointer.advance(first_df.selectExpr("id + 1")))
        == [(1,), (2,), (3,)]
        and not first_file.exists()
    )


def test_replace_partition_leaves_other_partitions_untouched(spark, tmp_path):
    def get_file_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for folder in table.folders
            for file in Path(folder).glob("*.parquet")
        }

    table = PartitionedTable(spark, str(tmp_path), "tens", expr("id div 10"))
    table.replace(spark.range(0, 30, 5))
    other_partition_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes().items()
        if file.parent.name != "tens=1"
    }

    table.replace_partition(1, spark.range(18, 23))
    assert collect_sorted(table.read()) == [(0,), (5,), (18,), (19,), (20,), (25,)]
    assert collect_sorted(table.read_partition(1)) == [(18,), (19,)]
    table.replace_partition(1, spark.range(0))
    assert get_file_mtimes() == other_partition_mtimes


def test_append_matches_columns_by_name_and_continues_key_sequence(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    create_tables(store, [NOTES])
    append_rows(
        store, NOTES, spark.createDataFrame([(9, "b"), (7, "a")], "id int, text string")
    )
    create_tables(store, [NOTES])
    append_rows(
        store,
        NOTES,
        spark.createDataFrame([("a", 7), (None, 1)], "text string, id long"),
    )
    append_rows(
        store,
        NOTES,
        spark.createDataFrame([("z", 0, 50)], "text string, id long, key long"),
    )
    assert collect_sorted(store.read("notes")) == [
        (1, 7, "a"),
        (2, 9, "b"),
        (3, 1, None),
        (4, 7, "a"),
        (50, 0, "z"),
    ]
    assert read_key_map(store, NOTES).columns == ["key", "id"]


def test_plain_datasets_are_read_only(spark, empty_source):
    with pytest.raises(PermissionError):
        FolderStore(spark, empty_source).replace("rentals", spark.range(1))


def test_scratch_folders_are_under_checkpoint_dir(spark):
    folders = {scratch_folder(spark, "test") for _ in range(2)}
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert len(folders) == 2 and all(
        folder.startswith(checkpoint_dir) for folder in folders
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=mock_context), "test")
