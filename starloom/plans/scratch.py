"""Materialize intermediate results to shared storage, where they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import Location, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``, which lasts until the application exits."""
    return _get_checkpoint_dir(spark).temporary_child(f"starloom-{purpose}").path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that it is computed only once.

    Unlike a checkpoint, the copy is columnar and provides size statistics, so downstream steps can prune
    columns and choose join strategies based on its actual size.
    """
    return _materialize_to_parquet(df, scratch_folder(df.sparkSession, "step"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on leaving the block, so long-running jobs do not accumulate them."""
    temp_dir = _get_checkpoint_dir(df.sparkSession).temporary_child("starloom-step")
    try:
        yield _materialize_to_parquet(df, temp_dir.path)
    finally:
        temp_dir.remove()


class IterationCheckpointer:
    """Checkpoints an iterative computation. Only the latest checkpoint is retained, until the application exits."""

    def __init__(self) -> None:
        self._latest: OwnedFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and delete the previous checkpoint, which must not be read again."""
        temp_dir = _get_checkpoint_dir(df.sparkSession).temporary_child("starloom-step")
        materialized_df = _materialize_to_parquet(df, temp_dir.path)
        if self._latest is not None:
            self._latest.remove()
        self._latest = temp_dir
        return materialized_df


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(f"{path}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")


def _get_checkpoint_dir(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(
            Location(spark, tempfile.gettempdir()).temporary_child("starloom").path
        )
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)
