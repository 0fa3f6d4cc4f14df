"""Base class and shared helpers for streaming jobs.

Rows can arrive years late and none may be dropped, so no watermark could safely evict Spark's streaming state.
The jobs therefore keep their state in their output tables. Each micro-batch then runs as a regular batch query,
where adaptive query execution (AQE) still handles skewed keys; Spark disables AQE for stateful streams.

After a restart, Spark replays the last batch with the same batch ID. Every table commits that ID with its rows,
so the job writes only to tables that have not yet committed the batch, giving exactly-once semantics.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_file_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream with the given schema."""
    options = (
        {}
        if max_files_per_batch is None
        else {"maxFilesPerTrigger": max_files_per_batch}
    )
    return spark.readStream.schema(schema).options(**options).parquet(path)


class StreamJob(ABC):
    """Base class for jobs that maintain tables under ``target`` from a single stream."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.target = target

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start processing ``stream`` from the last checkpoint, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = stream.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.target}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
