"""Parquet tables with atomic, exactly-once batch commits that never delete files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starloom.operators.aggregates import summarize
from starloom.operators.key_filters import semi_join, anti_join
from starloom.operators.keys import get_max_key
from starloom.operators.projection import empty_dataframe, union_by_name
from starloom.operators.ranking import latest_per_key
from starloom.plans.scratch import materialized
from starloom.sources.files import CommitLog, Location, Record

_DATA_PREFIX = "rows-"
_VERSION = "_version"


class StagedWrite(NamedTuple):
    """Rows that have been written but not yet committed to their table."""

    folder: str
    rows: DataFrame


class StoredTable:
    """A table backed by a list of Parquet folders. Reads return snapshots that stay valid after later commits.

    A write may include a ``batch_id``, which is committed atomically with the rows. After a restart, a job
    can check ``has_batch`` to avoid applying a batch twice.

    Appended folders are compacted in tiers, ``FOLDERS_PER_TIER`` at a time, so both the folder count and write
    amplification grow logarithmically with the number of appends.
    """

    FOLDERS_PER_TIER = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        identity: str | None = None,
        order_by: Sequence[str] = (),
    ) -> None:
        """Open the table at its latest version.

        ``schema`` is the schema of the empty table before the first write. ``identity`` names a surrogate key
        whose maximum value is recorded with every commit, so ``next_key`` needs no scan. Compacted files are
        range-partitioned by ``order_by``, so a lookup on its first column skips most of them.
        """
        self.spark = spark
        self._identity = identity
        self._order_by = list(order_by)
        self._root = Location(spark, path)
        self._log = CommitLog(self._root)
        self._state = {
            "folders": [],
            "tiers": {},
            "batches": [],
            "progress": {},
            **self._log.latest(),
        }
        self._declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._state["version"] > 0

    @property
    def schema(self) -> StructType | None:
        """The committed schema, or the declared schema before the first commit."""
        return (
            StructType.fromJson(self._state["schema"])
            if self.exists
            else self._declared
        )

    @property
    def folders(self) -> list[str]:
        """The paths of the active data folders, oldest first."""
        return [(self._root / folder).path for folder in self._state["folders"]]

    @property
    def progress(self) -> Record:
        """Progress metadata that writers record with their commits, such as source offsets."""
        return self._state["progress"]

    @property
    def next_key(self) -> int:
        """The next available value of the ``identity`` column."""
        return self.progress.get("highest_key", 0) + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given batch has already been committed."""
        return any(start <= batch_id <= end for start, end in self._state["batches"])

    def unused_folders(self) -> list[str]:
        """Return the paths of replaced or orphaned data folders, for a retention policy to remove."""
        referenced = {folder.split("/")[0] for folder in self._state["folders"]}
        return [
            (self._root / name).path
            for name in self._root.names(f"{_DATA_PREFIX}*")
            if name not in referenced
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self._state["folders"])

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists:
            self._commit([], self._declared)

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Write rows without committing them. Columns are matched to the table schema by name."""
        return self._write(self._aligned(rows))

    def append(
        self,
        rows: DataFrame | StagedWrite,
        batch_id: int | None = None,
        **progress: Any,
    ) -> None:
        """Append rows without deduplication."""
        staged = rows if isinstance(rows, StagedWrite) else self.stage(rows)
        self._commit_rows(self._state["folders"], staged, batch_id, progress)
        self._tidy()

    def replace(
        self,
        rows: DataFrame | StagedWrite,
        batch_id: int | None = None,
        **progress: Any,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        staged = rows if isinstance(rows, StagedWrite) else self._write(rows)
        self._commit_rows([], staged, batch_id, progress)

    def _commit_rows(
        self,
        retained_folders: Sequence[str],
        staged: StagedWrite,
        batch_id: int | None,
        progress: Record,
    ) -> None:
        if self._identity is not None:
            progress = {
                **progress,
                "highest_key": max(
                    self.next_key - 1, get_max_key(staged.rows, self._identity)
                ),
            }
        self._commit(
            [*retained_folders, *self._parts(staged.folder)],
            staged.rows.schema,
            batch_id,
            progress,
        )

    def _tidy(self) -> None:
        """Compact the latest folder's tier into the next tier, repeating while that tier is also full."""
        while True:
            folders, tiers = self._state["folders"], self._state["tiers"]
            tier = tiers.get(folders[-1], 0)
            tier_folders = [
                folder for folder in folders if tiers.get(folder, 0) == tier
            ]
            if len(tier_folders) < self.FOLDERS_PER_TIER:
                return
            compacted_folder = self._write(
                self._arranged(self._scan(tier_folders))
            ).folder
            retained_folders = [
                folder for folder in folders if folder not in tier_folders
            ]
            self._commit(
                [*retained_folders, compacted_folder],
                self.schema,
                tiers={compacted_folder: tier + 1},
            )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        if not self._order_by:
            return rows.hint("rebalance")
        return rows.repartitionByRange(*self._order_by).sortWithinPartitions(
            *self._order_by
        )

    def _parts(self, folder: str) -> list[str]:
        return [folder]

    def _aligned(self, rows: DataFrame) -> DataFrame:
        schema = self.schema
        if schema is None:
            return rows
        aligned = rows.select(*schema.names)
        if aligned.schema.simpleString() != schema.simpleString():
            raise TypeError(
                f"{self._root.path} holds {schema.simpleString()}, not {aligned.schema.simpleString()}"
            )
        return aligned

    def _write(self, rows: DataFrame) -> StagedWrite:
        folder = f"{_DATA_PREFIX}{uuid.uuid4().hex}"
        self._writer(rows).parquet((self._root / folder).path)
        return StagedWrite(folder, self._scan(self._parts(folder), rows.schema))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _scan(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self._root.path}")
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *((self._root / folder).path for folder in folders)
        )

    def _commit(
        self,
        folders: Sequence[str],
        schema: StructType,
        batch_id: int | None = None,
        progress: Record | None = None,
        tiers: Record | None = None,
    ) -> None:
        if batch_id is not None and self.has_batch(batch_id):
            raise ValueError(f"batch {batch_id} is already part of {self._root.path}")
        tiers = {**self._state["tiers"], **(tiers or {})}
        self._state = self._log.commit(
            self._state,
            folders=list(folders),
            tiers={folder: tiers[folder] for folder in folders if folder in tiers},
            schema=schema.jsonValue(),
            batches=(
                self._state["batches"]
                if batch_id is None
                else _add_to_ranges(self._state["batches"], batch_id)
            ),
            progress={**self.progress, **(progress or {})},
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    The first folder is the base. Later folders hold changes, which supersede earlier rows with the
    same key. When there are too many change folders they are compacted together or, if they are large,
    merged into the base.
    """

    MAX_CHANGE_FOLDERS = 16
    MAX_CHANGE_SHARE = 0.25

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
        identity: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, identity, order_by=key)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        base_folders = self._state["folders"][:1]
        change_folders = self._state["folders"][1:]
        if not change_folders:
            return self._scan(base_folders)
        unchanged = anti_join(
            self._scan(base_folders), self._scan(change_folders), self.key
        )
        return unchanged.unionByName(self._newest(self._versions(change_folders)))

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the latest stored row for each key in ``keys``."""
        folders = self._state["folders"]
        if not folders:
            return self.read()
        matched = semi_join(self._versions(folders), keys, self.key)
        return self._newest(matched) if len(folders) > 1 else matched.drop(_VERSION)

    def upsert(
        self,
        rows: DataFrame | StagedWrite,
        batch_id: int | None = None,
        **progress: Any,
    ) -> None:
        """Insert ``rows``, replacing existing rows with the same key. Keys must be unique within ``rows``."""
        self.append(rows, batch_id, **progress)

    def combined(
        self, rows: DataFrame, keys: DataFrame | None = None, **aggregates: Column
    ) -> DataFrame:
        """Compute ``aggregates`` per key over ``rows`` and the matching stored rows, ready to upsert.

        If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``keys``.
        """
        existing = self.rows_for(rows if keys is None else keys)
        return summarize(union_by_name([existing, rows]), self.key, **aggregates)

    def accumulate(
        self, subtotals: DataFrame, batch_id: int, **aggregates: Column
    ) -> None:
        """Merge a batch's ``subtotals`` (one row per key) into the stored totals."""
        if not self.exists:
            self.upsert(subtotals, batch_id)
            return
        with materialized(subtotals) as rows:
            self.upsert(self.combined(rows, **aggregates), batch_id)

    def _tidy(self) -> None:
        base_folder, *change_folders = self._state["folders"]
        if len(change_folders) <= self.MAX_CHANGE_FOLDERS:
            return
        sizes = [(self._root / folder).size() for folder in change_folders]
        if sum(sizes) > self.MAX_CHANGE_SHARE * (self._root / base_folder).size():
            self.replace(self._arranged(self.read()))
            return
        # Skip leading folders that are larger than all later ones combined, to avoid repeatedly rewriting old changes.
        start = next(
            (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted = self.stage(
            self._arranged(self._newest(self._versions(change_folders[start:])))
        )
        self._commit(
            [base_folder, *change_folders[:start], compacted.folder], self.schema
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.withColumn(_VERSION, lit(self._state["version"])).write

    def _versions(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders, self.schema.add(_VERSION, "integer"))

    def _newest(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.key, [_VERSION]).drop(_VERSION)


class PartitionedTable(StoredTable):
    """A table partitioned by an expression, where each partition can be read or overwritten independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        value: Column,
        regroup: bool = True,
    ) -> None:
        """Open a table partitioned by ``value`` (a number, date or simple string) into ``name=value`` folders.

        With ``regroup``, rows are rebalanced so a large partition is written by many tasks and a small one by one task.
        """
        super().__init__(spark, path)
        self._name = name
        self._value = value
        self._regroup = regroup

    def replace_partition(self, value: Any, rows: DataFrame) -> None:
        """Overwrite one partition with the ``rows`` that belong to it, leaving other partitions untouched."""
        staged = self.stage(rows.filter(self._value == str(value)))
        replaced = self._folders_of(value)
        self._commit_rows(
            [folder for folder in self._state["folders"] if folder not in replaced],
            staged,
            None,
            {},
        )

    def read_partition(self, value: Any) -> DataFrame:
        """Read one partition without listing or scanning the others."""
        return self._scan(self._folders_of(value))

    def _tidy(self) -> None:
        """Skip compaction, since partitions are only rewritten on request."""

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        output_df = rows.withColumn(self._name, self._value)
        return (
            output_df.hint("rebalance", self._name) if self._regroup else output_df
        ).write.partitionBy(self._name)

    def _parts(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in (self._root / folder).names(f"{self._name}=*")
        ]

    def _folders_of(self, value: Any) -> list[str]:
        return [
            folder
            for folder in self._state["folders"]
            if folder.endswith(f"/{self._name}={value}")
        ]


def _add_to_ranges(ranges: Sequence[Sequence[int]], number: int) -> list[list[int]]:
    """Add a number to inclusive ranges, merging adjacent ones so the list stays small for long-running streams."""
    merged: list[list[int]] = []
    for start, end in sorted([*map(list, ranges), [number, number]]):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
