"""Idempotent Parquet sinks: replaying a micro-batch after a restart does not create duplicates."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayscore.operators.copies import get_latest_records
from stayscore.session import create_local_df
from stayscore.sources.storage import (
    FolderTracker,
    exists,
    list_folder,
    read_if_present,
    size_in_bytes,
    write_table,
)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch ID. A replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partition."""
        write_table(batch_df, self.path, f"batch={batch_id}")

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return read_if_present(self.spark, self.path, self.schema).select(
            *self.schema.names
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps, for each key, the upserted row with the highest ``order`` values.

    Rewriting the table on every batch would get more expensive as the stream runs. Instead, batches are written as
    deltas and compacted into a new snapshot only when the deltas reach the size of the last snapshot or would exceed
    ``max_changes`` in number. The inputs of the latest snapshot are retained for batch replay and in-flight readers.
    Older directories are deleted if this run created them; those from earlier runs are ignored but not deleted.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: list[str]
    order: list[str]
    max_changes: int = 100
    _folders: FolderTracker = field(
        default_factory=FolderTracker, init=False, repr=False, compare=False
    )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table."""
        prior_paths = self._parts(before=batch_id)
        sizes = [size_in_bytes(self.spark, path) for path in prior_paths]
        if (
            prior_paths
            and sum(sizes[1:]) < sizes[0]
            and len(prior_paths) <= self.max_changes
        ):
            part_type, output_df = "changes", batch_df
        else:
            part_type = "snapshot"
            output_df = batch_df.unionByName(self._read(prior_paths))
        name = f"{batch_id:012d}-{part_type}"
        self._folders.make(self.spark, f"{self.path}/{name}")
        write_table(
            get_latest_records(output_df, self.keys, self.order), self.path, name
        )
        if part_type == "snapshot":
            self._folders.keep_only([*prior_paths, f"{self.path}/{name}"])

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        paths = self._parts()
        df = self._read(paths)
        return get_latest_records(df, self.keys, self.order) if len(paths) > 1 else df

    def _parts(self, before: float = float("inf")) -> list[str]:
        """Return the paths of the latest committed snapshot and the committed deltas that follow it."""
        paths = []
        for name in reversed(list_folder(self.spark, self.path)):
            batch_id, part_type = name.split("-")
            if int(batch_id) < before and exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                paths.insert(0, f"{self.path}/{name}")
                if part_type == "snapshot":
                    break
        return paths

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
