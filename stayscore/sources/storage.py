"""Read and write job output on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial
from typing import Any, Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayscore.session import run_in_parallel, create_local_df

# Override cluster defaults so that overwrites replace the whole table and completed writes leave a ``_SUCCESS`` marker.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class JsonSerializable:
    """Mixin that saves a dataclass of fitted statistics as JSON, so it can be applied without the training data."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fields to ``path`` as JSON."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an instance written by ``save``."""
        return cls(**read_json(spark, path))


class FolderTracker:
    """Tracks the directories it creates, so that cleanup never deletes any others."""

    def __init__(self) -> None:
        self._made: dict[str, tuple[Any, Any]] = {}

    def make(self, spark: SparkSession, path: str) -> None:
        """Create and track a directory. Pre-existing directories are not tracked."""
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
            self._made[path] = fs, hadoop_path

    def keep_only(self, paths: Sequence[str]) -> None:
        """Delete all tracked directories except those in ``paths``."""
        for path in self._made.keys() - set(paths):
            fs, hadoop_path = self._made.pop(path)
            fs.delete(hadoop_path, True)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` in ``folder``, overwriting any existing one, and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several named tables in parallel with ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_in_parallel(
        spark, [partial(write_table, df, folder, name) for name, df in tables.items()]
    )
    return dict(zip(tables, written_dfs))


def write_csv(df: DataFrame, folder: str, name: str) -> None:
    """Write ``df`` as spreadsheet-compatible CSV to ``name`` in ``folder``."""
    df.write.mode("overwrite").csv(f"{folder}/{name}", header=True, escape='"')


def read_if_present(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_local_df(spark, [], schema)
    )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as fitted statistics, without triggering a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by ``write_json``."""
    fs, hadoop_path = _get_fs_and_path(spark, require_path(spark, path))
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def add_date_suffix(name: str) -> str:
    """Append the current UTC date to a table name."""
    return f"{name}_{datetime.now(UTC):%Y-%m-%d}"


def run_folder_name(run_id: str) -> str:
    """Return a run's directory name. The ID is URL-encoded to prevent path traversal."""
    return f"run_id={quote(run_id, safe='')}"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
