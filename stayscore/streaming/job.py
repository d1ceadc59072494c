"""Read input tables as streams and write streams to table sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayscore.session import cached, run_in_parallel, is_local
from stayscore.sources.storage import require_path
from stayscore.sources.tables import TABLES, to_ddl, table_path
from stayscore.streaming.sinks import AppendTable, KeyedTable

FILES_PER_BATCH = 1_000

# Late data is always accepted, so state is never evicted. RocksDB lets it grow beyond the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = Lock()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    parent, _, basename = require_path(spark, table_path(data_dir, name)).rpartition(
        "/"
    )
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A plain path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{parent}/{{{basename}}}")


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: ``store`` writes each micro-batch of ``rows``, and ``result`` reads the current output.

    Checkpoints are kept under ``folder``. On restart, Spark replays at most the last micro-batch, with the same
    batch ID and rows, and writing a batch is idempotent.
    """

    rows: DataFrame
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    folder: str

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start or resume the query. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        spark = self.rows.sparkSession
        writer = self.rows.writeStream.outputMode("update").foreachBatch(self.store)
        writer = writer.trigger(**trigger_options) if trigger_options else writer
        defaults = _STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(_state_partitions(spark))
        }
        # A query copies the session config at startup, so the defaults only need to be set until it has started.
        with _START_LOCK:
            unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
            try:
                for key in unset_keys:
                    spark.conf.set(key, defaults[key])
                return writer.option(
                    "checkpointLocation", f"{self.folder}/progress"
                ).start()
            finally:
                for key in unset_keys:
                    spark.conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def append_job(
    stream_df: DataFrame,
    folder: str,
    transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
    build_result: Callable[..., DataFrame],
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamJob:
    """Build a job that appends each micro-batch to tables in ``folder``, using one transform per table name.

    ``preprocess`` is applied to the batch before all transforms. ``build_result`` receives the tables in order.
    """
    spark = stream_df.sparkSession
    preprocessed_df = preprocess(stream_df)
    sinks = [
        (AppendTable(spark, f"{folder}/{name}", fn(preprocessed_df).schema), fn)
        for name, fn in transforms.items()
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        cache_context = cached if len(sinks) > 1 else nullcontext
        with cache_context(preprocess(batch_df)) as shared_df:
            run_in_parallel(
                spark,
                [partial(table.append, fn(shared_df), batch_id) for table, fn in sinks],
            )

    return StreamJob(
        stream_df,
        write_batch,
        lambda: build_result(*(table.read() for table, _ in sinks)),
        folder,
    )


def upsert_job(
    stream_df: DataFrame, folder: str, keys: list[str], order_by: list[str]
) -> StreamJob:
    """Build a job that upserts into ``<folder>/table``, keeping each key's row with the highest ``order_by`` values."""
    table = KeyedTable(
        stream_df.sparkSession, f"{folder}/table", stream_df.schema, keys, order_by
    )
    return StreamJob(stream_df, table.upsert, table.read, folder)


def _state_partitions(spark: SparkSession) -> int:
    """Use one partition per core. The checkpoint fixes the count, so clusters get at least 200 to allow scaling up."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores if is_local(spark) else max(num_cores, 200)
