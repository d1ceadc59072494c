"""Spark session setup and execution helpers."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

MAX_CONCURRENT_ACTIONS = 12


def get_session(app_name: str = "stayscore") -> SparkSession:
    """Return the active session or create one. Master, memory and directory settings come from ``spark-submit``."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="stayscore-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch folder without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Create a folder that is deleted on application exit and return a path inside it for an intermediate result."""
    folder = new_work_folder(spark, "scratch")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return f"{folder}/{name}"


def resolve_output_folder(spark: SparkSession, name: str, output: str | None) -> str:
    """Log and return a query's output folder: ``output`` if given, otherwise a path from ``new_work_folder``."""
    folder = output.rstrip("/") if output else new_work_folder(spark, name)
    log.info("Output (%s) goes to %s", name, folder)
    return folder


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as temporary Parquet and read it back.

    Like ``truncate_lineage``, but Parquet is compact, supports column pruning and gives the planner size statistics.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, name: str, **metric_exprs: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` with ``store``, computing the row count (``rows``) and SQL aggregates in the same pass.

    Null aggregates are returned as 0.
    """
    observation = Observation()
    aggregates = [
        F.expr(expr).alias(metric)
        for metric, expr in {"rows": "count(*)", **metric_exprs}.items()
    ]
    materialized_df = store(df.observe(observation, *aggregates), name)
    return materialized_df, {
        metric: value or 0 for metric, value in observation.get.items()
    }


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism so that expensive per-row work uses every core.

    Streams and inputs that already have enough partitions are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
