"""The run store: Parquet tables of experiments, runs, parameters, metrics and trees, plus per-run artifacts."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stayscore.operators.running_totals import positions
from stayscore.operators.runs import METRIC_KEYS
from stayscore.session import run_in_parallel, create_local_df
from stayscore.sources.storage import exists, read_if_present, run_folder_name
from stayscore.sources.tables import TABLES, to_ddl, table_path

log = logging.getLogger(__name__)

# The input tables, plus run start records and the runs whose model is saved as a directory, not in ``model_trees``.
_STORE_TABLES = TABLES | {
    "started_runs": TABLES["model_runs"],
    "saved_models": {"run_id": "string"},
}


@dataclass(frozen=True)
class RunStore:
    """An experiment tracking store under ``root``. Tables are append-only and assume a single writer."""

    spark: SparkSession
    root: str

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, root: str, tables: Iterable[str]
    ) -> RunStore:
        """Create a writable store from selected tables of a read-only one. Tables already copied are reused."""
        source = cls(spark, data_dir)
        target = cls(spark, root)
        missing_tables = [
            name for name in tables if not target.table(name).inputFiles()
        ]
        run_in_parallel(
            spark,
            [
                partial(target.append, name, source.table(name))
                for name in missing_tables
            ],
        )
        return target

    def table(self, name: str) -> DataFrame:
        """Read a snapshot of a table; later appends are not visible in the result."""
        df = read_if_present(
            self.spark, table_path(self.root, name), to_ddl(_STORE_TABLES[name])
        )
        if name == "model_runs" and exists(
            self.spark, table_path(self.root, "started_runs")
        ):
            return df.union(self.table("started_runs").join(df, "run_id", "left_anti"))
        return df

    def runs_with_models(self) -> DataFrame:
        """Return the ``run_id`` of every run with a saved model in either format. May contain duplicates."""
        return (
            self.table("model_trees").select("run_id").union(self.table("saved_models"))
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Cast rows to the table's schema and append them."""
        casts = (
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in _STORE_TABLES[name].items()
        )
        df.selectExpr(*casts).write.mode("append").parquet(table_path(self.root, name))

    def folder_of(self, run_id: str) -> str:
        """Return the artifact directory for a run's model and report tables."""
        return f"{self.root}/artifacts/{run_folder_name(run_id)}"

    def ensure_experiments(self, names_df: DataFrame) -> None:
        """Create an experiment for each new ``experiment_name``, with IDs above the current maximum.

        The call is idempotent, so it is safe to retry after an interruption at any point.
        """
        existing_df = self.table("experiments")
        missing_df = (
            names_df.select("experiment_name")
            .distinct()
            .join(existing_df, "experiment_name", "left_anti")
        )
        max_id = existing_df.selectExpr("coalesce(max(experiment_id), 0)").first()[0]
        new_df = positions(missing_df, [], ["experiment_name"], "place").withColumns(
            {
                "experiment_id": col("place") + max_id,
                "created_at": timestamp_literal(utc_now()),
            }
        )
        self.append("experiments", new_df)

    def experiment_id(self, name: str) -> int:
        """Return the ID of the experiment with this exact name, creating the experiment if needed."""

        def find_experiment() -> list:
            return (
                self.table("experiments").where(col("experiment_name") == name).take(1)
            )

        matches = find_experiment()
        if not matches:
            self.ensure_experiments(
                create_local_df(self.spark, [(name,)], "experiment_name string")
            )
            matches = find_experiment()
        return matches[0].experiment_id

    @contextmanager
    def new_run(self, experiment: str, run_name: str) -> Iterator[str]:
        """Start a run and yield its ID. It is recorded as RUNNING on entry and as FINISHED or FAILED on exit."""
        experiment_id = self.experiment_id(experiment)
        run_id = f"r-{uuid.uuid4().hex}"
        start_time = utc_now()
        status = "FAILED"
        self._append_rows(
            "started_runs",
            [(run_id, experiment_id, run_name, "RUNNING", "active", start_time, None)],
        )
        try:
            yield run_id
            status = "FINISHED"
        finally:
            self._append_rows(
                "model_runs",
                [
                    (
                        run_id,
                        experiment_id,
                        run_name,
                        status,
                        "active",
                        start_time,
                        utc_now(),
                    )
                ],
            )
            log.info("Run %s of experiment %s: %s", run_id, experiment, status)

    def log_saved_model(self, run_id: str) -> None:
        """Record that the run's artifact directory contains a model."""
        self._append_rows("saved_models", [(run_id,)])

    def log_params(self, run_id: str, params: Mapping[str, Any]) -> None:
        """Record a run's parameters, serializing non-string values as JSON."""
        serialized = {
            name: value if isinstance(value, str) else json.dumps(value)
            for name, value in params.items()
        }
        self._append_rows(
            "run_params", [(run_id, name, text) for name, text in serialized.items()]
        )

    def log_metrics(self, metrics_df: DataFrame, run_id: str | None = None) -> datetime:
        """Append one ``metric_value`` per ``run_id`` and ``metric_name``, and return their ``logged_at`` timestamp.

        Each entry gets its metric's next step, so it becomes the current value and history is preserved.
        If all entries belong to one run, pass ``run_id`` to avoid reading the history of other runs.
        """
        logged_at = utc_now()
        history = self.table("run_metrics")
        if run_id is not None:
            history = history.where(col("run_id") == run_id)
        last_steps = history.groupBy(*METRIC_KEYS).agg(expr("max(step) AS step"))
        metadata_columns = {
            "step": expr("coalesce(step + 1, 0)"),
            "logged_at": timestamp_literal(logged_at),
        }
        self.append(
            "run_metrics",
            metrics_df.join(last_steps, METRIC_KEYS, "left").withColumns(
                metadata_columns
            ),
        )
        return logged_at

    def _append_rows(self, name: str, rows: list[tuple]) -> None:
        self.append(
            name,
            create_local_df(self.spark, rows, to_ddl(_STORE_TABLES[name])).coalesce(1),
        )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the store."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal, which is independent of the session time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")
