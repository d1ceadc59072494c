"""Queries that run each streaming job until all available input files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore import hr
from stayscore.operators.outliers import OutlierLimits
from stayscore.plans.saved_models import CURRENT_MODEL, SavedModel
from stayscore.session import resolve_output_folder
from stayscore.sources.run_store import RunStore
from stayscore.sources.tables import read_table
from stayscore.streaming import deliveries, monitoring, requests
from stayscore.streaming.job import read_stream


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    uri: str = CURRENT_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Return the latest attrition risk for each employee."""
    model = SavedModel.load(RunStore(spark, data_dir), uri)
    stream_df = read_stream(spark, data_dir, "scoring_rows")
    return requests.latest_risk(
        stream_df, model, resolve_output_folder(spark, "latest-risk", output)
    ).catch_up()


def stream_daily_prediction_counts(
    spark: SparkSession,
    data_dir: str,
    uri: str = CURRENT_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Return predicted class counts and mean attrition risk by day and department."""
    model = SavedModel.load(RunStore(spark, data_dir), uri)
    stream_df = read_stream(spark, data_dir, "scoring_rows")
    return requests.daily_counts(
        stream_df, model, resolve_output_folder(spark, "daily-counts", output)
    ).catch_up()


def stream_row_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each request against the cleaning rules, using outlier limits fitted on the raw employees table."""
    limits = OutlierLimits.fit(read_table(spark, data_dir, "employees"), hr.MEASURES)
    stream_df = read_stream(spark, data_dir, "scoring_rows")
    return requests.validation(
        stream_df, limits, resolve_output_folder(spark, "validation", output)
    ).catch_up()


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count valid lines, invalid lines and attrition cases in each export file."""
    stream_df = read_stream(spark, data_dir, "export_files")
    return deliveries.export_ingest(
        stream_df, resolve_output_folder(spark, "deliveries", output)
    ).catch_up()


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return cumulative confusion counts and accuracy metrics for each run and dataset."""
    stream_df = read_stream(spark, data_dir, "holdout_scores")
    return monitoring.running_confusion(
        stream_df, resolve_output_folder(spark, "confusion", output)
    ).catch_up()


def stream_current_run_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest value of each metric per run."""
    stream_df = read_stream(spark, data_dir, "run_metrics")
    return monitoring.current_run_metrics(
        stream_df, resolve_output_folder(spark, "run-metrics", output)
    ).catch_up()
