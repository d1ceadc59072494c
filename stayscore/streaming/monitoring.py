"""Streaming jobs that keep the run store's metrics up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayscore.functions.labels import predict_at_cutoff
from stayscore.functions.metrics import ACCURACY, BALANCED_ACCURACY, CONFUSION_COUNTS
from stayscore.hr import TEST_CUTOFF
from stayscore.operators.evaluation import confusion_counts, filter_valid_scores
from stayscore.operators.runs import METRIC_KEYS, METRIC_ORDER, metric_log
from stayscore.streaming.job import StreamJob, upsert_job


def running_confusion(
    scores: DataFrame, folder: str, cutoff: float = TEST_CUTOFF
) -> StreamJob:
    """Maintain confusion counts, accuracy and balanced accuracy per run and dataset as labelled scores arrive."""
    keys = ["run_id", "dataset"]
    counts_df = confusion_counts(
        filter_valid_scores(scores), keys, predict_at_cutoff(cutoff)
    )
    metrics_df = counts_df.selectExpr(
        "*", f"{ACCURACY} AS accuracy", f"{BALANCED_ACCURACY} AS balanced_accuracy"
    )
    # Counts increase monotonically, so the row with the highest counts is the latest for its key.
    return upsert_job(metrics_df, folder, keys, list(CONFUSION_COUNTS))


def current_run_metrics(metrics: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest log entry for each run and metric, regardless of arrival order."""
    return upsert_job(metric_log(metrics), folder, METRIC_KEYS, METRIC_ORDER)
