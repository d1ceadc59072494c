"""Queries that evaluate past runs from their predicted probabilities on labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stayscore import hr
from stayscore.functions import metrics
from stayscore.functions.labels import predict_at_cutoff, predict_at_default_cutoff
from stayscore.operators import evaluation, thresholds
from stayscore.operators.runs import with_model_name
from stayscore.session import run_in_parallel, resolve_output_folder
from stayscore.sources.evaluation_json import read_evaluations, write_evaluations
from stayscore.sources.storage import add_date_suffix, write_table
from stayscore.sources.tables import read_table

_RUN_KEYS = ["run_id"]
_DATASET_KEYS = ["run_id", "dataset"]


def metrics_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: float = 0.5, output: str | None = None
) -> DataFrame:
    """Compute the six standard metrics per run and dataset. Writes them to a table suffixed with today's date."""
    summary = evaluation.summarise_scores(
        _read_scores(spark, data_dir), _DATASET_KEYS, predict_at_cutoff(cutoff)
    )
    folder = resolve_output_folder(spark, "metrics", output)
    return write_table(
        evaluation.standard_metrics(summary, _DATASET_KEYS),
        folder,
        add_date_suffix("metrics"),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's validation confusion counts and balanced accuracy at 100 thresholds."""
    return thresholds.threshold_sweep(
        _read_scores(spark, data_dir, "validation"), _RUN_KEYS
    )


def best_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best validation threshold and the standard metrics at that threshold."""
    scores = evaluation.materialize_score_counts(
        _read_scores(spark, data_dir, "validation"), _RUN_KEYS
    )
    auc_by_run = evaluation.summarise_scores(
        scores, _RUN_KEYS, predict_at_default_cutoff()
    ).select(*_RUN_KEYS, "roc_auc")
    summary = thresholds.best_thresholds(scores, _RUN_KEYS).join(auc_by_run, _RUN_KEYS)
    return evaluation.standard_metrics(summary, [*_RUN_KEYS, "threshold"]).drop(
        "n_rows"
    )


def validation_cutoff_on_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run's best validation cutoff on its test set."""
    best_cutoffs = thresholds.best_thresholds(
        _read_scores(spark, data_dir, "validation"), _RUN_KEYS
    ).selectExpr(
        *_RUN_KEYS,
        "threshold",
        f"{metrics.BALANCED_ACCURACY} AS validation_balanced_accuracy",
    )
    return thresholds.counts_at_thresholds(
        _read_scores(spark, data_dir, "test"), best_cutoffs, _RUN_KEYS
    ).selectExpr(
        *_RUN_KEYS,
        "threshold AS cutoff",
        "validation_balanced_accuracy",
        f"{metrics.BALANCED_ACCURACY} AS test_balanced_accuracy",
        *metrics.CONFUSION_COUNTS,
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all four confusion matrix cells for each run and dataset."""
    return evaluation.confusion_matrix(
        _default_confusion_counts(spark, data_dir), _DATASET_KEYS
    )


def class_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 for each run and dataset."""
    return evaluation.class_report(
        _default_confusion_counts(spark, data_dir), _DATASET_KEYS
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each run's train and validation ROC curves."""
    return evaluation.roc_points(
        _read_scores(spark, data_dir, "train", "validation"), _DATASET_KEYS
    )


def train_validation_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's exact train and validation ROC AUC. A large gap indicates overfitting."""
    datasets = ("train", "validation")
    summary = evaluation.summarise_scores(
        _read_scores(spark, data_dir, *datasets),
        _DATASET_KEYS,
        predict_at_default_cutoff(),
    )
    return summary.groupBy(*_RUN_KEYS).agg(
        *(
            expr(f"sum(IF(dataset = '{name}', {metrics.TOTAL_COUNT}, 0)) AS n_{name}")
            for name in datasets
        ),
        *(
            expr(f"max(IF(dataset = '{name}', roc_auc, NULL)) AS {name}_auc")
            for name in datasets
        ),
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC per run and dataset, binning the probabilities to avoid ranking them."""
    return evaluation.approx_roc_auc(_read_scores(spark, data_dir), _DATASET_KEYS)


def evaluation_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each run's evaluation as nested JSON and read it back. Also writes the row-level predictions."""
    scores = _read_scores(spark, data_dir)
    folder = resolve_output_folder(spark, "evaluation-export", output)
    predictions = scores.withColumn(
        hr.PREDICTION, predict_at_default_cutoff().cast("int")
    )
    run_in_parallel(
        spark,
        [
            lambda: write_evaluations(
                evaluation.summarise_scores(
                    scores, _DATASET_KEYS, predict_at_default_cutoff()
                ),
                folder,
            ),
            lambda: write_table(predictions, folder, "predictions"),
        ],
    )
    return read_evaluations(spark, folder)


def model_comparison_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the model family, ROC AUC and per-class metrics for each run's test set."""
    summary = evaluation.summarise_scores(
        _read_scores(spark, data_dir, "test"), _RUN_KEYS, predict_at_default_cutoff()
    )
    summary_with_model = with_model_name(
        summary, read_table(spark, data_dir, "run_params")
    )
    class_metrics = evaluation.class_metrics(
        summary_with_model, [*_RUN_KEYS, "model", "roc_auc"]
    )
    comparison = class_metrics.select(
        *_RUN_KEYS, "model", "class_label", "roc_auc", *metrics.CLASS_METRICS
    )
    return write_table(
        comparison, resolve_output_folder(spark, "comparison", output), "comparison"
    )


def _read_scores(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    scores = evaluation.filter_valid_scores(
        read_table(spark, data_dir, "holdout_scores")
    )
    return scores.where(col("dataset").isin(*datasets)) if datasets else scores


def _default_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(
        _read_scores(spark, data_dir), _DATASET_KEYS, predict_at_default_cutoff()
    )
