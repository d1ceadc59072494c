"""Queries that read and update the run store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stayscore import hr
from stayscore.functions.labels import predict_at_cutoff
from stayscore.operators import evaluation, runs
from stayscore.plans.evaluate import TEST_PREFIX
from stayscore.session import resolve_output_folder
from stayscore.sources.run_store import RunStore, timestamp_literal
from stayscore.sources.storage import require_path
from stayscore.sources.tables import read_table


def run_report(
    spark: SparkSession,
    data_dir: str,
    experiment: str | None = None,
    uri: str | None = None,
) -> DataFrame:
    """Return configured parameters and latest metrics of active runs, filtered by ``experiment`` or ``uri`` if set."""
    store = RunStore(spark, require_path(spark, data_dir))
    experiments_df = store.table("experiments")
    tables = [store.table(name) for name in ("model_runs", "run_params", "run_metrics")]
    if experiment is not None:
        experiments_df = experiments_df.where(col("experiment_name") == experiment)
    if uri is not None:
        tables = [table.where(col("run_id") == runs.run_id_of(uri)) for table in tables]
    model_runs_df, params_df, metrics_df = tables
    return runs.run_report(
        runs.active_runs(model_runs_df, experiments_df), params_df, metrics_df
    )


def list_model_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each experiment's model URIs and F1 scores, newest first, and flag the best model."""
    store = RunStore(spark, require_path(spark, data_dir))
    active_runs_df = runs.active_runs(
        store.table("model_runs"), store.table("experiments")
    )
    return runs.list_models(active_runs_df, store.table("run_metrics"))


def resolve_model_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the model URI of each evaluation and scoring job call, and resolve its run and experiment."""
    store = RunStore(spark, require_path(spark, data_dir))
    calls_df = (
        read_table(spark, data_dir, "job_calls")
        .where("job_name IN ('evaluate', 'score')")
        .select("call_id", "model_uri")
    )
    lookup_tables = (
        store.table("model_runs"),
        store.table("experiments"),
        store.runs_with_models(),
    )
    resolved_df = runs.resolve_model_uris(calls_df, *lookup_tables)
    return resolved_df.select("call_id", "run_id", "status", "experiment_name")


def get_or_create_experiments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create missing experiments requested by training calls in a copy of the store, and return all experiments."""
    store = RunStore.copy_of(
        spark, data_dir, resolve_output_folder(spark, "store", output), ["experiments"]
    )
    existing_df = read_table(spark, data_dir, "experiments").selectExpr(
        "experiment_name", "experiment_id AS existing_id"
    )
    requested_df = (
        read_table(spark, data_dir, "job_calls")
        .where("job_name = 'train' AND experiment_name != ''")
        .groupBy("experiment_name")
        .agg(expr("count(*) AS n_calls"))
    )
    store.ensure_experiments(requested_df)
    return (
        store.table("experiments")
        .join(existing_df, "experiment_name", "left")
        .join(requested_df, "experiment_name", "left")
        .selectExpr(
            "experiment_name",
            "experiment_id",
            "existing_id",
            "existing_id IS NULL AS created",
            "coalesce(n_calls, 0) AS n_calls",
        )
    )


def log_test_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log test metrics for all known runs to a copy of the store, and return its latest metrics."""
    store = RunStore.copy_of(
        spark, data_dir, resolve_output_folder(spark, "store", output), ["run_metrics"]
    )
    scores_df = evaluation.filter_valid_scores(
        read_table(spark, data_dir, "holdout_scores")
    ).where("dataset = 'test'")
    summary_df = evaluation.summarise_scores(
        scores_df, ["run_id"], predict_at_cutoff(hr.TEST_CUTOFF)
    )
    matched_df = summary_df.join(
        read_table(spark, data_dir, "model_runs"), "run_id", "left_semi"
    )
    entries_df = evaluation.to_metric_entries(
        evaluation.standard_metrics(matched_df, ["run_id"]), TEST_PREFIX
    )
    is_new = col("logged_at") == timestamp_literal(store.log_metrics(entries_df))
    current_metrics_df = runs.current_metrics(store.table("run_metrics"))
    return current_metrics_df.select(
        *runs.METRIC_KEYS, "metric_value", is_new.alias("is_new")
    )
