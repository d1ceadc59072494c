"""Reports over the run store tables.

These tables grow with the number of runs, so none has a broadcast hint. Logs are deduplicated to one row per
run and name before joining, and adaptive query execution picks each join strategy from runtime statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from stayscore.functions import sql
from stayscore.operators.copies import get_latest_records
from stayscore.operators.lookup import Lookup
from stayscore.operators.running_totals import positions
from stayscore.session import store

ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"
METRIC_KEYS = ["run_id", "metric_name"]
METRIC_ORDER = ["step", "logged_at", "metric_value"]


def model_uri(run_id: str) -> str:
    """Return the model URI for a run."""
    return f"runs:/{run_id}/model"


def run_id_of(uri: str) -> str:
    """Extract the run ID from a model URI: the path segment after the first slash."""
    if "/" not in uri:
        raise ValueError(f"Not a model URI of the form {model_uri('<run_id>')}: {uri}")
    return uri.split("/")[1]


def metric_log(metrics_df: DataFrame) -> DataFrame:
    """Return the metric log with NaN values replaced by null."""
    return sql.with_columns(metrics_df, {"metric_value": sql.number("metric_value")})


def current_metrics(metrics_df: DataFrame) -> DataFrame:
    """Return the latest record for each run and metric: highest step, then latest timestamp, then largest value."""
    return get_latest_records(metric_log(metrics_df), METRIC_KEYS, METRIC_ORDER)


def active_runs(runs_df: DataFrame, experiments_df: DataFrame) -> DataFrame:
    """Return the non-deleted runs whose experiment exists, adding ``experiment_name`` and ``model_uri``."""
    return (
        runs_df.where("lifecycle_stage = 'active'")
        .join(
            experiments_df.select("experiment_id", "experiment_name"), "experiment_id"
        )
        .withColumn("model_uri", _model_uri_column())
    )


def run_report(
    runs_df: DataFrame, params_df: DataFrame, metrics_df: DataFrame
) -> DataFrame:
    """Return one row per populated parameter and per latest metric for each of the given ``active_runs``."""
    populated_params_df = (
        params_df.where(
            f"btrim(param_value, {sql.literal(ASCII_WHITE_SPACE)}) != 'None'"
        )
        .selectExpr("run_id", "'param' AS kind", "param_name AS name", "param_value")
        .distinct()
    )
    latest_metrics_df = current_metrics(metrics_df).selectExpr(
        "run_id", "'metric' AS kind", "metric_name AS name", "metric_value"
    )
    return (
        populated_params_df.unionByName(latest_metrics_df, allowMissingColumns=True)
        .join(runs_df, "run_id")
        .select(
            "experiment_name",
            "run_id",
            "model_uri",
            "kind",
            "name",
            "param_value",
            "metric_value",
        )
    )


def list_models(
    runs_df: DataFrame, metrics_df: DataFrame, metric_name: str = "f1_score"
) -> DataFrame:
    """Rank each experiment's ``active_runs`` newest first and flag the best by ``metric_name`` (newest on ties)."""
    selected_metric_df = metrics_df.where(col("metric_name") == metric_name)
    latest_scores_df = current_metrics(selected_metric_df).selectExpr(
        "run_id", "metric_value AS score"
    )
    age_expr = "timestampdiff(MICROSECOND, start_time, TIMESTAMP_NTZ '1970-01-01 00:00:00') AS age"
    runs_with_age_df = runs_df.selectExpr(
        "experiment_id", "experiment_name", "run_id", "model_uri", age_expr
    )
    scored_runs_df = store(
        runs_with_age_df.join(latest_scores_df, "run_id", "left"), "scored-runs"
    )
    best_runs_df = (
        scored_runs_df.where("score IS NOT NULL")
        .groupBy("experiment_id")
        .agg(expr("min(struct(-score, age, run_id)).run_id AS run_id"))
        .selectExpr("run_id", "true AS is_best")
    )
    return (
        positions(scored_runs_df, ["experiment_id"], ["age", "run_id"], "list_position")
        .join(best_runs_df, "run_id", "left")
        .selectExpr(
            "experiment_id",
            "experiment_name",
            "run_id",
            "model_uri",
            "list_position",
            f"score AS {sql.ident(metric_name)}",
            "is_best IS TRUE AS is_best",
        )
    )


def resolve_model_uris(
    calls_df: DataFrame,
    runs_df: DataFrame,
    experiments_df: DataFrame,
    models_df: DataFrame,
) -> DataFrame:
    """Enrich each call with the ``run_id`` from its ``model_uri``, a ``status`` and the run's ``experiment_name``."""
    saved_models_df = (
        models_df.select("run_id").distinct().withColumn("_saved", lit(True))
    )
    run_lookup_df = (
        runs_df.join(experiments_df, "experiment_id", "left")
        .join(saved_models_df, "run_id", "left")
        .selectExpr(
            "run_id", "IF(_saved, 'ok', 'no_saved_model') AS status", "experiment_name"
        )
    )
    parsed_calls_df = calls_df.withColumn(
        "run_id", expr("get(split(model_uri, '/', 3), 1)")
    )
    status_expr = """CASE WHEN model_uri IS NULL THEN 'no_uri'
                     WHEN run_id IS NULL THEN 'malformed'
                     ELSE coalesce(status, 'unknown_run') END"""
    # Most calls reference the one model currently in use, so the join key is skewed.
    return (
        Lookup.of(run_lookup_df, "run_id")
        .attach(parsed_calls_df)
        .withColumn("status", expr(status_expr))
    )


def with_model_name(df: DataFrame, params_df: DataFrame) -> DataFrame:
    """Add ``model`` from each run's ``model_name`` parameter, defaulting to ``N/A``. Assumes few rows per run."""
    model_names_df = (
        params_df.where("param_name = 'model_name'")
        .selectExpr("run_id", "param_value AS model")
        .distinct()
    )
    return df.join(model_names_df, "run_id", "left").fillna({"model": "N/A"})


def _model_uri_column() -> Column:
    return concat(lit("runs:/"), "run_id", lit("/model"))
