"""Global feature importance and per-request explanations for saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore import hr
from stayscore.functions import sql
from stayscore.models import explain
from stayscore.models.heatmap import heatmap
from stayscore.models.model import Model
from stayscore.operators.copies import drop_exact_duplicates
from stayscore.plans.saved_models import CURRENT_MODEL, SavedModel
from stayscore.plans.train import TOP_IMPORTANCES, TOP_SHAPLEY
from stayscore.session import resolve_output_folder
from stayscore.sources.run_store import RunStore
from stayscore.sources.storage import write_table
from stayscore.sources.tables import read_table


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's top features, ranked by mean split gain."""
    ranked = explain.split_importance(read_table(spark, data_dir, "model_trees"))
    return ranked.where(f"importance_rank <= {TOP_IMPORTANCES}")


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    uri: str = CURRENT_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Rank features by the mean drop in balanced accuracy when permuted. Writes the drop for each permutation."""
    scoring_rows = read_table(spark, data_dir, "scoring_rows")
    score_drops = explain.permutation_drops(
        _load_model(spark, data_dir, uri), scoring_rows, hr.FEATURES
    )
    saved_df = write_table(
        score_drops, resolve_output_folder(spark, "permutation", output), "drops"
    )
    return explain.top_features(
        explain.permutation_summary(saved_df),
        "mean_drop",
        "drop_rank",
        len(hr.FEATURES),
    )


def shapley_values(
    spark: SparkSession, data_dir: str, uri: str = CURRENT_MODEL
) -> DataFrame:
    """Compute the Shapley value, in log-odds, of each feature for each request."""
    model = _load_model(spark, data_dir, uri)
    return explain.shapley_values(
        model, _read_requests(spark, data_dir), hr.FEATURES, keep=[hr.REQUEST_ID]
    )


def shapley_summary(
    spark: SparkSession, data_dir: str, uri: str = CURRENT_MODEL
) -> DataFrame:
    """Return the top features by mean absolute Shapley value across all requests."""
    summary = _explain_requests(spark, data_dir, uri).summary()
    top_features = explain.top_features(
        summary, "mean_abs_shapley", "shapley_rank", TOP_SHAPLEY
    )
    return top_features.selectExpr(
        "shapley_rank", "feature", "mean_abs_shapley", "n_rows AS n_requests"
    )


def shapley_by_feature_value(
    spark: SparkSession, data_dir: str, uri: str = CURRENT_MODEL
) -> DataFrame:
    """Aggregate Shapley values by feature value across all requests to show which values raise or lower risk."""
    return _explain_requests(spark, data_dir, uri).by_value()


def shapley_heatmap(
    spark: SparkSession, data_dir: str, uri: str = CURRENT_MODEL
) -> DataFrame:
    """Return per-request Shapley heatmap data for the top nine features and the remainder.

    Requests with similar explanations are assigned adjacent positions.
    """
    return heatmap(_explain_requests(spark, data_dir, uri), hr.REQUEST_ID)


def _explain_requests(
    spark: SparkSession, data_dir: str, uri: str
) -> explain.Explained:
    return explain.Explained.of(
        _load_model(spark, data_dir, uri), _read_requests(spark, data_dir), hr.FEATURES
    )


def _load_model(spark: SparkSession, data_dir: str, uri: str) -> Model:
    return SavedModel.load(RunStore(spark, data_dir), uri).model


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_exact_duplicates(
        sql.select(
            read_table(spark, data_dir, "scoring_rows"), [hr.REQUEST_ID, *hr.FEATURES]
        )
    )
