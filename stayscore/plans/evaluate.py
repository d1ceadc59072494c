"""Evaluation job: test a saved model on labelled data and log the results to its run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stayscore import hr
from stayscore.functions.labels import predict_at_cutoff, predict_at_default_cutoff
from stayscore.functions.metrics import STANDARD_METRICS
from stayscore.operators import evaluation
from stayscore.operators.schema import require_columns
from stayscore.plans.hr_features import survey_columns
from stayscore.plans.saved_models import SavedModel
from stayscore.session import run_in_parallel
from stayscore.sources.run_store import RunStore
from stayscore.sources.storage import write_table

TEST_PREFIX = "test_"


def evaluate(
    store: RunStore,
    uri: str,
    df: DataFrame,
    cutoff: float = hr.TEST_CUTOFF,
    model_store: RunStore | None = None,
) -> DataFrame:
    """Score the labelled rows of ``df``, log six ``test_`` metrics at ``cutoff``, and write the confusion matrix.

    The matrix uses the model's default cutoff (probability > 0.5). Returns one row of metrics and counts, or no rows
    if none is labelled. The model reads only its own features, never the target. If ``model_store`` is given, the
    model is loaded from it and that store is not modified.
    """
    model = SavedModel.load(model_store or store, uri)
    folder = store.folder_of(model.run_id)
    keys = ["run_id"]
    labelled_df = (
        require_columns(df, [hr.TARGET])
        .where(f"{hr.TARGET} IN (0, 1)")
        .drop(*survey_columns(df))
    )
    id_columns = [
        name for name in (hr.REQUEST_ID, hr.EMPLOYEE_ID) if name in df.columns
    ]
    predictions_df = model.predict(labelled_df, cutoff).select(
        lit(model.run_id).alias("run_id"),
        *id_columns,
        hr.TARGET,
        hr.PROBABILITY,
        hr.PREDICTION,
    )
    scores_df = write_table(predictions_df, folder, "test_scores")

    metrics_df = evaluation.standard_metrics(
        evaluation.summarise_scores(scores_df, keys, predict_at_cutoff(cutoff)), keys
    )
    counts_df = evaluation.confusion_counts(
        scores_df, keys, predict_at_default_cutoff()
    )
    results_df = write_table(metrics_df.join(counts_df, keys), folder, "test_results")
    run_in_parallel(
        store.spark,
        [
            lambda: store.log_metrics(
                evaluation.to_metric_entries(results_df, TEST_PREFIX), model.run_id
            ),
            lambda: write_table(
                evaluation.confusion_matrix(results_df, keys),
                folder,
                "test_confusion_matrix",
            ),
        ],
    )
    return results_df.withColumnsRenamed(
        {name: TEST_PREFIX + name for name in STANDARD_METRICS}
    )
