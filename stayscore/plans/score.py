"""Batch scoring job: add a probability and a prediction to new rows using a saved model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit

from stayscore import hr
from stayscore.plans.hr_features import survey_columns
from stayscore.plans.saved_models import SavedModel
from stayscore.sources.run_store import RunStore
from stayscore.sources.storage import run_folder_name, write_table

log = logging.getLogger(__name__)


def score(
    store: RunStore,
    uri: str,
    df: DataFrame,
    folder: str,
    cutoff: float = hr.SCORING_CUTOFF,
) -> DataFrame:
    """Score and write all rows, dropping the target and survey columns; return the written rows with ``run_id``.

    Output goes to ``<folder>/run_id=<run>``. A rerun overwrites only that run's partition.
    """
    model = SavedModel.load(store, uri)
    counts = Observation()
    predictions_df = model.predict(
        df.drop(hr.TARGET, *survey_columns(df)), cutoff
    ).observe(
        counts,
        expr(f"count_if({hr.PREDICTION} = 1) AS leave"),
        expr(f"count_if({hr.PREDICTION} = 0) AS stay"),
    )
    written_df = write_table(predictions_df, folder, run_folder_name(model.run_id))
    log.info("Predictions of run %s: %s", model.run_id, counts.get)
    return written_df.withColumn("run_id", lit(model.run_id))
