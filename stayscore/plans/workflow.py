"""End-to-end workflow that runs the prepare, train, evaluate and score jobs in sequence."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayscore.operators.runs import run_id_of
from stayscore.operators.splitting import read_split
from stayscore.plans.evaluate import evaluate
from stayscore.plans.prepare import prepare
from stayscore.plans.score import score
from stayscore.plans.train import TrainingOptions, train
from stayscore.sources.run_store import RunStore
from stayscore.sources.storage import read_json, run_folder_name, write_json

log = logging.getLogger(__name__)


def run_workflow(
    store: RunStore,
    sheet_path: str,
    requests_df: DataFrame,
    folder: str,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Run all stages on the raw sheet at ``sheet_path`` and return the scores written for ``requests_df``.

    Stages exchange data only through storage, and each writes a completion marker to ``folder``. Rerunning with the
    same folder resumes after the last completed stage, so new inputs require a new folder.
    """
    spark = store.spark
    prepared_path = f"{folder}/prepared"
    scores_path = f"{folder}/scores"
    _run_stage_once(
        spark,
        folder,
        "prepare",
        lambda: prepare(spark, sheet_path, prepared_path, options.seed),
    )
    uri = _run_stage_once(
        spark, folder, "train", lambda: train(store, prepared_path, options).uri
    )
    _run_stage_once(
        spark,
        folder,
        "evaluate",
        lambda: evaluate(store, uri, read_split(spark, prepared_path, "test")),
    )
    _run_stage_once(
        spark, folder, "score", lambda: score(store, uri, requests_df, scores_path)
    )
    return spark.read.parquet(f"{scores_path}/{run_folder_name(run_id_of(uri))}")


def _run_stage_once(
    spark: SparkSession, folder: str, stage: str, run_stage: Callable[[], object]
) -> str | None:
    """Run a stage unless it has already completed. A string result is saved in the completion marker and returned."""
    marker_path = f"{folder}/finished/{stage}.json"
    try:
        result = read_json(spark, marker_path)["result"]
    except (FileNotFoundError, json.JSONDecodeError):
        log.info("Stage %s starts", stage)
    else:
        log.info("Stage %s had already finished", stage)
        return result
    output = run_stage()
    result = output if isinstance(output, str) else None
    write_json(spark, marker_path, {"result": result})
    return result
