"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stayscore import hr
from stayscore.models.spaces import GRIDS, QUICK_GRIDS, SPACES
from stayscore.models.training import BOOSTED_TREES, Setting
from stayscore.operators.outliers import OutlierLimits
from stayscore.operators.profiling import combination_counts
from stayscore.operators.splitting import SPLIT, read_split
from stayscore.plans.any_sheet import prepare_sheet_from_path
from stayscore.plans.compare import compare_families
from stayscore.plans.eda import eda_report
from stayscore.plans.evaluate import evaluate
from stayscore.plans.explore import explore
from stayscore.plans.ingest import ingest
from stayscore.plans.prepare import prepare
from stayscore.plans.saved_models import CURRENT_MODEL, SavedModel
from stayscore.plans.score import score
from stayscore.plans.train import TrainingOptions, train
from stayscore.plans.tune import tune_by_folds
from stayscore.plans.workflow import run_workflow
from stayscore.queries.runs import list_model_uris, run_report
from stayscore.session import get_session
from stayscore.sources.exports import read_csv_files
from stayscore.sources.run_store import RunStore
from stayscore.sources.tables import TABLES, read_requests, read_sheet, read_table
from stayscore.streaming import deliveries, monitoring, requests
from stayscore.streaming.job import StreamJob, read_stream

Command = Callable[[SparkSession, Namespace], DataFrame | str]

# Maps each available stream to its source table.
STREAMS = {
    "scoring": "scoring_rows",
    "latest-risk": "scoring_rows",
    "daily-counts": "scoring_rows",
    "validation": "scoring_rows",
    "deliveries": "export_files",
    "confusion": "holdout_scores",
    "run-metrics": "run_metrics",
}

_ARGUMENT_SPECS = {
    "uri": {"help": "model URI, runs:/<run_id>/model"},
    "stream": {"choices": STREAMS},
    "--sheet": {"required": True, "help": "raw HR sheet, Parquet or CSV"},
    "--rows": {"required": True, "help": "raw rows to score, Parquet or CSV"},
    "--files": {
        "required": True,
        "help": "folder of CSV files, or a *.parquet table of their texts",
    },
    "--data": {
        "required": True,
        "help": "data folder with the input tables and saved models",
    },
    "--prepared": {"required": True, "help": "output folder of the prepare command"},
    "--store": {"required": True, "help": "folder of the run store"},
    "--output": {"required": True, "help": "folder to write to"},
    "--family": {"choices": SPACES, "default": BOOSTED_TREES},
    "--trials": {
        "type": int,
        "default": TrainingOptions.trials,
        "help": "number of settings to try",
    },
    "--shuffles": {
        "type": int,
        "default": TrainingOptions.shuffles,
        "help": "permutation repeats; 0 skips explanations",
    },
    "--adaptive": {
        "action": "store_true",
        "help": "choose later settings from the results of earlier ones",
    },
    "--include-validation": {
        "action": "store_true",
        "help": "refit the winner on train and validation",
    },
    "--correlated": {
        "action": "store_true",
        "help": "also use the three periods that correlate with the tenure",
    },
    "--only": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "use only these columns of the prepared sets",
    },
    "--setting": {
        "help": "best_setting.json from the tune command, to fit instead of searching"
    },
    "--cutoff": {
        "type": float,
        "help": "probability from which a row counts as a leaver",
    },
    "--draws": {"type": int, "default": 50, "help": "settings per model family"},
    "--folds": {"type": int, "default": 5},
    "--quick": {
        "action": "store_true",
        "help": "search small grids, in minutes instead of hours",
    },
    "--experiment": {"help": "name of an experiment"},
    "--uri": {"help": "model URI, runs:/<run_id>/model"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'; else stop when caught up"
    },
}
_TRAINING_FLAGS = (
    "--family",
    "--trials",
    "--shuffles",
    "--adaptive",
    "--include-validation",
    "--correlated",
    "--only",
    "--experiment",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its result. Return exit code 1 if an input is missing or invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stayscore").setLevel(logging.INFO)
    try:
        result = options.run(get_session(f"stayscore-{options.command}"), options)
    except (FileNotFoundError, ValueError) as error:
        print(f"stayscore {options.command}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, str):
        print(result)
    else:
        result.show(options.show, truncate=80)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayscore", description="Leaver-risk analytics on Spark."
    )
    parser.add_argument(
        "--show", type=int, default=50, help="number of result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *arguments: str, **defaults: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENT_SPECS[argument])
        subparser.set_defaults(run=handler, **defaults)
        return subparser

    add_command("ingest", _ingest, "--files", "--output")
    add_command("prepare", _prepare, "--sheet", "--output")
    add_command("prepare-any", _prepare_any, "--sheet", "--output")
    add_command(
        "tune",
        _tune,
        "--prepared",
        "--output",
        "--trials",
        "--folds",
        trials=10,
        folds=4,
    )
    add_command(
        "train",
        _train,
        "--prepared",
        "--store",
        "--setting",
        *_TRAINING_FLAGS,
        experiment=hr.EXPERIMENT,
    )
    for subparser in (
        add_command(
            "evaluate", _evaluate, "uri", "--store", "--cutoff", cutoff=hr.TEST_CUTOFF
        ),
        add_command(
            "score",
            _score,
            "uri",
            "--store",
            "--output",
            "--cutoff",
            cutoff=hr.SCORING_CUTOFF,
        ),
    ):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--prepared",
            help="use the test set in this output folder of the prepare command",
        )
        source_group.add_argument(
            "--rows", help="use the raw rows in this Parquet or CSV input"
        )
    add_command(
        "workflow",
        _workflow,
        "--sheet",
        "--rows",
        "--store",
        "--output",
        *_TRAINING_FLAGS,
        experiment=hr.EXPERIMENT,
    )
    add_command("eda", _eda, "--prepared", "--output")
    add_command("explore", _explore, "--sheet", "--store", "--output")
    add_command(
        "compare",
        _compare,
        "--sheet",
        "--store",
        "--output",
        "--draws",
        "--folds",
        "--quick",
    )
    add_command("report", _report, "--store", "--experiment", "--uri")
    add_command("models", _models, "--store")
    add_command(
        "stream",
        _stream,
        "stream",
        "--data",
        "--output",
        "--uri",
        "--every",
        uri=CURRENT_MODEL,
    )
    return parser


def _build_training_options(options: Namespace) -> TrainingOptions:
    field_names = (
        flag.removeprefix("--").replace("-", "_") for flag in _TRAINING_FLAGS
    )
    return TrainingOptions(**{name: getattr(options, name) for name in field_names})


def _read_model_input(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        read_requests(spark, options.rows)
        if options.rows
        else read_split(spark, options.prepared, "test")
    )


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest CSV exports into a typed table and quarantine invalid records."""
    if options.files.rstrip("/").endswith(".parquet"):
        files_df = read_sheet(
            spark, options.files, TABLES["export_files"], ["file_id", "csv_text"]
        )
    else:
        files_df = read_csv_files(spark, options.files)
    return combination_counts(ingest(files_df, options.output), ["status"])


def _prepare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean the HR sheet, add features, and write report data and the train, validation and test splits."""
    splits_df, _ = prepare(spark, options.sheet, options.output)
    return combination_counts(splits_df, [SPLIT, hr.TARGET]).orderBy(SPLIT, hr.TARGET)


def _prepare_any(spark: SparkSession, options: Namespace) -> DataFrame:
    """Prepare a sheet with a different schema, keeping extra columns by type and skipping unavailable features."""
    prepared = prepare_sheet_from_path(spark, options.sheet, options.output)
    return combination_counts(prepared.rows, [SPLIT, hr.TARGET]).orderBy(
        SPLIT, hr.TARGET
    )


def _tune(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tune boosted trees by cross-validated random search and save the best hyperparameters for the final fit."""
    return tune_by_folds(
        spark, options.prepared, options.output, options.trials, options.folds
    )


def _train(spark: SparkSession, options: Namespace) -> str:
    """Tune, evaluate and explain a model, log it as a run, and print its URI."""
    settings = [Setting.load(spark, options.setting)] if options.setting else []
    training_options = replace(_build_training_options(options), settings=settings)
    return train(RunStore(spark, options.store), options.prepared, training_options).uri


def _evaluate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Evaluate a saved model and log the results to its run."""
    return evaluate(
        RunStore(spark, options.store),
        options.uri,
        _read_model_input(spark, options),
        options.cutoff,
    )


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score new rows with a saved model."""
    input_df = _read_model_input(spark, options)
    scored_df = score(
        RunStore(spark, options.store),
        options.uri,
        input_df,
        options.output,
        options.cutoff,
    )
    return combination_counts(scored_df, [hr.PREDICTION])


def _workflow(spark: SparkSession, options: Namespace) -> DataFrame:
    """Prepare, train, evaluate and score, resuming from the last completed stage if interrupted."""
    store = RunStore(spark, options.store)
    requests_df = read_requests(spark, options.rows)
    scored_df = run_workflow(
        store,
        options.sheet,
        requests_df,
        options.output,
        _build_training_options(options),
    )
    return combination_counts(scored_df, [hr.PREDICTION])


def _eda(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the exploratory data analysis report tables."""
    return eda_report(spark, options.prepared, options.output)


def _explore(spark: SparkSession, options: Namespace) -> str:
    """Prepare the sheet with ordinal scores as categoricals, test the features, and save each stage's output."""
    explore(RunStore(spark, options.store), options.sheet, options.output)
    return options.output


def _compare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare boosted trees with a balanced random forest using cross-validated random search."""
    store = RunStore(spark, options.store)
    grids = QUICK_GRIDS if options.quick else GRIDS
    return compare_families(
        store, options.sheet, options.output, grids, options.draws, options.folds
    )


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show run parameters and metrics, optionally filtered by experiment or model."""
    report_df = run_report(spark, options.store, options.experiment, options.uri)
    return report_df.orderBy("experiment_name", "run_id", "kind", "name").drop("run_id")


def _models(spark: SparkSession, options: Namespace) -> DataFrame:
    """List each experiment's model URIs, newest first."""
    return list_model_uris(spark, options.store).orderBy(
        "experiment_name", "list_position"
    )


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Start or resume a streaming job."""
    job = _build_stream_job(spark, options)
    if options.every is None:
        return job.catch_up()
    job.start(processingTime=options.every).awaitTermination()
    return job.result()


def _build_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    stream_df = read_stream(spark, options.data, STREAMS[options.stream])
    name = options.stream
    model_job_builders = {
        "scoring": requests.scoring,
        "latest-risk": requests.latest_risk,
        "daily-counts": requests.daily_counts,
    }
    if name in model_job_builders:
        return model_job_builders[name](
            stream_df,
            SavedModel.load(RunStore(spark, options.data), options.uri),
            options.output,
        )
    if name == "validation":
        limits = OutlierLimits.fit(
            read_table(spark, options.data, "employees"), hr.MEASURES
        )
        return requests.validation(stream_df, limits, options.output)
    job_builders = {
        "deliveries": deliveries.export_ingest,
        "confusion": monitoring.running_confusion,
        "run-metrics": monitoring.current_run_metrics,
    }
    return job_builders[name](stream_df, options.output)
