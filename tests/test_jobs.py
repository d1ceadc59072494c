"""End-to-end job tests, run through the CLI when the job has a command."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from stayscore import hr
from stayscore.cli import main
from stayscore.operators.runs import run_id_of
from stayscore.operators.scaling import Scaler
from stayscore.operators.splitting import SHARES
from stayscore.plans.evaluate import evaluate
from stayscore.queries import runs
from stayscore.sources.run_store import RunStore
from stayscore.sources.tables import SURVEY_COLUMNS, read_table, table_path
from stayscore.streaming.requests import scoring
from tests import made_up
from tests.helpers import assert_same_rows, read_pandas, collect_rows


def command(*args):
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def prepared(spark, small_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("prepared")
    # Simulate partial output from an interrupted run.
    made_up.write_file(
        "experiments", [], output_dir / "sets" / "split=train" / "partial.parquet"
    )
    assert (
        command(
            "prepare",
            "--sheet",
            table_path(small_data, "employees"),
            "--output",
            output_dir,
        )
        == 0
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return RunStore(spark, str(tmp_path_factory.mktemp("store")))


def test_prepare_writes_reports_and_splits(spark, prepared):
    splits = {
        split: pd.read_parquet(f"{prepared}/sets/split={split}") for split in SHARES
    }
    post, pre, steps = (
        pd.read_parquet(f"{prepared}/{name}")
        for name in ("report_post", "report_pre", "cleaning_steps")
    )
    assert list(steps.set_index("step").rows_out[["adult", "consistent"]]) == [
        len(pre),
        len(post),
    ]
    assert not {hr.LABEL, "bonus_amount", "hr_note", *SURVEY_COLUMNS} & {
        *pre.columns,
        *post.columns,
    }
    assert not Path(prepared, "sets/split=train/partial.parquet").exists()
    for split, pdf in splits.items():
        assert (
            abs(pdf.target.value_counts() - SHARES[split] * post.target.value_counts())
            <= 1
        ).all()
        assert (
            "employee_engagement_level_dummy_Low" in pdf
            and not (pdf.dtypes == "object").any()
        )


def test_prepare_rejects_invalid_sheets(spark, small_data, tmp_path, capsys):
    employees = read_pandas(small_data, "employees").head(20)
    employees.drop(columns=hr.LABEL).to_parquet(tmp_path / "unlabelled.parquet")
    employees.assign(employee_id=1).to_parquet(tmp_path / "repeated.parquet")
    for name, expected_error in {
        "absent": "not found",
        "unlabelled": hr.LABEL,
        "repeated": "not unique",
    }.items():
        assert (
            command(
                "prepare",
                "--sheet",
                tmp_path / f"{name}.parquet",
                "--output",
                tmp_path / "out",
            )
            == 1
        )
        assert expected_error in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_run_is_listed_once_while_running_and_after_finishing(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    with store.new_run(hr.EXPERIMENT, "trial") as run_id:
        assert collect_rows(
            store.table("model_runs").select("run_id", "run_status")
        ) == [(run_id, "RUNNING")]
    assert collect_rows(store.table("model_runs").select("run_id", "run_status")) == [
        (run_id, "FINISHED")
    ]


def test_score_accepts_unlabelled_rows_and_overwrites_only_its_run_partition(
    spark, awkward_data, tmp_path
):
    requests = read_pandas(awkward_data, "scoring_rows").drop(columns=hr.TARGET)
    for run_id, n_rows in (("r-current", 30), ("r-a", 20), ("r-current", 10)):
        requests.head(n_rows).to_parquet(tmp_path / f"{n_rows}.parquet")
        args = [
            "--store",
            awkward_data,
            "--rows",
            tmp_path / f"{n_rows}.parquet",
            "--output",
            tmp_path / "out",
        ]
        assert command("score", f"runs:/{run_id}/model", *args) == 0
    scored = pd.read_parquet(tmp_path / "out")
    assert scored.run_id.value_counts().to_dict() == {"r-current": 10, "r-a": 20}
    assert {*hr.FEATURES, hr.PROBABILITY, hr.PREDICTION} <= set(scored) and not set(
        SURVEY_COLUMNS
    ) & set(scored)


def test_commands_fail_on_missing_inputs(spark, awkward_data, tmp_path):
    input_args = [
        "--store",
        awkward_data,
        "--rows",
        table_path(awkward_data, "scoring_rows"),
    ]
    assert command("evaluate", "runs:/nobody/model", *input_args) == 1
    assert command("score", "no-slash", *input_args, "--output", tmp_path) == 1
    assert command("train", "--prepared", tmp_path, "--store", tmp_path) == 1
    assert command("eda", "--prepared", tmp_path, "--output", tmp_path) == 1
    assert command("ingest", "--files", tmp_path / "absent", "--output", tmp_path) == 1
    with pytest.raises(SystemExit):
        command("evaluate", "runs:/r-a/model", "runs:/r-current/model", *input_args)
    assert not list(tmp_path.iterdir())


def fail(*_):
    raise RuntimeError("stopped for the test")


def test_eda_writes_report_tables_and_requires_target(spark, prepared, tmp_path):
    assert command("eda", "--prepared", prepared, "--output", tmp_path / "eda") == 0
    for dataset in ("pre", "post"):
        tables = {
            path.name: pd.read_parquet(path)
            for path in (tmp_path / "eda" / dataset).iterdir()
        }
        assert (
            len(tables["preview"]) == 3
            and tables["shape"].n_rows[0] == tables["class_balance"].n.sum()
        )
        assert all(
            len(tables[name]) for name in ("histograms", "densities", "box_plots")
        )
        spark.read.parquet(f"{prepared}/report_{dataset}").drop(
            hr.TARGET
        ).write.parquet(f"{tmp_path}/report_{dataset}")
    assert command("eda", "--prepared", tmp_path, "--output", tmp_path / "other") == 1


def test_explore_saves_intermediate_tables_and_scaler(spark, awkward_data, tmp_path):
    store = RunStore(spark, f"{tmp_path}/store")
    sheet = table_path(awkward_data, "employees")
    assert (
        command(
            "explore", "--sheet", sheet, "--store", store.root, "--output", tmp_path
        )
        == 0
    )
    report = {row.name: row for row in runs.run_report(spark, store.root).collect()}
    scaler = Scaler.load(
        spark, f"{store.folder_of(report['scaled_columns'].run_id)}/scaler.json"
    )
    assert json.loads(report["scaled_columns"].param_value) == scaler.columns
    assert report["n_scaled_columns"].param_value == "13"

    stages = {
        name: spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("unencoded", "encoded", "scaled")
    }
    assert_same_rows(
        collect_rows(scaler.restore(stages["scaled"])), collect_rows(stages["encoded"])
    )
    mapping = pd.read_parquet(tmp_path / "one_hot_mapping")
    tests = pd.read_parquet(tmp_path / "feature_tests")
    assert set(mapping.stored_as) == set(stages["encoded"].columns) - set(
        stages["unencoded"].columns
    )
    assert set(tests.feature) == set(stages["unencoded"].columns) - {
        hr.EMPLOYEE_ID,
        hr.TARGET,
    }
