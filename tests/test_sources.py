"""Tests for the sheet reader, CSV ingestion, the run store and the shared folder."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd
import pytest

from stayscore.cli import main
from stayscore.operators.runs import current_metrics
from stayscore.queries import runs
from stayscore.session import create_local_df, get_shared_folder
from stayscore.sources.exports import parse_lines
from stayscore.sources.run_store import RunStore
from stayscore.sources.storage import run_folder_name
from stayscore.sources.tables import SHEET_COLUMNS, read_sheet
from tests.helpers import collect_column, read_pandas, collect_rows


def test_read_sheet_maps_csv_columns_by_header(spark, tmp_path):
    # Two synthetic employee records.
    (tmp_path / "sheet.csv").write_text(
        'Attrition,Extra,MonthlyIncome,EmployeeID,JobSatisfaction\nYes,x,10.5,7,"""3"""\nNo,,,8,2\n'
    )
    sheet = read_sheet(
        spark, f"{tmp_path}/sheet.csv", SHEET_COLUMNS, required=["attrition"]
    )
    assert sheet.columns == [
        "employee_id",
        "monthly_income",
        "job_satisfaction",
        "attrition",
    ]
    assert collect_rows(sheet) == [(7, 10.5, '"3"', "Yes"), (8, None, "2", "No")]


def test_csv_ingestion_is_idempotent(spark, tmp_path):
    # Synthetic export files with one malformed line each.
    (tmp_path / "north.csv").write_text("employee_id,age\n1,30\n2,thirty\n")
    (tmp_path / "south.csv").write_text("age,employee_id\r\n40,3\r\n\r\n4\r\n")
    for _ in range(2):
        assert (
            main(["ingest", "--files", str(tmp_path), "--output", f"{tmp_path}/out"])
            == 0
        )
    valid = pd.read_parquet(tmp_path / "out/lines/status=ok")
    invalid = pd.read_parquet(tmp_path / "out/quarantine")
    assert sorted(zip(valid.employee_id, valid.age)) == [(1, 30), (3, 40)]
    assert sorted(zip(invalid.line_no, invalid.line, invalid.reason)) == [
        (3, "2,thirty", "bad_number"),
        (4, "4", "bad_shape"),
    ]


def test_parses_very_long_lines_without_truncation(spark):
    # Synthetic fields, long enough to cause a stack overflow in a backtracking regex.
    department = 'a "b", ' * 50_000
    age = "0" * 200_000 + "7"
    escaped = department.replace('"', '""')
    text = f'age,department\n{age},"{escaped}"\n{age}x,b\n1,"{escaped}'
    lines = parse_lines(
        create_local_df(spark, [(1, text)], "file_id bigint, csv_text string")
    ).orderBy("line_no")
    actual = collect_rows(lines.select("status", "age", "department"))
    assert actual == [
        ("ok", 7, department),
        ("bad_number", None, None),
        ("bad_shape", None, None),
    ]


def test_ensure_experiments_is_idempotent_and_preserves_ids(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    original_id = store.experiment_id("b")
    for _ in range(2):
        store.ensure_experiments(
            create_local_df(
                spark, [("a",), ("B",), ("b",), ("a",)], "experiment_name string"
            )
        )
    ids = collect_rows(
        store.table("experiments").select("experiment_name", "experiment_id")
    )
    assert (
        sorted(name for name, _ in ids) == ["B", "a", "b"]
        and len({experiment_id for _, experiment_id in ids}) == 3
    )
    assert dict(ids)["b"] == original_id == store.experiment_id("b")


def test_get_or_create_experiments_creates_missing_experiments(spark, awkward_data):
    existing = (
        read_pandas(awkward_data, "experiments")
        .set_index("experiment_name")
        .experiment_id
    )
    training_calls = read_pandas(awkward_data, "job_calls").query(
        "job_name == 'train' and experiment_name != ''"
    )
    call_counts = training_calls.experiment_name.value_counts()
    actual = runs.get_or_create_experiments(spark, awkward_data).collect()
    assert sorted(row.experiment_name for row in actual) == sorted(
        {*existing.index, *call_counts.index}
    )
    assert len({row.experiment_id for row in actual} - {None}) == len(actual)
    for name, experiment_id, existing_id, created, n_calls in actual:
        assert (existing_id, created, n_calls) == (
            existing.get(name),
            name not in existing,
            call_counts.get(name, 0),
        )
        assert created or experiment_id == existing_id


def test_log_metrics_updates_current_value_and_preserves_history(
    spark, awkward_data, tmp_path
):
    store = RunStore.copy_of(spark, awkward_data, str(tmp_path), ["run_metrics"])
    initial_count = store.table("run_metrics").count()
    store.log_metrics(
        create_local_df(
            spark,
            [("r-a", "f1_score", -5.0)],
            "run_id string, metric_name string, metric_value double",
        )
    )
    current = current_metrics(store.table("run_metrics")).where(
        "run_id = 'r-a' AND metric_name = 'f1_score'"
    )
    assert (
        collect_column(current, "metric_value") == [-5]
        and store.table("run_metrics").count() == initial_count + 1
    )


def test_run_report_filters_by_experiment_or_uri(spark, awkward_data):
    assert set(
        collect_column(
            runs.run_report(spark, awkward_data, experiment="Leaver-Risk"),
            "experiment_name",
        )
    ) == {"Leaver-Risk"}
    assert set(
        collect_column(
            runs.run_report(spark, awkward_data, uri="runs:/r-a/model"), "run_id"
        )
    ) == {"r-a"}
    assert runs.run_report(spark, awkward_data, experiment="nobody's").isEmpty()


def test_run_folder_name_prevents_path_traversal():
    assert run_folder_name("../*") == "run_id=..%2F%2A"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=mock_sc, conf={}))
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=mock_sc, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
            )
        )
        == "hdfs:///scratch"
    )
