"""Tests for preparing sheets with non-standard schemas."""

from __future__ import annotations

import json

import pytest

from stayscore import hr
from stayscore.cli import main
from stayscore.plans.any_sheet import ROW_KEY
from stayscore.plans.hr_features import NUMERIC_COLUMNS, TEXT_COLUMNS
from stayscore.queries import deliveries, features_sql
from stayscore.sources.tables import read_employees, read_table
from tests import made_up
from tests.helpers import assert_same_rows, collect_rows, run_sql

REQUIRED_HEADER = f"attrition,age,{hr.TENURE},{','.join(hr.TENURE_SPANS)}"


@pytest.fixture(scope="module")
def csv_sheet(spark, small_data, tmp_path_factory):
    """Write the generated sheet as CSV and return its path. The notes contain quotes and line breaks."""
    path = f"{tmp_path_factory.mktemp('csv')}/employees.csv"
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    read_table(spark, small_data, "employees").write.csv(
        path, header=True, **csv_options
    )
    return path


def test_multiline_csv_matches_parquet(spark, small_data, csv_sheet):
    parquet_df = read_table(spark, small_data, "employees")
    csv_df = read_employees(spark, csv_sheet)
    assert not parquet_df.where(r"contains(hr_note, '\n')").isEmpty()
    assert (
        csv_df.count() == parquet_df.count() and csv_df.exceptAll(parquet_df).isEmpty()
    )


def test_standard_schema_matches_reference_sql(spark, small_data, csv_sheet, tmp_path):
    assert main(["prepare-any", "--sheet", csv_sheet, "--output", str(tmp_path)]) == 0
    columns = [hr.TARGET, *NUMERIC_COLUMNS, *TEXT_COLUMNS]
    reference_sql = f"SELECT employee_id, {', '.join(columns)} FROM ({features_sql.REPORT_DATA_WITH_FEATURES})"
    actual_df = spark.read.parquet(f"{tmp_path}/report_post").selectExpr(
        f"bigint({ROW_KEY})", *columns
    )
    assert_same_rows(collect_rows(actual_df), run_sql(small_data, reference_sql)[1])


def test_deliveries_are_grouped_and_prepared_by_schema(spark, tmp_path):
    extra_header = "mood,Age,desk,empty,age_group,split"
    csv_texts = {
        7: f"{REQUIRED_HEADER},{extra_header}\nYes,30,4,2,1,1,'3',10,A,,x,s\nNo,32,4,2,1,1,'9',11,a,,x,s\nNo,x,4,2,1,1,3,1,A,,x,s\n",
        9: f"{extra_header},{REQUIRED_HEADER}\n4,12,,1,x,s,,34,4,2,1,1\n2,900,A,,x,s,No,31,4,2,1,1\n3,11,B,,x,s,No,17,4,2,1,1",
        11: "age,attrition\n30,Yes",
        12: None,
    }
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in csv_texts.items()
    ]
    made_up.write_file("export_files", files, tmp_path / "export_files.parquet")
    result_pdf = deliveries.prepare_any_sheet(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).toPandas()

    # Line 4 of file 7 has an invalid number; an "Age" outlier and an underage employee are dropped from file 9.
    assert set(zip(result_pdf.file_id, result_pdf.line_no, result_pdf.target)) == {
        (7, 2, 1),
        (7, 3, 0),
        (9, 2, 0),
    }
    assert set(result_pdf.sheet_id) == {7}
    sorted_pdf = result_pdf.sort_values(["file_id", "line_no"])
    values = sorted_pdf.text_value.where(
        sorted_pdf.text_value.notna(), sorted_pdf.number_value
    )
    assert values.groupby(sorted_pdf.column_name).agg(list).to_dict() == {
        "age": [30, 32, 34],
        hr.TENURE: [4] * 3,
        **dict(zip(hr.TENURE_SPANS, ([2] * 3, [1] * 3, [1] * 3))),
        "mood": [3, 3, 4],
        "Age": [10, 11, 12],
        "desk": ["A", "a", "A"],
        "split": ["s"] * 3,
        "age_group": ["Under 30", "30-40", "30-40"],
        "role_tenure_ratio": [0.5] * 3,
        "promotion_tenure_ratio": [0.25] * 3,
    }
    report, rejected_report = (
        json.loads((tmp_path / f"out/sheet_id={n}/columns.json").read_text())
        for n in (7, 11)
    )
    assert (report["dropped"], report["repaired"], len(report["skipped_features"])) == (
        ["empty"],
        ["mood"],
        8,
    )
    assert rejected_report["lacking"] == [hr.TENURE, *hr.TENURE_SPANS]
    splits_pdf = spark.read.parquet(f"{tmp_path}/out/sheet_id=7/sets").toPandas()
    assert (
        len(splits_pdf),
        splits_pdf["desk_A"].sum(),
        splits_pdf["desk_a#2"].sum(),
    ) == (3, 2, 1)
    assert "work_life_balance_score_dummy" in splits_pdf


def test_empty_input_returns_no_rows(spark, empty_data):
    assert deliveries.prepare_any_sheet(spark, empty_data).collect() == []
