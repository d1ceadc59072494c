"""Tests that queries write their tables to the output path and overwrite them on a rerun."""

from __future__ import annotations

import json
import logging

import pandas as pd
import pytest

from stayscore import hr
from stayscore.queries import cleaning, encoding, explanation, features, profiling
from tests.helpers import read_pandas


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (profiling.drop_sparse_columns, ["employees"]),
        (cleaning.tenure_consistency_check, ["valid", "invalid"]),
        (encoding.one_hot_encode, ["employees"]),
        (
            encoding.stratified_split,
            ["sets/split=train", "sets/split=validation", "sets/split=test"],
        ),
    ],
)
def test_rerun_with_new_input_overwrites_tables(
    spark, small_data, awkward_data, tmp_path, query, tables
):
    for data_dir in (small_data, awkward_data):
        query(spark, data_dir, output=str(tmp_path))
        stored = pd.concat(
            pd.read_parquet(tmp_path / table, columns=[hr.EMPLOYEE_ID])
            for table in tables
        )
        assert sorted(stored.employee_id) == sorted(
            read_pandas(data_dir, "employees").employee_id
        )


def test_writes_statistics_and_auxiliary_tables(spark, awkward_data, tmp_path):
    for query in (
        encoding.standard_scale,
        cleaning.impute_new_rows,
        features.features_with_missing_columns,
        explanation.permutation_importance,
    ):
        query(spark, awkward_data, output=str(tmp_path))
    ages = read_pandas(awkward_data, "employees").age
    assert json.loads((tmp_path / "scaler.json").read_text())["means"][
        "age"
    ] == pytest.approx(ages.mean())
    assert (
        json.loads((tmp_path / "fill_values.json").read_text())["medians"]["age"]
        == ages.median()
    )
    assert "age_group" in pd.read_parquet(tmp_path / "employees")
    assert len(pd.read_parquet(tmp_path / "drops")) == 20 * len(hr.FEATURES)


def test_logs_default_output_dir(spark, awkward_data, caplog):
    with caplog.at_level(logging.INFO, "stayscore"):
        profiling.drop_sparse_columns(spark, awkward_data)
    output_dir = next(
        message for message in caplog.messages if "goes to" in message
    ).split()[-1]
    assert spark.read.parquet(f"{output_dir}/employees").count() == len(
        read_pandas(awkward_data, "employees")
    )
