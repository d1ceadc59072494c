"""Tests for one-hot encoding, scaling, feature selection and stratified splitting."""

from __future__ import annotations

import math

import pytest

from stayscore.operators.encoding import OneHotEncoder
from stayscore.operators.scaling import Scaler
from stayscore.operators.splitting import (
    SHARES,
    assign_folds,
    read_split,
    stratify,
    write_splits,
)
from stayscore.plans.prepare import model_columns
from stayscore.queries.encoding import stratified_split
from stayscore.session import create_local_df
from stayscore.sources.storage import write_table
from tests.helpers import assert_same_rows, collect_column, read_pandas, collect_rows


def test_encodes_one_column_per_level_and_null_as_all_false(spark):
    df = create_local_df(spark, [(1, "b"), (2, "a"), (3, None)], "id int, c string")
    encoded_df = OneHotEncoder.fit(df, ["c"]).transform(df)
    assert encoded_df.columns == ["id", "c_a", "c_b"]
    assert collect_rows(encoded_df) == [
        (1, False, True),
        (2, True, False),
        (3, False, False),
    ]


def test_levels_with_colliding_column_names_stay_distinct_after_write(spark, tmp_path):
    levels = ["", "${spark.app.name}", "A", "A#2", "a", "a.`b`", "id"]
    df = create_local_df(spark, list(enumerate(levels)), "c_id int, c string")
    encoder = OneHotEncoder.fit(df, ["c"])
    stored_df = write_table(encoder.transform(df), str(tmp_path), "wide").orderBy(
        "c_id"
    )
    assert collect_rows(stored_df) == [
        (row, *(row == column for column in range(7))) for row in range(7)
    ]
    assert [
        row[0] for row in stored_df.selectExpr(encoder.true_indicators(["c"])).collect()
    ] == [f"c_{level}" for level in levels]
    assert collect_column(encoder.mapping(spark), "stored_as") == stored_df.columns[1:]


def test_too_many_levels_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="More than 5 levels"):
        OneHotEncoder.fit(
            spark.range(6).selectExpr("string(id) AS c"), ["c"], max_indicators=5
        )


def test_scaling_uses_population_stddev_and_is_invertible(spark, tmp_path):
    df = create_local_df(
        spark,
        [(value, 0.1) for value in (1.0, 2.0, 3.0, 4.0, math.nan)],
        "x double, constant double",
    )
    Scaler.fit(df, df.columns).save(spark, f"{tmp_path}/scaler.json")
    scaler = Scaler.load(spark, f"{tmp_path}/scaler.json")
    scaled_df = scaler.transform(df)
    assert collect_column(scaled_df, "x") == pytest.approx(
        [-1.341641, -0.447214, 0.447214, 1.341641, None]
    )
    assert collect_column(scaled_df, "constant") == [0] * 5
    assert_same_rows(
        collect_rows(scaler.restore(scaled_df)),
        [(value, 0.1) for value in (1.0, 2.0, 3.0, 4.0, None)],
    )


def test_model_columns(spark):
    columns = [
        "employee_id",
        "age",
        "years_in_current_role",
        "employee_engagement_level_dummy_Low",
        "job_role_crash_dummy",
        "target",
    ]
    df = spark.range(1).selectExpr(*(f"1 AS {name}" for name in columns))
    assert model_columns(df) == ["age", "job_role_crash_dummy"]
    assert model_columns(df, survey=True, correlated=True) == columns[1:-1]
    assert model_columns(df, only=["age", "target"]) == ["age"]


def create_labelled_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=3).selectExpr(
        "id", "int(id % 5 = 0) AS target"
    )


@pytest.mark.parametrize("n", [0, 1, 7, 101, 1_000_000])
def test_split_ratios_hold_per_class_at_any_size(spark, n):
    sizes = {
        (target, split): size
        for target, split, size in stratify(create_labelled_df(spark, n), "id")
        .groupBy("target", "split")
        .count()
        .collect()
    }
    assert sum(sizes.values()) == n
    for target, class_size in enumerate([n - math.ceil(n / 5), math.ceil(n / 5)]):
        assert all(
            abs(sizes.get((target, split), 0) - ratio * class_size) <= 1
            for split, ratio in SHARES.items()
        )


def test_split_is_independent_of_partitioning_and_id_order(spark):
    df = create_labelled_df(spark, 20_000)
    split_df = stratify(df, "id")
    assert split_df.exceptAll(
        stratify(df.orderBy(-df.id).repartition(11), "id")
    ).isEmpty()
    assert not split_df.exceptAll(stratify(df, "id", seed=1)).isEmpty()
    decile_counts = (
        split_df.where("split = 'train'")
        .selectExpr("id DIV 2000 AS tenth")
        .groupBy("tenth")
        .count()
    )
    assert all(
        abs(size - 1_400) < 2 * math.sqrt(2_000)
        for size in collect_column(decile_counts, "count")
    )


def test_folds_are_balanced_per_class_and_skip_excluded_rows(spark):
    folds_df = assign_folds(create_labelled_df(spark, 1_000), "id", 4, among="id < 800")
    sizes = {
        (target, fold): size
        for target, fold, size in folds_df.groupBy("target", "fold").count().collect()
    }
    assert sizes == {
        (target, fold): size
        for target, size in enumerate([160, 40])
        for fold in (None, 0, 1, 2, 3)
    }


def test_rerun_overwrites_splits_and_empty_splits_are_readable(spark, tmp_path):
    for n in (100, 1):
        write_splits(stratify(create_labelled_df(spark, n), "id"), str(tmp_path))
    assert [
        collect_rows(read_split(spark, str(tmp_path), split)) for split in SHARES
    ] == [[(0, 1)], [], []]


def test_assigns_each_employee_to_exactly_one_split(spark, awkward_data):
    employees_pdf = read_pandas(awkward_data, "employees")
    split_pdf = stratified_split(spark, awkward_data).toPandas()
    assert sorted(split_pdf.employee_id) == sorted(employees_pdf.employee_id) and set(
        split_pdf.split
    ) == set(SHARES)
    assert split_pdf.target.sum() == (employees_pdf.attrition == "Yes").sum()
