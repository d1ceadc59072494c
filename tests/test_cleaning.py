"""Tests for cleaning operators against hand-computed results."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException

from stayscore.operators import profiling
from stayscore.operators.cleaning import (
    validate_upper_bound,
    drop_sparse,
    step_counts,
    with_target,
)
from stayscore.operators.imputation import Imputer, require_same_shape
from stayscore.operators.outliers import OutlierLimits
from stayscore.operators.schema import classify_columns
from stayscore.session import create_local_df
from tests.helpers import collect_column, collect_rows


def test_drops_column_only_above_missing_ratio_threshold(spark):
    df = create_local_df(
        spark,
        [(1.0, 1.0, None), (2.0, math.nan, None), (None, None, None), (None, None, "")],
        "half double, more double, note string",
    )
    dense_df, profile_df = drop_sparse(df, protected=["note"])
    assert dense_df.columns == ["half", "note"] and dense_df.count() == 4
    assert collect_rows(profile_df) == [
        ("half", 2, 0.5, False),
        ("more", 3, 0.75, True),
    ]


@pytest.mark.parametrize(
    ("ids", "unique"),
    [([], True), ([1, None], True), ([None, None], False), ([1, 1, 2], False)],
)
def test_key_uniqueness_treats_nulls_as_equal(spark, ids, unique):
    df = create_local_df(spark, [(value,) for value in ids], "id int")
    assert profiling.key_uniqueness(df, "id").first().is_unique is unique


def test_null_counts_as_invalid_value(spark):
    df = create_local_df(spark, [(1,), (3,), (None,)], "x int")
    assert set(
        collect_column(profiling.count_invalid_values(df, "x", [1, 2]), "raw_value")
    ) == {3, None}


def test_imputes_missing_values_with_median_and_smallest_mode(spark, tmp_path):
    rows = [
        (1, "b", None, True),
        (2, "a", None, None),
        (3, None, None, None),
        (4, None, None, None),
        (None, None, None, None),
    ]
    df = create_local_df(
        spark, rows, "number int, text string, nothing double, flag boolean"
    )
    Imputer.fit(df, df.columns).save(spark, f"{tmp_path}/fill.json")
    imputed_df = Imputer.load(spark, f"{tmp_path}/fill.json").transform(
        df, count_as="n_filled"
    )
    assert collect_rows(imputed_df)[0] == (1, "b", None, True, 0)
    assert collect_rows(imputed_df)[-1] == (2.5, "a", None, None, 2)
    assert collect_rows(
        Imputer.fit(imputed_df, df.columns).transform(imputed_df)
    ) == collect_rows(imputed_df)


def test_shape_check_raises_on_missing_row_or_column(spark):
    df = spark.range(3).selectExpr("id", "id AS other")
    require_same_shape(df, df)
    with pytest.raises(ValueError, match="rows changed by -1"):
        require_same_shape(df, df.where("id > 0"))
    with pytest.raises(ValueError, match="Columns changed"):
        require_same_shape(df, df.drop("other"))


def test_invalid_labels_map_to_zero_or_raise_in_strict_mode(spark):
    df = create_local_df(
        spark, [("Yes",), ("No",), ("Maybe",), (None,)], "attrition string"
    )
    assert collect_column(with_target(df), "target") == [1, 0, 0, 0]
    assert collect_column(with_target(df.limit(2), strict=True), "target") == [1, 0]
    with pytest.raises(PySparkException, match="neither Yes nor No: Maybe"):
        with_target(df, strict=True).collect()
    with pytest.raises(ValueError, match="Missing required columns: attrition"):
        with_target(df.toDF("other"))


def test_upper_bound_validation_reports_failed_columns(spark):
    df = create_local_df(
        spark,
        [(6, 6, 8), (6, 6, 0), (6, None, 1), (None, 1, 1)],
        "limit int, a int, b int",
    )
    validated_df = validate_upper_bound(df, "limit", ["a", "b"]).select(
        "is_valid", "failed_columns"
    )
    assert collect_rows(validated_df) == [
        (False, "b"),
        (True, ""),
        (False, "a"),
        (False, "a|b"),
    ]


def test_dropped_row_is_attributed_to_first_failed_rule(spark):
    df = create_local_df(
        spark, [(None, 1), (1, 1), (2, 0), (3, 1)], "x int, target int"
    )
    assert collect_rows(step_counts(df, {"first": "x > 1", "second": "x > 2"})) == [
        (1, "first", 4, 2, 2, 1),
        (2, "second", 2, 1, 1, 1),
    ]


def test_modified_z_scores(spark):
    df = create_local_df(
        spark, [(value,) for value in (1, 2, 3, 4, 100, None)], "x int"
    )
    limits = OutlierLimits.fit(df, ["x"])
    assert collect_column(limits.flag(df), "z_x") == pytest.approx(
        [-1.349, -0.6745, 0, 0.6745, 65.4265, None]
    )
    assert collect_column(limits.flag(df, threshold=0.6745), "anomaly_x") == [
        True,
        False,
        False,
        False,
        True,
        False,
    ]
    assert collect_column(limits.remove_outliers(df), "x") == [1, 2, 3, 4, None]


def test_zero_mad_flags_non_median_values_unless_column_is_excluded(spark):
    df = create_local_df(spark, [(3,), (3,), (3,), (4,)], "x int")
    limits = OutlierLimits.fit(df, ["x"])
    assert collect_column(limits.flag(df), "z_x")[-1] == pytest.approx(6.745e9)
    assert limits.remove_outliers(df).count() == 3
    assert limits.without_zero_mads().remove_outliers(df).count() == 4


def test_rejects_unsupported_column_types(spark):
    df = spark.range(1).selectExpr(
        "id", "true AS flag", "'a' AS text", "current_date() AS day"
    )
    assert classify_columns(df, ["text", "id", "flag"]) == (["id"], ["flag"], ["text"])
    with pytest.raises(TypeError, match="day"):
        classify_columns(df, df.columns)
