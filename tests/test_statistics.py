"""Check statistics against hand-computed values, and approximate queries against brute force within error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from stayscore.operators import association, correlation, distributions
from stayscore.queries import evaluation, statistics
from stayscore.session import create_local_df
from tests.helpers import (
    compute_roc_auc,
    is_within_rank_error,
    read_pandas,
    collect_rows,
)


@pytest.fixture(params=["small_data", "awkward_data", "degenerate_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_describe(spark):
    df = create_local_df(spark, [(value,) for value in (1, 2, 3, 4, None)], "x int")
    assert collect_rows(distributions.describe(df, ["x"]))[0][1:] == pytest.approx(
        (4, 2.5, 1.290994, 1, 1.75, 2.5, 3.25, 4)
    )


@pytest.mark.parametrize("shift", [0, 10**9])
def test_anova(spark, shift):
    df = create_local_df(
        spark,
        zip([shift + value for value in (1, 2, 3, 2, 4, 6)], [1, 1, 1, 0, 0, 0]),
        "x bigint, target int",
    )
    assert association.anova(df, ["x"]).first()[-2:] == pytest.approx((2.4, 0.1963))


@pytest.mark.parametrize(
    ("correction", "expected"),
    [(True, (3.117239, 0.0775)), (False, (4.635989, 0.0313))],
)
def test_chi_square_on_2x2_contingency_table(spark, correction, expected):
    df = create_local_df(
        spark,
        [("a", 1)] * 10 + [("a", 0)] * 5 + [("b", 1)] * 3 + [("b", 0)] * 9,
        "x string, target int",
    )
    assert association.chi_square(df, ["x"], correction=correction).first()[
        -2:
    ] == pytest.approx(expected)


def test_correlation_is_shift_and_scale_invariant_and_null_for_constants(spark):
    df = spark.range(1_000, numPartitions=7).selectExpr(
        "id AS a", "1e12 - 3 * id AS b", "0.1D AS c"
    )
    actual = {
        (row.column_a, row.column_b): row.r
        for row in correlation.correlations(df, df.columns).collect()
    }
    assert actual == pytest.approx(
        {
            ("a", "a"): 1,
            ("b", "a"): -1,
            ("b", "b"): 1,
            ("c", "a"): None,
            ("c", "b"): None,
            ("c", "c"): None,
        }
    )


def test_correlation_uses_pairwise_complete_rows_across_batches(spark):
    df = spark.range(70_000, numPartitions=2).selectExpr(
        "IF(id % 7 = 0, NULL, id) AS a",
        "IF(id < 15000, NULL, sin(id) + id / 5e4) AS b",
        "IF(id < 15000, id, 3) AS c",
    )
    expected = df.toArrow().to_pandas().corr()
    for row in correlation.correlations(df, df.columns).collect():
        expected_r = expected[row.column_a][row.column_b]
        assert row.r == (
            None if np.isnan(expected_r) else pytest.approx(expected_r, abs=1e-12)
        )


def test_density_curves_are_close_to_exact_kde(spark, data_dir):
    employees = read_pandas(data_dir, "employees")
    curves = dict(
        list(
            statistics.density_curves(spark, data_dir)
            .toPandas()
            .groupby(["column_name", "scope"])
        )
    )
    for name in employees.columns[1:11]:
        column = employees[name].dropna()
        deviation = abs(column - column.median())
        for scope, values in {
            "all": column,
            "inside": column[deviation <= 3.5 * deviation.median() / 0.6745],
        }.items():
            assert ((name, scope) in curves) == (values.nunique() > 1)
            if values.nunique() > 1:
                curve = curves[name, scope].sort_values("point_no")
                bandwidth = values.std() * len(values) ** -0.2
                x = np.linspace(values.min(), values.max(), 200)
                kernels = np.exp(
                    -(((x[:, None] - values.to_numpy()) / bandwidth) ** 2) / 2
                )
                exact = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
                assert np.allclose(curve.x, x) and np.allclose(
                    curve.bandwidth, bandwidth
                )
                assert np.allclose(
                    curve.density, exact, rtol=0.005, atol=1e-5 / bandwidth
                )


def test_approximate_quartiles_are_within_rank_error(spark, data_dir):
    employees = read_pandas(data_dir, "employees")
    scopes = {
        "all": employees,
        "left": employees[employees.attrition == "Yes"],
        "stayed": employees[employees.attrition != "Yes"],
    }
    rows = statistics.approx_quartiles(spark, data_dir).collect()
    assert len(rows) == sum(
        table.iloc[:, 1:11].notna().any().sum() for table in scopes.values()
    )
    for row in rows:
        values = scopes[row.scope][row.column_name].dropna()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert all(
            is_within_rank_error(values, *pair)
            for pair in [(row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)]
        )


def test_approximate_outlier_bounds_are_within_rank_error_and_counts_are_exact(
    spark, data_dir
):
    employees = read_pandas(data_dir, "employees")
    rows = statistics.approx_outlier_bounds(spark, data_dir).collect()
    assert len(rows) == employees.iloc[:, 1:11].notna().any().sum()
    for row in rows:
        values = employees[row.column_name].dropna()
        assert row.n == len(values) and is_within_rank_error(values, row.median, 0.5)
        assert row.mad > 0 and is_within_rank_error(
            abs(values - row.median), 0 if row.mad == 1e-10 else row.mad, 0.5
        )
        assert (row.lower_bound, row.upper_bound) == (
            row.median - 3 * row.mad / 0.6745,
            row.median + 3 * row.mad / 0.6745,
        )
        assert (
            row.n_outside == (~values.between(row.lower_bound, row.upper_bound)).sum()
        )


def test_approximate_roc_auc_error_is_bounded_by_near_ties(spark, data_dir):
    scores = (
        read_pandas(data_dir, "holdout_scores")
        .dropna(subset="prediction_prob")
        .query("target in (0, 1)")
    )
    groups = {
        key: rows
        for key, rows in scores.groupby(["run_id", "dataset"])
        if rows.target.nunique() == 2
    }
    actual = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert {(row.run_id, row.dataset) for row in actual} == set(groups)
    for row in actual:
        rows = groups[row.run_id, row.dataset]
        positives, negatives = (
            rows.prediction_prob[rows.target == label].to_numpy() for label in (1, 0)
        )
        score_diffs = abs(positives[:, None] - negatives)
        tolerance = 1e-12 + np.mean((score_diffs > 0) & (score_diffs <= 0.001)) / 2
        assert (row.n_positive, row.n_negative) == score_diffs.shape
        assert (
            abs(row.roc_auc - compute_roc_auc(rows.target, rows.prediction_prob))
            <= tolerance
        )
