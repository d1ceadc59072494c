"""Compare exact quantiles and MADs with NumPy on distributions that are hard to bin in a histogram."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from stayscore.operators import order_statistics
from stayscore.operators.order_statistics import OrderStatistics, column_statistics
from stayscore.session import create_local_df
from tests.helpers import is_within_rank_error

QUANTILE_LEVELS = (0.0, 0.25, 0.5, 0.7, 1.0)


def generate_edge_case_columns(n):
    rng = np.random.default_rng(n)
    return {
        "smooth": rng.lognormal(8, 0.5, n),
        "around_zero": rng.normal(0, 1, n),
        "few_values": rng.integers(-2, 3, n) * 1.0,
        "one_hot_value": np.where(rng.random(n) < 0.4, 3.3, rng.normal(3.3, 1e-4, n)),
        "neighbouring_doubles": 1e15 + rng.integers(0, 4_000, n) / 8,
        "far_from_zero": 1e9 + rng.normal(0, 1, n) * 10.0 ** rng.integers(-6, 6, n),
        "all_magnitudes": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-320, 300, n),
        "constant": np.full(n, 0.1),
        "with_nan": np.where(np.arange(n) % 3 == 1, np.nan, rng.random(n)),
    }


@pytest.mark.parametrize("n", [1, 2, 5, 20_000, 20_001])
def test_quantiles_and_mad_are_exact(spark, n):
    columns = generate_edge_case_columns(n)
    stats = column_statistics(
        spark.createDataFrame(pa.table(columns)),
        list(columns),
        QUANTILE_LEVELS,
        mad=True,
    )
    for name, raw in columns.items():
        values = np.sort(raw[~np.isnan(raw)])
        assert stats[name].n == len(values), name
        assert stats[name].median == np.median(values), name
        assert stats[name].mad == np.median(abs(values - np.median(values))), name
        expected = pytest.approx(np.quantile(values, QUANTILE_LEVELS), rel=1e-15, abs=0)
        assert list(stats[name].quantiles.values()) == expected, name


def test_approximate_quantiles_and_mad_are_within_rank_error(spark):
    columns = generate_edge_case_columns(20_000)
    stats = column_statistics(
        spark.createDataFrame(pa.table(columns)),
        list(columns),
        QUANTILE_LEVELS,
        mad=True,
        rank_error=0.001,
    )
    for name, raw in columns.items():
        values = raw[~np.isnan(raw)]
        assert all(
            is_within_rank_error(values, stats[name].quantiles[level], level)
            for level in QUANTILE_LEVELS
        ), name
        assert is_within_rank_error(
            abs(values - stats[name].median), stats[name].mad, 0.5
        ), name


def test_all_missing_column_has_no_statistics(spark):
    df = create_local_df(spark, [(None, 1), (float("nan"), 2)], "a double, b int")
    assert column_statistics(df, ["a", "b"], mad=True) == {
        "a": OrderStatistics(0, {0.5: None}, None),
        "b": OrderStatistics(2, {0.5: 1.5}, 0.5, 1, 2),
    }


def test_collect_size_is_bounded_and_resolved_columns_are_not_rescanned(
    spark, monkeypatch
):
    scans = []
    count_cells = order_statistics._count_cells

    def count_cells_spy(*args):
        cells = count_cells(*args)
        scans.extend(
            [{slot: len(histogram.n) for slot, histogram in cells.items()}]
            if cells
            else []
        )
        return cells

    monkeypatch.setattr(order_statistics, "_count_cells", count_cells_spy)
    df = spark.range(2_000_001).selectExpr("id % 5 AS discrete", "id / 8 AS continuous")
    stats = column_statistics(df, df.columns, mad=True)
    assert (stats["continuous"].median, stats["continuous"].mad) == (125_000, 62_500)
    assert [list(scan) for scan in scans] == [[0, 1], [1]]
    assert max(sum(scan.values()) for scan in scans) < 50_000


def test_rejects_nondeterministic_input(spark):
    random_df = spark.range(50_000).selectExpr(
        "double(reflect('java.lang.Math', 'random')) AS x"
    )
    with pytest.raises(RuntimeError, match="changed between two scans"):
        column_statistics(
            random_df.selectExpr(*(f"x * {k} AS x{k}" for k in (1, 3, 5, 7))),
            ["x1", "x3", "x5", "x7"],
            mad=True,
        )
