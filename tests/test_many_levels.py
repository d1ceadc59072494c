"""Tests for queries on high-cardinality departments: too many to broadcast, and far too many for dense encoding."""

from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest

from stayscore.operators.lookup import MAX_BROADCAST_ROWS
from stayscore.queries import (
    encoding,
    encoding_sql,
    features,
    features_sql,
    profiling,
    profiling_sql,
)
from tests import made_up
from tests.helpers import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = made_up.generate_edge_case_tables()
    templates = tables["employees"]
    n_rows = MAX_BROADCAST_ROWS * 8 // 5
    # Skew the data: a third of the employees share one department, and the rest each have a unique one.
    tables["employees"] = [
        templates[i % len(templates)]
        | {"employee_id": i, "department": f"Unit {i}" if i % 3 else "Care"}
        for i in range(n_rows)
    ]
    return made_up.write(tables, tmp_path_factory.mktemp("many-levels"))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        pytest.param(
            partial(encoding.one_hot_encode, sparse=True),
            encoding_sql.ONE_HOT_ENCODE,
            id="one_hot",
        ),
        pytest.param(
            encoding.encode_new_rows, encoding_sql.ENCODE_NEW_ROWS, id="new_rows"
        ),
        pytest.param(
            features.department_overtime_ratio,
            features_sql.DEPARTMENT_OVERTIME_RATIO,
            id="group_mean",
        ),
        pytest.param(profiling.level_counts, profiling_sql.LEVEL_COUNTS, id="ranks"),
    ],
)
def test_high_cardinality_query_matches_sql(spark, data_dir, query, expected):
    assert_same_rows(
        collect_rows(query(spark, data_dir)), run_sql(data_dir, expected)[1]
    )


@pytest.mark.parametrize(("levels", "sparse"), [(3, True), (10_050, False)])
def test_sparse_flag_sets_output_format_regardless_of_cardinality(
    spark, tmp_path, levels, sparse
):
    rows = [{"employee_id": i, "department": f"Unit {i:05}"} for i in range(levels)]
    made_up.write_file("employees", rows, tmp_path / "employees.parquet")
    encoding.one_hot_encode(spark, str(tmp_path), sparse, f"{tmp_path}/out")
    column = "positions" if sparse else f"department_Unit {levels - 1}"
    stored = pq.read_table(
        tmp_path / "out/employees", columns=["employee_id", column]
    ).sort_by("employee_id")
    assert stored[column].to_pylist() == (
        ["0", "1", "2"] if sparse else [False] * (levels - 1) + [True]
    )
