"""Tests for the physical plan properties that determine whether a query scales to large inputs."""

from __future__ import annotations

import re

import pytest

from stayscore import hr
from stayscore.operators.cleaning import with_target
from stayscore.operators.splitting import stratify
from stayscore.queries import cleaning, evaluation, features, profiling
from stayscore.sources.exports import parse_lines
from stayscore.sources.tables import read_table

# HotSpot does not JIT-compile methods above this size, so they run several times slower.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture
def explain(spark, small_data, capsys):
    """Return a function that explains a query. AQE is disabled because it defers code generation until runtime."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def get_plan(query, mode):
        query(session, small_data).explain(mode)
        return capsys.readouterr().out

    return get_plan


def splitting(spark, data_dir):
    return stratify(
        with_target(read_table(spark, data_dir, "employees")), hr.EMPLOYEE_ID
    )


def parsing(spark, data_dir):
    return parse_lines(read_table(spark, data_dir, "export_files"))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_employees,
        cleaning.modified_zscores,
        features.satisfaction_versus_group_mode,
        splitting,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(explain, query):
    assert not re.search(
        r"\bExchange|Window|Python|Arrow|NestedLoop|Cartesian", explain(query, "simple")
    )


@pytest.mark.parametrize(
    "query", [cleaning.clean_employees, evaluation.class_reports, parsing]
)
def test_generated_methods_are_within_jit_limit(explain, query):
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(query, "codegen"))))
        <= JIT_LIMIT_BYTES
    )


def test_scans_use_column_pruning_and_predicate_pushdown(explain):
    assert "ReadSchema: struct<job_level:double,job_role:string>" in explain(
        profiling.role_level_counts, "formatted"
    )
    plan = explain(evaluation.threshold_sweep, "formatted")
    assert (
        re.search(r"PushedFilters: .*EqualTo\(dataset,validation\)", plan)
        and "scored_at" not in plan
    )


@pytest.mark.parametrize(
    "query", [evaluation.best_threshold_metrics, evaluation.roc_curve_points]
)
def test_exact_curves_and_auc_read_one_materialized_counts_table(
    spark, small_data, query
):
    input_dirs = {
        path.rsplit("/", 1)[0] for path in query(spark, small_data).inputFiles()
    }
    assert [input_dir.rsplit("/", 1)[1] for input_dir in input_dirs] == ["tally"]


def test_deduplicates_before_lookup_joins(explain):
    plan = explain(features.engineer_new_rows, "simple")
    assert plan.rindex("Join") < plan.index("HashAggregate")
