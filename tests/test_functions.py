"""Tests for column expressions against hand-computed results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, lit

from stayscore.functions import sql
from stayscore.functions.bins import compare_to_baseline, right_closed_bins
from stayscore.functions.numbers import format_decimal, repair_quoted_number
from stayscore.functions.tails import chi_square_upper_tail, f_upper_tail
from stayscore.plans.hr_features import AGE_EDGES, AGE_GROUPS
from stayscore.session import create_local_df


def evaluate(spark, expression, values, dtype):
    return [
        row[0]
        for row in create_local_df(spark, [(value,) for value in values], f"x {dtype}")
        .select(expression)
        .collect()
    ]


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "\\u0041",
        "%_\n",
        "",
        -0.1,
        1e-320,
        1.7e308,
        math.inf,
        -3,
        True,
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values


def test_quotes_column_names_with_special_characters(spark):
    name = "a.b `c`, d"
    assert (
        sql.with_columns(spark.range(1), {name: "7"})
        .selectExpr(sql.number(name))
        .first()[0]
        == 7
    )


def test_repairs_quoted_numbers_in_fixed_order(spark):
    # Synthetic examples of malformed cell values.
    cases = {
        '"3"': 3,
        "'4'": 4,
        '"7"': None,
        '"abc"': None,
        "7": 7,
        None: None,
        "'\"2\"'": None,
        "\"'2'\"": 2,
    }
    cases |= {
        ' "2" ': None,
        " 3": 3,
        "3\n": None,
        "1e0": None,
        "-1": -1,
        "2.50": 2.5,
        "x": None,
        "": None,
    }
    assert evaluate(spark, repair_quoted_number("x"), cases, "string") == list(
        cases.values()
    )


def test_range_check_optionally_applies_to_unquoted_numbers(spark):
    assert evaluate(
        spark, repair_quoted_number("x", bound_unquoted=True), ["7", "5", "0"], "string"
    ) == [None, 5, None]


def test_formats_numbers_without_scientific_notation(spark):
    cases = {
        3.0: "3.0",
        2.5: "2.5",
        -0.0: "0.0",
        1e7: "10000000.0",
        -12345678.25: "-12345678.25",
        1.5e-7: "0.00000015",
        None: None,
    }
    assert evaluate(spark, format_decimal(col("x")), cases, "double") == list(
        cases.values()
    )


def test_boundary_value_falls_in_lower_bin(spark):
    groups = evaluate(
        spark,
        right_closed_bins(col("x"), AGE_EDGES, AGE_GROUPS),
        [0, 18, 30, 31, 40, 50, 51, None],
        "int",
    )
    assert groups == [
        None,
        "Under 30",
        "Under 30",
        "30-40",
        "30-40",
        "40-50",
        "50+",
        None,
    ]


@pytest.mark.parametrize("edges", [(0, 1, 1, 2), (0, 0, 1, 2), (0, None, None, None)])
def test_bins_are_null_unless_edges_are_strictly_increasing(spark, edges):
    assert evaluate(
        spark, right_closed_bins(col("x"), edges, AGE_GROUPS), [1, 5], "int"
    ) == [None, None]


def test_null_compares_as_less_than_baseline(spark):
    assert evaluate(
        spark, compare_to_baseline(col("x"), lit(2)), [3, 2, 1, None], "int"
    ) == [
        "greater",
        "equal",
        "less",
        "less",
    ]


STATISTICS = [0.0, 1e-6, 0.3, 2.4, 7.0, 40.0, 1e9]


@pytest.mark.parametrize(
    ("dof", "closed_form"),
    [
        (1, lambda f: 1 - 2 / math.pi * math.atan(math.sqrt(f))),
        (2, lambda f: 1 - math.sqrt(f / (f + 2))),
        (4, lambda f: 1 - math.sqrt(f) * (f + 6) / (f + 4) ** 1.5),
        (10**12, lambda f: math.erfc(math.sqrt(f / 2))),
    ],
)
def test_f_tail_matches_closed_forms(spark, dof, closed_form):
    p_values = evaluate(
        spark, f_upper_tail("x", str(dof)), [*STATISTICS, None], "double"
    )
    assert p_values == pytest.approx([*map(closed_form, STATISTICS), None], abs=1e-8)


@pytest.mark.parametrize("dof", [1, 2, 40, 2_000])
def test_chi_square_tail_matches_closed_forms(spark, dof):
    def closed_form(x):
        if dof == 1 or x == 0:
            return math.erfc(math.sqrt(x / 2))
        return sum(
            math.exp(k * math.log(x / 2) - x / 2 - math.lgamma(k + 1))
            for k in range(dof // 2)
        )

    statistics = [*STATISTICS, 1.02 * dof]
    p_values = evaluate(
        spark, chi_square_upper_tail("x", str(dof)), statistics, "double"
    )
    assert p_values == pytest.approx(list(map(closed_form, statistics)), abs=1e-8)
