"""Helpers for building safely escaped SQL expressions.

Wide projections are built as SQL strings because every ``Column`` operation is a JVM round trip, and a
few hundred of them take longer than a small job.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Scalar = str | float | int | None


def ident(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def literal(value: Scalar) -> str:
    """Return a SQL literal that Spark parses back to exactly the same value."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # An unescaped "${" would trigger variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return double(value) if isinstance(value, float) else f"({value})"


def double(value: float | None) -> str:
    """Return a SQL DOUBLE literal, or a typed null for ``None``."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def array(values: Iterable[Scalar]) -> str:
    """Return SQL for an array of literals."""
    return f"array({', '.join(map(literal, values))})"


def string_array(values: Iterable[str | None]) -> str:
    """Return SQL for a string array that keeps its type even when empty or all null."""
    return f"CAST({array(values)} AS array<string>)"


def number(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(CAST({ident(name)} AS DOUBLE), NULL)"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return SQL for a pipe-delimited list of the names whose condition is true, in input order."""
    parts = "".join(
        f", IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws('|'{parts})"


def count_true_conditions(conditions: Iterable[str]) -> str:
    """Return SQL that counts the conditions that are true for each row."""
    return " + ".join(f"IF({condition}, 1, 0)" for condition in conditions) or "0"


def all_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with AND."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like ``DataFrame.withColumns`` for SQL strings: replace existing columns in position and append new ones."""
    projection = {name: ident(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *(f"{expression} AS {ident(name)}" for name, expression in projection.items())
    )


def select(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, in the given order."""
    return df.selectExpr(*map(ident, columns))
