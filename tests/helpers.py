"""Result comparison helpers and plain Python reference implementations of the library's computations."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stayscore.sources.tables import TABLES, table_path


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    result = connection.sql(query)
    return list(result.columns), result.fetchall()


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read an entire input table into a pandas DataFrame."""
    return pd.read_parquet(table_path(data_dir, name))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples."""
    return [tuple(row) for row in df.collect()]


def collect_column(df: DataFrame, name: str) -> list:
    """Collect one column's values in row order."""
    return [row[name] for row in df.collect()]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        mismatches = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        ]
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual) == len(expected)


def compute_roc_auc(targets: Iterable[int], probabilities: Iterable[float]) -> float:
    """Compute ROC AUC by pairwise comparison of all positives and negatives."""
    targets = np.array(list(targets))
    probabilities = np.array(list(probabilities))
    differences = probabilities[targets == 1][:, None] - probabilities[targets == 0]
    return float(np.mean((np.sign(differences) + 1) / 2))


def is_within_rank_error(
    values: np.ndarray | pd.Series,
    estimate: float,
    quantile: float,
    error: float = 0.001,
) -> bool:
    """Return whether ``estimate`` is within the relative rank ``error``, plus one row, of the given quantile."""
    n = len(values)
    n_below = (values < estimate).sum()
    n_at_or_below = (values <= estimate).sum()
    return (
        n_below <= (quantile + error) * n + 1
        and n_at_or_below >= (quantile - error) * n - 1
    )


def evaluate_tree(
    nodes: list[dict], row: dict, features: set[str] | None = None, node_index: int = 0
) -> float:
    """Evaluate a tree for a row. Splits on features outside ``features`` use their children's cover-weighted mean."""
    node = nodes[node_index]
    if node.get("feature") is None:
        return node["leaf_value"]
    if features is not None and node["feature"] not in features:
        children = (node["yes_child"], node["no_child"])
        return (
            sum(
                evaluate_tree(nodes, row, features, child) * nodes[child]["cover"]
                for child in children
            )
            / node["cover"]
        )
    value = row[node["feature"]]
    if value is None or value != value:
        return evaluate_tree(nodes, row, features, node["missing_child"])
    matches_split = (
        value < node["threshold"]
        if node.get("category") is None
        else value == node["category"]
    )
    return evaluate_tree(
        nodes, row, features, node["yes_child" if matches_split else "no_child"]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
