"""Compare each query that has a SQL equivalent with DuckDB on generated, edge-case, degenerate and empty tables."""

from __future__ import annotations

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from stayscore import queries
from tests.helpers import assert_same_rows, collect_rows, run_sql


def _pair_queries_with_sql() -> dict:
    """Pair each query function with the upper-case constant of the same name in the matching `_sql` module."""
    modules = {
        module_info.name: import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
    }
    return {
        name: (function, getattr(modules[f"{module_name}_sql"], name.upper()))
        for module_name, module in modules.items()
        for name, function in vars(module).items()
        if getattr(function, "__module__", None) == module.__name__
        and hasattr(modules.get(f"{module_name}_sql"), name.upper())
    }


QUERY_SQL_PAIRS = _pair_queries_with_sql()


@pytest.fixture(
    scope="module",
    params=["small_data", "awkward_data", "degenerate_data", "empty_data"],
)
def started(request, spark):
    """Yield a data directory and a future for each selected query running on it.

    The queries run concurrently because small jobs run sequentially leave most cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run(query):
        result = query(spark, data_dir)
        return result.columns, collect_rows(result)

    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(run, query)
            for name, (query, _) in QUERY_SQL_PAIRS.items()
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql(started, name):
    data_dir, futures = started
    expected_columns, expected_rows = run_sql(data_dir, QUERY_SQL_PAIRS[name][1])
    columns, rows = futures[name].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
