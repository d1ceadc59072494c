"""Shared fixtures: a local Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stayscore-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    """The smallest generated dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """A dataset ten times the size of ``small_data``, large enough to evaluate model quality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """A few hundred edge-case rows with nulls, NaNs, ties, duplicates and unusual strings."""
    return made_up.write(
        made_up.generate_edge_case_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def degenerate_data(tmp_path_factory):
    """A dataset with all-null columns, constant columns and a single class."""
    return made_up.write(
        made_up.generate_degenerate_tables(), tmp_path_factory.mktemp("degenerate")
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """A dataset whose tables are all empty, except for a saved model."""
    return made_up.write(
        {"model_trees": made_up.generate_edge_case_tables()["model_trees"]},
        tmp_path_factory.mktemp("empty"),
    )
