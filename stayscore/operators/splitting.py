"""Reproducible, exactly stratified splits and folds.

Each row gets a pseudorandom value derived from its key, and the exact per-class quantiles of these values are the
split thresholds. Computing the thresholds reads two columns and shuffles no rows; applying them is a projection.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from stayscore.functions import sql
from stayscore.functions.draws import uniform
from stayscore.hr import SEED, TARGET
from stayscore.operators.order_statistics import order_statistics
from stayscore.sources.storage import exists, require_path, write_table

log = logging.getLogger(__name__)

SPLIT = "split"
FOLD = "fold"
SHARES = {"train": 0.70, "validation": 0.15, "test": 0.15}


def stratify(
    df: DataFrame,
    key: str,
    output_column: str = SPLIT,
    weights: Mapping[sql.Scalar, float] = SHARES,
    among: str = "true",
    target: str = TARGET,
    seed: int = SEED,
) -> DataFrame:
    """Add ``output_column``, assigning each row to a split in ``weights``, stratified by the 0/1 ``target``.

    If ``key`` is unique, each split is within one row of its proportion of each class. Rows that do not match the
    SQL predicate ``among``, or belong to neither class, get null.
    """
    *leading_splits, last_split = weights
    levels = [
        total / sum(weights.values())
        for total in accumulate(weights[split] for split in leading_splits)
    ]
    random_expr = uniform(key, output_column, seed)
    class_predicates = [
        f"({among}) AND {sql.ident(target)} = {label}" for label in (0, 1)
    ]
    class_stats = order_statistics(
        df,
        [f"IF({predicate}, {random_expr}, NULL)" for predicate in class_predicates],
        levels,
    )
    branches = []
    for predicate, stats in zip(class_predicates, class_stats):
        when_clauses = " ".join(
            f"WHEN {random_expr} <= {sql.double(stats.quantiles[level])} THEN {sql.literal(split)}"
            for split, level in zip(leading_splits, levels)
        )
        branches.append(
            f"WHEN {predicate} THEN CASE {when_clauses} ELSE {sql.literal(last_split)} END"
        )
    return sql.with_columns(df, {output_column: f"CASE {' '.join(branches)} END"})


def assign_folds(
    df: DataFrame, key: str, n_folds: int, among: str = "true", seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column, distributing each class evenly across the folds."""
    return stratify(df, key, FOLD, dict.fromkeys(range(n_folds), 1), among, seed=seed)


def write_splits(
    df: DataFrame,
    folder: str,
    name: str = "sets",
    widen: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write all splits in one pass, partitioned as ``<name>/split=train`` etc., and return the written table.

    Each split can be read independently, even if empty. Row counts are observed during the write and logged. Each task
    sorts its rows by split, so pass any projection that adds many columns as ``widen``, which runs after the sort.
    """
    row_counts = Observation()
    observed_df = df.observe(
        row_counts,
        *(expr(f"count_if({SPLIT} = '{split}') AS {split}") for split in SHARES),
    )
    written_df = write_table(
        widen(observed_df.sortWithinPartitions(SPLIT)),
        folder,
        name,
        partition_by=[SPLIT],
    )
    log.info("Rows per set: %s", row_counts.get)
    for split in SHARES:
        if not exists(df.sparkSession, f"{folder}/{name}/{SPLIT}={split}"):
            write_table(
                widen(df).drop(SPLIT).limit(0), f"{folder}/{name}", f"{SPLIT}={split}"
            )
    return written_df


def read_split(
    spark: SparkSession, folder: str, split: str, name: str = "sets"
) -> DataFrame:
    """Read one split written by ``write_splits``; raise if it is missing."""
    return spark.read.parquet(require_path(spark, f"{folder}/{name}/{SPLIT}={split}"))
