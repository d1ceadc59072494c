"""Tests that skew-aware operators match their naive equivalents and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from stayscore.functions.labels import predict_at_cutoff
from stayscore.operators import evaluation
from stayscore.operators.lookup import Lookup
from stayscore.operators.running_totals import (
    SLICE,
    positions,
    running_totals,
    with_slice_id,
)
from tests.helpers import compute_roc_auc, assert_same_rows, collect_rows

NUM_ROWS = 6_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third share one hot key, a sixth have a null key, and the rest form small groups."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id % 97) END AS key"
    return spark.range(NUM_ROWS).selectExpr(
        "id", key_expr, "pmod(xxhash64(id), 50) AS weight"
    )


def test_running_totals_match_window_function(skewed):
    order_by = ["-weight", "string(id)"]
    partition_clause = "PARTITION BY key"
    expected_df = skewed.selectExpr(
        "*",
        f"sum(weight) OVER ({partition_clause} ORDER BY {', '.join(order_by)})",
        f"sum(weight) OVER ({partition_clause})",
    )
    assert_same_rows(
        collect_rows(
            running_totals(
                skewed, ["key"], order_by, {"so_far": "weight"}, slice_rows=100
            )
        ),
        collect_rows(expected_df),
    )


def test_positions_match_row_number_per_group(skewed):
    expected_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id)"
    )
    assert_same_rows(
        collect_rows(positions(skewed, ["key"], ["id"], "place", slice_rows=8)),
        collect_rows(expected_df),
    )


def test_positions_are_global_without_partition_keys(skewed):
    numbered_df = positions(skewed, [], ["-id"], "place", slice_rows=100)
    assert (
        numbered_df.where(f"place != {NUM_ROWS} - id").isEmpty()
        and numbered_df.count() == NUM_ROWS
    )


def test_slice_size_is_bounded_for_nearly_equal_values(skewed):
    slice_sizes = (
        with_slice_id(skewed, ["key"], ["0.2D + id * 1e-13"], slice_rows=100)
        .groupBy("key", SLICE)
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 300


def test_auc_and_roc_curve_are_independent_of_slice_size(skewed):
    scores = skewed.selectExpr(
        "coalesce(key, 'none') AS run_id",
        "int(weight < 15) AS target",
        "pmod(xxhash64(id, 1), 900) / 1e3 - weight / 5e2 AS prediction_prob",
    )
    summary = evaluation.summarise_scores(
        scores, ["run_id"], predict_at_cutoff(0.5), slice_rows=40
    )
    scores_by_run = scores.toPandas().groupby("run_id")
    for row in summary.collect():
        run_pdf = scores_by_run.get_group(row.run_id)
        assert row.roc_auc == pytest.approx(
            compute_roc_auc(run_pdf.target, run_pdf.prediction_prob)
        )
        assert (
            row.tp == ((run_pdf.target == 1) & (run_pdf.prediction_prob >= 0.5)).sum()
        )
    curves = [
        collect_rows(evaluation.roc_points(scores, ["run_id"], slice_rows))
        for slice_rows in (40, 10**9)
    ]
    assert_same_rows(*curves)


def test_small_lookup_uses_broadcast_join_without_shuffle(skewed):
    lookup = Lookup.of(skewed.groupBy("key").agg(F.sum("weight").alias("total")), "key")
    plan = lookup.attach(skewed)._jdf.queryExecution().executedPlan().toString()
    assert (
        lookup.is_small
        and "BroadcastHashJoin" in plan
        and "Exchange hashpartitioning" not in plan
    )


def test_large_lookup_salts_hot_keys_and_matches_left_join(spark, skewed):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.createDataFrame(skewed.toArrow())
    lookup_df = (
        df.where("key IS DISTINCT FROM '5'")
        .groupBy("key")
        .agg(F.sum("weight").alias("total"))
    )
    lookup = Lookup.of(lookup_df, "key", max_rows=10)
    joined_df = lookup.attach(df, rows_per_task=50)
    assert not lookup.is_small
    assert_same_rows(
        collect_rows(joined_df),
        collect_rows(df.join(lookup_df, "key", "left").select(*df.columns, "total")),
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id())
            .agg(count("*").alias("count"), F.max("total"))
            .collect()
        )
        < NUM_ROWS / 4
    )


def test_salting_distributes_exact_duplicates_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(NUM_ROWS, numPartitions=24).selectExpr(
        "least(id, 1) AS key", "'same' AS _salt"
    )
    joined_df = Lookup.of(
        session.range(20).selectExpr("id AS key", "-id AS value"), "key", 10
    ).attach(df, 100)
    partition_sizes = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("value").alias("n"))
        .toPandas()
        .n
    )
    assert (
        joined_df.columns == ["key", "_salt", "value"]
        and partition_sizes.sum() == NUM_ROWS
        and partition_sizes.max() < NUM_ROWS / 2
    )
