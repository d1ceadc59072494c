"""Tests for metrics, thresholds and ROC curves against hand-computed results for five rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col

from stayscore.functions.labels import predict_at_cutoff
from stayscore.operators import evaluation
from stayscore.session import create_local_df
from tests.helpers import assert_same_rows, collect_rows

GROUP_KEYS = ["run_id", "dataset"]


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        ("r", "test", target, probability)
        for target, probability in zip([0, 0, 0, 1, 1], [0.1, 0.4, 0.6, 0.35, 0.8])
    ]
    return create_local_df(
        spark, rows, "run_id string, dataset string, target int, prediction_prob double"
    )


def test_standard_metrics(scores):
    summary = evaluation.summarise_scores(scores, GROUP_KEYS, predict_at_cutoff(0.5))
    assert summary.first()[2:6] == (2, 1, 1, 1)
    assert evaluation.standard_metrics(summary, GROUP_KEYS).first()[
        2:
    ] == pytest.approx((5, 0.6, 0.6, 7 / 12, 0.6, 0.6, 4 / 6))


def test_confusion_counts_accepts_predictions_without_probabilities(scores):
    predictions = scores.selectExpr(
        "target", "int(prediction_prob > 0.3) AS prediction"
    )
    assert collect_rows(
        evaluation.confusion_counts(predictions, [], col("prediction") == 1)
    ) == [(1, 2, 0, 2)]


def test_roc_curve_starts_at_origin_and_ends_at_one(scores):
    expected = [
        (0, None, 0.0, 0.0),
        (1, 0.8, 0.0, 0.5),
        (2, 0.6, 1 / 3, 0.5),
        (3, 0.4, 2 / 3, 0.5),
        (4, 0.35, 2 / 3, 1.0),
        (5, 0.1, 1.0, 1.0),
    ]
    assert_same_rows(
        collect_rows(evaluation.roc_points(scores, GROUP_KEYS).drop(*GROUP_KEYS)),
        expected,
    )


def test_inverted_probabilities_give_complementary_auc(scores):
    inverted_scores = scores.withColumn("prediction_prob", 1 - col("prediction_prob"))
    assert evaluation.summarise_scores(
        inverted_scores, GROUP_KEYS, predict_at_cutoff(0.5)
    ).first().roc_auc == pytest.approx(1 - 4 / 6)
