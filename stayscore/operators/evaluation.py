"""Evaluate scored rows for any number of groups (runs, datasets) in a single job.

A scores DataFrame has a 0/1 ``target``, a ``prediction_prob`` and the grouping ``keys``. A decision
``rule`` is a predicate on the probability, from ``stayscore.functions.labels``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import repeat
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, when

from stayscore.functions import metrics, sql
from stayscore.functions.metrics import CLASS_METRICS, STANDARD_METRICS
from stayscore.hr import PROBABILITY, TARGET
from stayscore.operators.running_totals import (
    SLICE,
    SLICE_ROWS,
    running_totals,
    with_slice_id,
)
from stayscore.session import materialize_with_metrics

# Score counts that fit in this many slices do not justify the extra job that computes slice boundaries.
_SMALL_SLICE_COUNT = 10


class MaterializedScoreCounts(NamedTuple):
    """A ``tally`` result materialized to shared storage, with its row count. Usable in place of the original scores."""

    rows: DataFrame
    size: int


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 target and a probability that is neither null nor NaN."""
    return scores.where(
        f"{TARGET} IN (0, 1) AND {PROBABILITY} IS NOT NULL AND NOT isnan({PROBABILITY})"
    )


def tally(
    scores: DataFrame | MaterializedScoreCounts,
    keys: Sequence[str],
    probability_expr: str = PROBABILITY,
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and probability, optionally binned by ``probability_expr``."""
    if isinstance(scores, MaterializedScoreCounts):
        df = scores.rows
        aggregates = ["sum(positives) AS positives", "sum(negatives) AS negatives"]
    else:
        df = scores
        aggregates = [
            f"count_if({TARGET} = 1) AS positives",
            f"count_if({TARGET} = 0) AS negatives",
        ]
    return df.groupBy(*keys, F.expr(f"{probability_expr} AS {PROBABILITY}")).agg(
        *map(F.expr, aggregates)
    )


def materialize_score_counts(
    scores: DataFrame | MaterializedScoreCounts, keys: Sequence[str]
) -> MaterializedScoreCounts:
    """Materialize the ``tally`` result once for downstream reuse."""
    if isinstance(scores, MaterializedScoreCounts):
        return scores
    counts_df, observed_metrics = materialize_with_metrics(tally(scores, keys), "tally")
    return MaterializedScoreCounts(counts_df, observed_metrics["rows"])


def confusion_count_aggregates(rule: Column) -> list[Column]:
    """Build the aggregate expressions that compute the four confusion counts from a ``tally`` result."""
    cells = {
        "tn": (~rule, "negatives"),
        "fp": (rule, "negatives"),
        "fn": (~rule, "positives"),
        "tp": (rule, "positives"),
    }
    return [
        F.sum(when(condition, F.expr(column)).otherwise(0)).alias(name)
        for name, (condition, column) in cells.items()
    ]


def confusion_counts(scores: DataFrame, keys: Sequence[str], rule: Column) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group. ``rule`` may also test an existing prediction column."""
    counts_df = scores.selectExpr(
        "*", f"int({TARGET} = 1) AS positives", f"int({TARGET} = 0) AS negatives"
    )
    return counts_df.groupBy(*keys).agg(*confusion_count_aggregates(rule))


def summarise_scores(
    scores: DataFrame | MaterializedScoreCounts,
    keys: Sequence[str],
    rule: Column,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Compute confusion counts and the exact ``roc_auc`` per group. The AUC is null for single-class groups.

    The AUC is the fraction of (positive, negative) pairs that are ranked correctly, with ties counting as half.
    Pairs are counted within each slice of a group's probabilities, and then across slices.
    """
    counts_df, row_count = materialize_score_counts(scores, keys)
    is_small = row_count <= _SMALL_SLICE_COUNT * slice_rows
    sliced_df = (
        counts_df.withColumn(SLICE, lit(0))
        if is_small
        else with_slice_id(counts_df, keys, [PROBABILITY], slice_rows)
    )
    slice_totals_df = (
        sliced_df.selectExpr(
            "*",
            f"positives * ({_cumulative_negatives_sql([*keys, SLICE], PROBABILITY)} - negatives / 2) AS wins",
        )
        .groupBy(*keys, SLICE)
        .agg(F.expr("sum(wins) AS wins"), *confusion_count_aggregates(rule))
        .selectExpr("*", "tn + fp AS negatives")
    )
    return (
        slice_totals_df.withColumn(
            "wins",
            F.expr(
                f"wins + double(fn + tp) * ({_cumulative_negatives_sql(keys, SLICE)} - negatives)"
            ),
        )
        .groupBy(*keys)
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in metrics.CONFUSION_COUNTS),
            F.expr(
                "try_divide(sum(wins), double(sum(fn + tp)) * sum(negatives)) AS roc_auc"
            ),
        )
    )


def approx_roc_auc(
    scores: DataFrame, keys: Sequence[str], bins: int = 1024
) -> DataFrame:
    """Approximate the ROC AUC per group with both classes, treating scores in the same equal-width bin as ties."""
    return (
        tally(scores, keys, f"floor({PROBABILITY} * {bins})")
        .selectExpr(
            "*",
            f"positives * ({_cumulative_negatives_sql(keys, PROBABILITY)} - negatives / 2) AS wins",
        )
        .groupBy(*keys)
        .agg(
            *map(
                F.expr,
                [
                    "sum(positives) AS n_positive",
                    "sum(negatives) AS n_negative",
                    "sum(wins) AS wins",
                ],
            )
        )
        .where("n_positive > 0 AND n_negative > 0")
        .selectExpr(
            *keys,
            "n_positive",
            "n_negative",
            "try_divide(wins, double(n_positive) * n_negative) AS roc_auc",
        )
    )


def roc_points(
    scores: DataFrame, keys: Sequence[str], slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return the full ROC curve per group with both classes: the origin, then one point per distinct probability."""
    sum_exprs = {"point_no": "1", "tp": "positives", "fp": "negatives"}
    return (
        running_totals(
            materialize_score_counts(scores, keys).rows,
            keys,
            [f"-{PROBABILITY}"],
            sum_exprs,
            slice_rows,
        )
        .where("tp_total > 0 AND fp_total > 0")
        .selectExpr(
            "*",
            "explode(IF(point_no = 1, array(true, false), array(false))) AS is_origin",
        )
        .selectExpr(
            *keys,
            "IF(is_origin, 0, point_no) AS point_no",
            f"IF(is_origin, NULL, {PROBABILITY}) AS threshold",
            "IF(is_origin, 0D, fp / fp_total) AS fpr",
            "IF(is_origin, 0D, tp / tp_total) AS tpr",
        )
    )


def standard_metrics(summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive ``n_rows`` and the six standard metrics from ``summarise_scores``, weighting class metrics by support."""
    metric_exprs = [
        f"{formula} AS {name}" for name, formula in metrics.OVERALL_METRICS.items()
    ]
    return summary_df.selectExpr(
        *keys, f"{metrics.TOTAL_COUNT} AS n_rows", *metric_exprs, "roc_auc"
    )


def to_metric_entries(metrics_df: DataFrame, prefix: str = "") -> DataFrame:
    """Unpivot ``standard_metrics`` keyed by ``run_id`` into metric log entries, dropping null metrics."""
    entries_df = metrics_df.unpivot(
        "run_id", list(STANDARD_METRICS), "metric_name", "metric_value"
    )
    prefixed_df = entries_df.withColumn(
        "metric_name", concat(lit(prefix), "metric_name")
    )
    return prefixed_df.where("metric_value IS NOT NULL")


def confusion_matrix(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, with columns ``actual``, ``predicted`` and ``n``."""
    return counts_df.selectExpr(
        *keys,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)",
    )


def class_metrics(
    counts_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Compute precision, recall and F1 from confusion counts, with one row per ``class_label``."""
    stack_args = ", ".join(
        f"{label}, {', '.join(metrics.class_metric_sql(metric, label) for metric in CLASS_METRICS)}"
        for label in (0, 1)
    )
    return counts_df.selectExpr(
        *passthrough_columns,
        f"stack(2, {stack_args}) AS (class_label, {', '.join(CLASS_METRICS)})",
    )


def with_class_report(counts_df: DataFrame) -> DataFrame:
    """Add a ``class_report`` array with entries for each class present, accuracy, and macro and weighted averages."""

    def build_entry(
        label: str,
        metric_exprs: Iterable[str],
        support: str = "_class_0.support + _class_1.support",
    ) -> str:
        fields = ", ".join(
            f"{expr} AS {metric}" for expr, metric in zip(metric_exprs, CLASS_METRICS)
        )
        return f"struct({sql.literal(label)} AS label, {fields}, {support} AS support)"

    def build_averages(weight_0: str, weight_1: str) -> list[str]:
        total = f"({weight_0} + {weight_1})"
        return [
            f"(_class_0.{name} * {weight_0} + _class_1.{name} * {weight_1}) / {total}"
            for name in CLASS_METRICS
        ]

    temp_columns = {"_accuracy": metrics.ACCURACY}
    for label in (0, 1):
        metric_exprs = [
            metrics.class_metric_sql(metric, label) for metric in CLASS_METRICS
        ]
        temp_columns[f"_class_{label}"] = build_entry(
            str(label), metric_exprs, metrics.support(label)
        )
        temp_columns[f"_occurs_{label}"] = metrics.class_is_present(label)
    overall_entries = [
        build_entry("accuracy", repeat("_accuracy")),
        build_entry("macro avg", build_averages("int(_occurs_0)", "int(_occurs_1)")),
        build_entry(
            "weighted avg", build_averages("_class_0.support", "_class_1.support")
        ),
    ]
    class_entries = "IF(_occurs_0, array(_class_0), array()), IF(_occurs_1, array(_class_1), array())"
    report_expr = (
        f"concat({class_entries}, array({', '.join(overall_entries)})) AS class_report"
    )
    return (
        sql.with_columns(counts_df, temp_columns)
        .selectExpr("*", report_expr)
        .drop(*temp_columns)
    )


def class_report(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the classification report for each group, with one row per entry."""
    # With plain inline, Spark would evaluate each report a second time just to check that it is not empty.
    return with_class_report(counts_df).selectExpr(*keys, "inline_outer(class_report)")


def _cumulative_negatives_sql(partition_by: Sequence[str], order_by: str) -> str:
    return f"sum(negatives) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
