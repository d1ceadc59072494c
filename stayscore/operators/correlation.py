"""Pearson correlations of many columns at once, using pairwise-complete observations.

Spark's ``corr`` costs several divisions per pair and row, and fails on a constant column. Here each task
aggregates its rows into one set of moments per pair, an Arrow batch at a time, and Spark merges the partial results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscore.functions import sql
from stayscore.operators.stacking import slot_name_sql, pad_slots

_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``r`` for the correlation matrix's lower triangle and diagonal, ignoring null and NaN.

    ``r`` is null if either column is constant. This is detected by comparing min and max, because the
    floating-point variance of identical values may not be exactly zero.
    """
    pairs = [(a, b) for a in range(len(columns)) for b in range(a + 1)]
    numeric_df = df.selectExpr(
        *(f"{sql.number(name)} AS value_{index}" for index, name in enumerate(columns))
    )
    pair_window = "OVER (PARTITION BY slot)"
    mean_deltas = [
        f"mean_{side} - sum(n * mean_{side}) {pair_window} / sum(n) {pair_window} AS shift_{side}"
        for side in "ab"
    ]
    denominator = " * ".join(
        f"sqrt(sum(squares_{side} + n * shift_{side} * shift_{side}))" for side in "ab"
    )
    return (
        pad_slots(_moments_per_task(numeric_df, pairs), len(pairs))
        .selectExpr("*", *mean_deltas)
        .groupBy("slot")
        .agg(
            expr("bigint(coalesce(sum(n), 0)) AS n"),
            expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b) AS varies"),
            expr(
                f"try_divide(sum(products + n * shift_a * shift_b), {denominator}) AS r"
            ),
        )
        .selectExpr("*", slot_name_sql((columns[a] for a, _ in pairs), "column_a"))
        .selectExpr("*", slot_name_sql((columns[b] for _, b in pairs), "column_b"))
        .withColumn(
            "r",
            expr(
                "IF(varies, IF(column_a = column_b OR abs(r) > 1, signum(r), r), NULL)"
            ),
        )
        .select("column_a", "column_b", "n", "r")
    )


def _moments_per_task(
    numeric_df: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute the count, means, centred sums of squares and products, minima and maxima per task and column pair."""

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(pairs))
        means = np.zeros((len(pairs), 2))
        comoments = np.zeros((len(pairs), 2, 2))
        minima = np.full_like(means, np.inf)
        maxima = np.full_like(means, -np.inf)
        for batch in batches:
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            valid_masks = [~np.isnan(column) for column in values]
            for slot, (a, b) in enumerate(pairs):
                pair_mask = valid_masks[a] & valid_masks[b]
                points = np.array([values[a][pair_mask], values[b][pair_mask]])
                if n_points := points.shape[1]:
                    # Merge the batch moments using the parallel algorithm of Chan, Golub and LeVeque (1979).
                    mean = points.mean(axis=1)
                    centred = points - mean[:, None]
                    delta = mean - means[slot]
                    weight = n_points / (counts[slot] + n_points)
                    comoments[slot] += np.einsum("in,jn", centred, centred)
                    comoments[slot] += np.outer(delta, delta) * counts[slot] * weight
                    means[slot] += delta * weight
                    counts[slot] += n_points
                    minima[slot] = np.minimum(minima[slot], points.min(axis=1))
                    maxima[slot] = np.maximum(maxima[slot], points.max(axis=1))
        moments = [
            counts,
            *means.T,
            comoments[:, 0, 0],
            comoments[:, 1, 1],
            comoments[:, 0, 1],
            *minima.T,
            *maxima.T,
        ]
        yield pa.record_batch(
            [np.arange(len(pairs), dtype="int32"), *moments], ["slot", *_MOMENTS]
        ).filter(counts > 0)

    return numeric_df.mapInArrow(
        accumulate_moments,
        ", ".join(["slot int", *(f"{name} double" for name in _MOMENTS)]),
    )
