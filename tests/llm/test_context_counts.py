"""Tests for broadcast and joined context counts against an in-memory, per-bit reference implementation."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from stayscore.llm import context_counts
from stayscore.llm.context_counts import ContextCounts
from stayscore.llm.mixer import Contexts
from tests.llm.corpus import create_df, reference_bit_counts


@pytest.mark.parametrize(
    ("orders", "common"),
    [((1, 2, 3, 4, 5), 0), ((0, 2, 7), 500), ((1, 2, 3, 4, 5), 10**6)],
)
def test_per_context_counts_match_reference(spark, monkeypatch, orders, common):
    monkeypatch.setattr(context_counts, "_WINDOWS_AT_ONCE", 300)
    rng = np.random.default_rng(0)
    windows = rng.integers(2**64, size=2_500, dtype=np.uint64)
    signed_windows = windows.view(np.int64).tolist()
    weights = rng.choice([1, 1, 2, 10**12], 2_000).tolist()
    train_df = create_df(
        spark, list(zip(signed_windows, weights)), "window bigint, count bigint"
    )
    counts = ContextCounts.of(train_df, Contexts(orders), common)
    assert len(counts.predictors.common.value) <= common

    query_table = counts.attach(
        create_df(spark, list(zip(signed_windows)), "window bigint")
    ).toArrow()
    _, window_batches, outcomes = zip(
        *counts.predictors.outcomes(query_table.to_batches())
    )
    assert sorted(np.concatenate(window_batches)) == sorted(windows)
    expected = reference_bit_counts(
        Counter(dict(zip(windows.tolist(), weights))),
        np.concatenate(window_batches),
        orders,
    )
    # float32 rounding only affects sums that include the very large weights.
    np.testing.assert_allclose(np.concatenate(outcomes, axis=3), expected, rtol=3e-7)
