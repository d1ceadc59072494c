"""Expressions for binning numeric values into labelled categories."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def is_strictly_increasing(edges: Sequence[float | None]) -> bool:
    """Return whether the bin edges are non-null and strictly increasing."""
    return None not in edges and all(lower < upper for lower, upper in pairwise(edges))


def right_closed_bins(
    value: Column, edges: Sequence[float | None], labels: Sequence[str]
) -> Column:
    """Label values by bin: ``(edges[0], edges[1]]``, ``(edges[1], edges[2]]``, etc. The last bin has no upper bound.

    Values at or below the first edge map to null. If the edges are not strictly increasing, all values map to null.
    """
    binned = lit(None).cast("string")
    if is_strictly_increasing(edges):
        for edge, label in zip(edges, labels, strict=True):
            binned = when(value > edge, label).otherwise(binned)
    return binned


def compare_to_baseline(value: Column, baseline: Column) -> Column:
    """Label ``value`` as ``greater``, ``equal`` or ``less`` relative to ``baseline``. Nulls map to ``less``."""
    return (
        when(value > baseline, "greater")
        .when(value == baseline, "equal")
        .otherwise("less")
    )
