"""Exact quantiles and median absolute deviations, without sorting or shuffling the rows.

Spark's exact ``percentile`` collects all distinct values of a column in one task. Instead, the first scan here
builds a histogram of narrow log-scale bins, recording each bin's count, minimum and maximum. This resolves
every rank that falls in a single-valued bin, so discrete columns need no further work. Later scans read only
the unresolved columns and subdivide the few relevant bins until all ranks are resolved.

Each scan is a map-side aggregation whose output size is bounded regardless of the data: doubles span three
million bins (a typical column fills a few thousand), and a bin is split into 8,192 sub-bins. A quantile usually
takes two scans and at most five. If a small rank error is allowed, one scan is usually enough.
The input must be deterministic, returning the same rows on every scan.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscore.functions import sql
from stayscore.operators.stacking import stack

MEDIAN = (0.5,)
QUARTILES = (0.25, 0.5, 0.75)

# The logarithm of a double exceeds -746, so the product preserves the value's sign. Zero gets its own bin.
_FIRST_CELL = "coalesce(floor(signum(value) * (ln(abs(value)) + 746) * 1024), 0)"
_CUTS_PER_CELL = 8192


@dataclass(frozen=True)
class OrderStatistics:
    """Order statistics for one series. All statistics except ``n`` are None if the series is empty."""

    n: int
    quantiles: dict[float, float | None]
    mad: float | None = None
    minimum: float | None = None
    maximum: float | None = None

    @property
    def median(self) -> float | None:
        """The middle value, or the mean of the two middle values."""
        return self.quantiles[0.5]


def column_statistics(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float] = MEDIAN,
    mad: bool = False,
    rank_error: float = 0,
) -> dict[str, OrderStatistics]:
    """Compute order statistics for numeric columns, keyed by column name. Null and NaN values are ignored."""
    return dict(
        zip(
            columns,
            order_statistics(
                df, [sql.number(name) for name in columns], levels, mad, rank_error
            ),
        )
    )


def order_statistics(
    df: DataFrame,
    series: Sequence[str],
    levels: Sequence[float] = MEDIAN,
    mad: bool = False,
    rank_error: float = 0,
) -> list[OrderStatistics]:
    """Compute exact, linearly interpolated quantiles for several series at once.

    Each series is a SQL expression of type double that uses null, not NaN, for missing values. If ``mad`` is set,
    the median and the median absolute deviation are computed in the same scans. ``rank_error`` is the maximum
    allowed error in a result's rank, as a fraction of the number of values.
    """
    levels = sorted({*levels, *MEDIAN}) if mad else levels
    results = [OrderStatistics(0, dict.fromkeys(levels)) for _ in series]
    histograms = _count_cells(df, dict(enumerate(series)), _FIRST_CELL)
    while histograms:
        unresolved_masks = {}
        for slot, bins in histograms.items():
            results[slot], unresolved_mask = _estimate_statistics(
                bins, levels, mad, int(rank_error * bins.n.sum())
            )
            if unresolved_mask.any():
                unresolved_masks[slot] = unresolved_mask
        histograms = _refine_bins(df, series, histograms, unresolved_masks)
    return results


class _Bins(NamedTuple):
    """Disjoint histogram bins for a series, with the minimum, maximum and value count of each."""

    low: np.ndarray
    high: np.ndarray
    n: np.ndarray

    def where(self, mask: np.ndarray) -> _Bins:
        return _Bins(*(field[mask] for field in self))


class _QuantileBounds(NamedTuple):
    """Lower and upper bounds on a quantile, and a mask of the intervals to refine in order to tighten them."""

    low: float
    high: float
    doubtful: np.ndarray


def _count_cells(
    df: DataFrame, series: Mapping[int, str], cell: str, where: str = "true"
) -> dict[int, _Bins]:
    if not series:
        return {}
    bin_stats = (
        stack(df, series.values())
        .selectExpr("slot", "value", f"{cell} AS cell")
        .where(where)
        .groupBy("slot", "cell")
        .agg(
            expr("min(value) AS low"), expr("max(value) AS high"), expr("count(*) AS n")
        )
        .toArrow()
    )
    slots = bin_stats["slot"].to_numpy()
    bins = _Bins(*(bin_stats[field].to_numpy() for field in _Bins._fields))
    return {
        key: bins.where(slots == slot)
        for slot, key in enumerate(series)
        if slot in slots
    }


def _refine_bins(
    df: DataFrame,
    series: Sequence[str],
    histograms: Mapping[int, _Bins],
    unresolved_masks: Mapping[int, np.ndarray],
) -> dict[int, _Bins]:
    """Split the unresolved bins of each unresolved series into equal-width sub-bins."""
    branches = []
    for slot, (key, unresolved_mask) in enumerate(unresolved_masks.items()):
        for low, high, _ in zip(*histograms[key].where(unresolved_mask)):
            sub_bin_expr = f"floor((value - {sql.double(low)}) / {sql.double(high - low)} * {_CUTS_PER_CELL - 1})"
            in_bin = f"slot = {slot} AND value >= {sql.double(low)} AND value <= {sql.double(high)}"
            branches.append(
                f"WHEN {in_bin} THEN {len(branches) * _CUTS_PER_CELL} + {sub_bin_expr}"
            )
    unresolved_series = {key: series[key] for key in unresolved_masks}
    sub_bins = _count_cells(
        df, unresolved_series, f"CASE {' '.join(branches)} END", "cell IS NOT NULL"
    )
    refined_histograms = {}
    for key, unresolved_mask in unresolved_masks.items():
        if (
            key not in sub_bins
            or sub_bins[key].n.sum() != histograms[key].n[unresolved_mask].sum()
        ):
            raise RuntimeError(
                "The input changed between two scans; checkpoint it first"
            )
        refined_histograms[key] = _Bins(
            *map(
                np.concatenate,
                zip(histograms[key].where(~unresolved_mask), sub_bins[key]),
            )
        )
    return refined_histograms


def _estimate_statistics(
    bins: _Bins, levels: Sequence[float], mad: bool, rank_tolerance: int
) -> tuple[OrderStatistics, np.ndarray]:
    """Return the estimated statistics and a mask of the bins to refine to get within ``rank_tolerance`` ranks."""
    # Each bin's minimum and maximum are exact values. The rest are only known to lie between them.
    lows = np.concatenate([bins.low, bins.low, bins.high])
    highs = np.concatenate([bins.high, bins.low, bins.high])
    counts = np.concatenate(
        [np.maximum(bins.n - 2, 0), np.ones_like(bins.n), np.minimum(bins.n - 1, 1)]
    )

    bounds_by_level = {
        level: _compute_quantile_bounds(lows, highs, counts, level, rank_tolerance)
        for level in levels
    }
    unresolved_mask = np.any(
        [bounds.doubtful for bounds in bounds_by_level.values()], axis=0
    )
    mad_estimate = None
    if mad:
        median_bounds = bounds_by_level[0.5]
        min_deviations = np.maximum(
            0.0, np.maximum(lows - median_bounds.high, median_bounds.low - highs)
        )
        max_deviations = np.maximum(
            highs - median_bounds.low, median_bounds.high - lows
        )
        mad_estimate, _, mad_unresolved_mask = _compute_quantile_bounds(
            min_deviations, max_deviations, counts, 0.5, rank_tolerance
        )
        unresolved_mask |= mad_unresolved_mask

    quantiles = {level: bounds.low for level, bounds in bounds_by_level.items()}
    stats = OrderStatistics(
        int(bins.n.sum()),
        quantiles,
        mad_estimate,
        float(lows.min()),
        float(highs.max()),
    )
    return stats, unresolved_mask[: len(bins.n)] & (bins.low < bins.high)


def _compute_quantile_bounds(
    lows: np.ndarray,
    highs: np.ndarray,
    counts: np.ndarray,
    level: float,
    rank_tolerance: int,
) -> _QuantileBounds:
    """Compute bounds on a quantile, given that ``counts[i]`` values lie between ``lows[i]`` and ``highs[i]``."""
    max_rank = int(counts.sum()) - 1
    lower_rank = math.floor(max_rank * level)
    upper_rank = math.ceil(max_rank * level)
    *lower_bounds, max_estimate = _get_values_at_ranks(
        lows,
        counts,
        [lower_rank, upper_rank, min(lower_rank + rank_tolerance, max_rank)],
    )
    *upper_bounds, min_estimate = _get_values_at_ranks(
        highs, counts, [lower_rank, upper_rank, max(upper_rank - rank_tolerance, 0)]
    )
    low, high = (
        _interpolate(*pair, max_rank * level - lower_rank)
        for pair in (lower_bounds, upper_bounds)
    )
    if rank_tolerance and min_estimate <= max_estimate:
        # Any value in [min_estimate, max_estimate] is guaranteed to be within the rank tolerance.
        estimate = min(max(_interpolate(low, high, 0.5), min_estimate), max_estimate)
        return _QuantileBounds(estimate, estimate, np.zeros(len(counts), bool))
    return _QuantileBounds(
        low,
        high,
        (lower_bounds != upper_bounds)
        & (counts > 0)
        & (lows <= upper_bounds[1])
        & (highs >= lower_bounds[0]),
    )


def _get_values_at_ranks(
    values: np.ndarray, counts: np.ndarray, ranks: Sequence[int]
) -> list[float]:
    sort_indices = np.argsort(values)
    return values[sort_indices][
        np.searchsorted(np.cumsum(counts[sort_indices]), ranks, side="right")
    ].tolist()


def _interpolate(lower: float, upper: float, fraction: float) -> float:
    return lower if lower == upper else lower * (1 - fraction) + upper * fraction
