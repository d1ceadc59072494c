"""Compute summary statistics, histograms, density curves and box plot statistics. Null and NaN are ignored."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscore.functions import sql
from stayscore.hr import TARGET
from stayscore.operators.order_statistics import (
    QUARTILES,
    OrderStatistics,
    column_statistics,
    order_statistics,
)
from stayscore.operators.outliers import REPORT_THRESHOLD, OutlierLimits
from stayscore.operators.stacking import (
    per_slot,
    slot_name_sql,
    stack,
    stack_numbers,
    pad_slots,
)
from stayscore.session import create_local_df

QUARTILE_NAMES = ("q1", "median", "q3")
SCOPES = ("all", "inside")

# Binned kernel density estimation: the grid resolution, and the kernel's cutoff radius in bandwidths.
_CELLS_PER_BANDWIDTH = 16
_KERNEL_RADIUS = 6
_FENCE_TOLERANCE = 1e-9


def describe(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, OrderStatistics] | None = None,
) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles per column, reusing ``statistics`` if given."""
    statistics = statistics or column_statistics(df, columns, QUARTILES)
    aggregates = ["count(value) AS n", "avg(value) AS mean", "std(value) AS std"]
    return (
        pad_slots(stack_numbers(df, columns), len(columns))
        .groupBy("slot")
        .agg(
            *map(
                expr,
                [*aggregates, "min(value) AS min_value", "max(value) AS max_value"],
            )
        )
        .selectExpr(
            slot_name_sql(columns),
            "n",
            "mean",
            "std",
            "min_value",
            *_quartile_columns([statistics[name] for name in columns]),
            "max_value",
        )
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], scopes: Mapping[str, str], rank_error: float
) -> DataFrame:
    """Compute approximate quartiles per column and scope (a named SQL row filter), usually in a single scan.

    ``rank_error`` bounds the relative rank error of each quartile; count, min and max are exact.
    """
    series = list(product(columns, scopes))
    value_exprs = [
        f"IF({scopes[scope]}, {sql.number(name)}, NULL)" for name, scope in series
    ]
    rows = [
        (*series_key, stats.n, stats.minimum, *stats.quantiles.values(), stats.maximum)
        for series_key, stats in zip(
            series, order_statistics(df, value_exprs, QUARTILES, rank_error=rank_error)
        )
        if stats.n
    ]
    stats_schema = ", ".join(
        f"{name} double" for name in ("min_value", *QUARTILE_NAMES, "max_value")
    )
    return create_local_df(
        df.sparkSession,
        rows,
        f"column_name string, scope string, n bigint, {stats_schema}",
    )


def box_stats(df: DataFrame, columns: Sequence[str], target: str = TARGET) -> DataFrame:
    """Return exact quartiles, whiskers within 1.5 IQR and outlier counts for each column and class."""
    series = list(product(columns, (0, 1)))
    value_exprs = [
        f"IF({sql.ident(target)} = {label}, {sql.number(name)}, NULL)"
        for name, label in series
    ]
    statistics = order_statistics(df, value_exprs, QUARTILES)
    lower, upper = map(per_slot, zip(*map(_fences, statistics)))
    tolerance = sql.double(_FENCE_TOLERANCE)
    return (
        stack(df, value_exprs)
        .selectExpr(
            "*",
            f"value < {lower} - {tolerance} AS below",
            f"value > {upper} + {tolerance} AS above",
        )
        .groupBy("slot")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS n",
                    "count_if(below) AS n_below",
                    "count_if(above) AS n_above",
                ],
            ),
            expr("min(IF(below OR above, NULL, value)) AS smallest"),
            expr("max(IF(below OR above, NULL, value)) AS largest"),
        )
        .selectExpr("*", *_quartile_columns(statistics))
        .selectExpr(
            slot_name_sql(name for name, _ in series),
            f"{sql.array(label for _, label in series)}[slot] AS {sql.ident(target)}",
            "n",
            *QUARTILE_NAMES,
            "least(smallest, q1) AS whisker_low",
            "greatest(largest, q3) AS whisker_high",
            "n_below",
            "n_above",
        )
    )


class _Extent(NamedTuple):
    n: int = 0
    low: float = 0.0
    high: float = 0.0
    std: float | None = None


class DistributionProfiler:
    """Histograms and density curves of numeric columns, in two scopes: ``all`` values and those ``inside`` the limits.

    The constructor scans the data once to find each scope's range. Each result is then a single map-side aggregation.
    """

    def __init__(
        self, df: DataFrame, limits: OutlierLimits, threshold: float = REPORT_THRESHOLD
    ):
        self._series = list(product(limits.columns, SCOPES))
        self._values = (
            limits.stack(df, threshold)
            .selectExpr(
                "value",
                "explode(array(2 * slot, IF(inside, 2 * slot + 1, NULL))) AS slot",
            )
            .where("slot IS NOT NULL")
        )
        extents_df = self._values.groupBy("slot").agg(
            *map(expr, ["count(*)", "min(value)", "max(value)", "std(value)"])
        )
        extents_by_slot = {
            slot: _Extent(*extent) for slot, *extent in extents_df.collect()
        }
        self._extents = [
            extents_by_slot.get(slot, _Extent()) for slot in range(len(self._series))
        ]
        self._low = per_slot(extent.low for extent in self._extents)
        self._span = per_slot(extent.high - extent.low for extent in self._extents)

    def histograms(self, bins: int = 30) -> DataFrame:
        """Count values in equal-width bins, including empty bins. A scope with one distinct value has one bin."""
        scaled_value = f"coalesce(try_divide(value - {self._low}, {self._span}), 0D)"
        binned_df = self._values.selectExpr(
            "slot",
            f"int(least(floor({scaled_value} * {bins}), {bins - 1})) AS bin_no",
            "1 AS n",
        )
        bins_per_slot = [
            bins if extent.low < extent.high else min(extent.n, 1)
            for extent in self._extents
        ]
        return (
            binned_df.unionByName(
                self._grid(bins_per_slot, "bin_no"), allowMissingColumns=True
            )
            .groupBy("slot", "bin_no")
            .agg(expr("count(n) AS n"))
            .selectExpr(
                *self._names(),
                "bin_no",
                f"{self._low} + {self._span} * bin_no / {bins} AS bin_start",
                f"{self._low} + {self._span} * (bin_no + 1) / {bins} AS bin_end",
                "n",
            )
        )

    def densities(self, n_points: int = 200) -> DataFrame:
        """Estimate Gaussian kernel densities with Scott's bandwidth at evenly spaced points across each scope.

        Values are first binned into narrow cells, each represented by its mean. This keeps the error within
        0.1% of the kernel's peak at the same per-value cost as a histogram.
        """
        valid_extents = [
            extent if extent.low < extent.high and extent.std else None
            for extent in self._extents
        ]
        bandwidth = per_slot(
            extent and extent.std * extent.n**-0.2 for extent in valid_extents
        )
        step = f"({self._span} / {n_points - 1})"
        x = f"({self._low} + {self._span} * point_no / {n_points - 1})"
        contributions_df = (
            self._values.where(f"{bandwidth} IS NOT NULL")
            .groupBy(
                "slot",
                expr(
                    f"floor((value - {self._low}) / {bandwidth} * {_CELLS_PER_BANDWIDTH})"
                ),
            )
            .agg(expr("count(*) AS n"), expr("avg(value) AS centre"))
            .selectExpr("*", f"(centre - {self._low}) / {step} AS at")
            .selectExpr("*", f"{_KERNEL_RADIUS} * {bandwidth} / {step} AS reach")
            .selectExpr("*", "int(greatest(floor(at - reach), 0)) AS first")
            .selectExpr(
                "*",
                f"explode(sequence(first, int(least(ceil(at + reach), {n_points - 1})))) AS point_no",
            )
            .selectExpr(
                "slot",
                "point_no",
                f"n * exp(-pow(({x} - centre) / {bandwidth}, 2) / 2) AS mass",
            )
        )
        normaliser = per_slot(
            extent and extent.n * math.sqrt(math.tau) for extent in valid_extents
        )
        grid_df = self._grid(
            [n_points if extent else 0 for extent in valid_extents], "point_no"
        )
        return (
            contributions_df.unionByName(grid_df.selectExpr("*", "0D AS mass"))
            .groupBy("slot", "point_no")
            .agg(expr("sum(mass) AS mass"))
            .selectExpr(
                *self._names(),
                "point_no",
                f"{x} AS x",
                f"{bandwidth} AS bandwidth",
                f"mass / {normaliser} / {bandwidth} AS density",
            )
        )

    def _names(self) -> list[str]:
        names, scopes = zip(*self._series)
        return [slot_name_sql(names), slot_name_sql(scopes, "scope")]

    def _grid(self, sizes: Sequence[int], index_column: str) -> DataFrame:
        """Generate the indices 0 to ``sizes[slot] - 1`` for each slot."""
        slots_df = self._values.sparkSession.range(len(sizes), numPartitions=1)
        return (
            slots_df.selectExpr(
                "int(id) AS slot", f"{sql.array(sizes)}[int(id)] AS size"
            )
            .where("size > 0")
            .selectExpr("slot", f"explode(sequence(0, size - 1)) AS {index_column}")
        )


def _quartile_columns(statistics: Sequence[OrderStatistics]) -> list[str]:
    return [
        f"{per_slot(stats.quantiles[level] for stats in statistics)} AS {name}"
        for level, name in zip(QUARTILES, QUARTILE_NAMES)
    ]


def _fences(statistics: OrderStatistics) -> tuple[float | None, float | None]:
    if not statistics.n:
        return None, None
    q1, _, q3 = (statistics.quantiles[level] for level in QUARTILES)
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
