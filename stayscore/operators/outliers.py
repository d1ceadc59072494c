"""Outlier detection using the modified z-score, which is median-based and therefore robust to outliers."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscore.functions import sql
from stayscore.operators.order_statistics import OrderStatistics, column_statistics
from stayscore.operators.schema import missing_conditions
from stayscore.operators.stacking import (
    per_slot,
    slot_name_sql,
    stack_numbers,
    pad_slots,
)
from stayscore.sources.storage import JsonSerializable

# The MAD of a standard normal distribution, and the epsilon substituted for a zero MAD.
NORMAL_MAD = 0.6745
MAD_EPSILON = 1e-10
# Modified z-score thresholds for removing rows and for flagging them in reports.
REMOVAL_THRESHOLD = 3.0
REPORT_THRESHOLD = 3.5


@dataclass(frozen=True)
class OutlierLimits(JsonSerializable):
    """Per-column median and median absolute deviation (MAD). Both are None for a column with no values."""

    medians: dict[str, float | None]
    mads: dict[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], rank_error: float = 0
    ) -> OutlierLimits:
        """Compute medians and MADs for all columns in shared scans. Results are exact unless ``rank_error`` is set."""
        return cls.of(column_statistics(df, columns, mad=True, rank_error=rank_error))

    @classmethod
    def of(cls, column_stats: Mapping[str, OrderStatistics]) -> OutlierLimits:
        """Build the limits from order statistics that include the MAD."""
        return cls(
            {name: stats.median for name, stats in column_stats.items()},
            {name: stats.mad for name, stats in column_stats.items()},
        )

    @property
    def columns(self) -> list[str]:
        """The columns that have limits."""
        return list(self.medians)

    def with_nonzero_mads(self) -> OutlierLimits:
        """Replace zero MADs with ``MAD_EPSILON``, making any non-median value in those columns an outlier."""
        return OutlierLimits(
            self.medians,
            {name: MAD_EPSILON if mad == 0 else mad for name, mad in self.mads.items()},
        )

    def without_zero_mads(self) -> OutlierLimits:
        """Exclude mostly constant (zero MAD) and empty columns, for cases where ``MAD_EPSILON`` is too strict."""
        mads = {name: mad for name, mad in self.mads.items() if mad}
        return OutlierLimits({name: self.medians[name] for name in mads}, mads)

    def z_scores(self) -> dict[str, str]:
        """Build SQL for each column's modified z-score, which is null for missing values."""
        return {
            name: f"{sql.double(NORMAL_MAD)} * ({sql.number(name)} - {self._median(name)}) / {sql.double(mad)}"
            for name, mad in self.with_nonzero_mads().mads.items()
        }

    def within(self, threshold: float = REMOVAL_THRESHOLD) -> dict[str, str]:
        """Build a SQL condition per column with limits, true for non-missing values scoring within ``threshold``."""
        return {
            name: f"abs({sql.ident(name)} - {self._median(name)}) <= {sql.double(_max_inlier_distance(mad, threshold))}"
            for name, mad in self.with_nonzero_mads().mads.items()
            if mad is not None
        }

    def remove_outliers(
        self, df: DataFrame, threshold: float = REMOVAL_THRESHOLD
    ) -> DataFrame:
        """Drop rows where any column's absolute z-score exceeds ``threshold``. Missing values are never outliers."""
        inlier_conditions = self.within(threshold)
        return df.where(
            sql.all_of(
                f"{inlier_conditions[name]} OR {is_missing}"
                for name, is_missing in missing_conditions(
                    df, inlier_conditions
                ).items()
            )
        )

    def flag(self, df: DataFrame, threshold: float = REPORT_THRESHOLD) -> DataFrame:
        """Add ``z_<column>`` and ``anomaly_<column>`` for each column."""
        scored_df = sql.with_columns(
            df, {f"z_{name}": score for name, score in self.z_scores().items()}
        )
        outlier_conditions = {
            name: f"abs({sql.ident(f'z_{name}')}) > {sql.double(threshold)}"
            for name in self.columns
        }
        return sql.with_columns(
            scored_df,
            {
                f"anomaly_{name}": f"({condition}) IS TRUE"
                for name, condition in outlier_conditions.items()
            },
        )

    def reaches(self, threshold: float) -> list[float | None]:
        """Return, for each column, the distance from the median at which the z-score equals ``threshold``."""
        return [
            None if mad is None else threshold * mad / NORMAL_MAD
            for mad in self.mads.values()
        ]

    def stack(self, df: DataFrame, threshold: float = REPORT_THRESHOLD) -> DataFrame:
        """Unpivot the columns to long format, with an ``inside`` flag that is false for outliers."""
        is_inlier = f"abs(value - {per_slot(self.medians.values())}) <= {per_slot(self.reaches(threshold))}"
        return stack_numbers(df, self.columns).selectExpr(
            "slot", "value", f"{is_inlier} AS inside"
        )

    def _median(self, column: str) -> str:
        return sql.double(self.medians[column])


def outlier_summary(
    df: DataFrame, limits: OutlierLimits, threshold: float = REPORT_THRESHOLD
) -> DataFrame:
    """Summarise each column's bounds, outlier count, and mean and standard deviation with and without outliers."""
    median = per_slot(limits.medians.values())
    max_distance = per_slot(limits.reaches(threshold))
    lower = f"{median} - {max_distance}"
    upper = f"{median} + {max_distance}"
    values_df = stack_numbers(df, limits.columns).selectExpr(
        "slot",
        "value",
        f"IF(value >= {lower} AND value <= {upper}, value, NULL) AS inside",
    )
    moment_exprs = [
        "avg(value) AS mean",
        "std(value) AS std",
        "avg(inside) AS mean_inside",
        "std(inside) AS std_inside",
    ]
    return (
        pad_slots(values_df, len(limits.columns))
        .groupBy("slot")
        .agg(
            *map(
                expr, ["count(value) AS n", "count(inside) AS n_inside", *moment_exprs]
            )
        )
        .selectExpr(
            slot_name_sql(limits.columns),
            "n",
            f"{median} AS median",
            f"{per_slot(limits.mads.values())} AS mad",
            f"{lower} AS lower_bound",
            f"{upper} AS upper_bound",
            "n - n_inside AS n_outside",
            "mean",
            "std",
            "mean_inside",
            "std_inside",
        )
    )


def _max_inlier_distance(mad: float, threshold: float) -> float:
    """Return the largest distance from the median whose double-precision z-score does not exceed ``threshold``."""
    distance = threshold * mad / NORMAL_MAD
    candidates = (distance + offset * math.ulp(distance) / 2 for offset in range(-8, 9))
    return max(
        (
            candidate
            for candidate in candidates
            if NORMAL_MAD * candidate / mad <= threshold
        ),
        default=distance,
    )
