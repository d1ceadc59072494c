"""Standard scaling of numeric columns to zero mean and unit variance, and its inverse transform."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscore.functions import sql
from stayscore.operators.stacking import stack_numbers
from stayscore.sources.storage import JsonSerializable


@dataclass(frozen=True)
class Scaler(JsonSerializable):
    """Per-column mean and population standard deviation. Both are None for a column with no values.

    Used instead of MLlib's scaler, which requires vectors, rejects nulls and uses the sample standard deviation.
    """

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit the scaler, ignoring null and NaN values. Constant columns get a standard deviation of 1."""
        means = dict.fromkeys(columns)
        stddevs = dict.fromkeys(columns)
        if columns:
            agg_exprs = map(
                expr, ["avg(value)", "stddev_pop(value)", "min(value)", "max(value)"]
            )
            for slot, mean, stddev, min_value, max_value in (
                stack_numbers(df, columns).groupBy("slot").agg(*agg_exprs).collect()
            ):
                has_variance = min_value < max_value and stddev > 0
                means[columns[slot]], stddevs[columns[slot]] = (
                    (mean, stddev) if has_variance else (min_value, 1.0)
                )
        return cls(means, stddevs)

    @property
    def columns(self) -> list[str]:
        """The columns that are scaled."""
        return list(self.means)

    def scaled(self, column: str) -> str:
        """Build SQL that standardises one column, yielding null for missing values."""
        return f"({sql.number(column)} - {sql.double(self.means[column])}) / {sql.double(self.deviations[column])}"

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Standardise the columns in place, or into new columns if a ``prefix`` is given."""
        return sql.with_columns(
            df, {prefix + name: self.scaled(name) for name in self.columns}
        )

    def restore(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Invert ``transform`` for the given ``prefix``, restoring the original units and column names."""
        inverse_exprs = {
            name: f"{sql.number(prefix + name)} * {sql.double(self.deviations[name])} + {sql.double(mean)}"
            for name, mean in self.means.items()
        }
        return sql.with_columns(df, inverse_exprs)
