"""Missing value imputation using the median for numeric columns and the mode for string columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscore.functions import sql
from stayscore.operators.order_statistics import column_statistics
from stayscore.operators.profiling import level_counts
from stayscore.operators.schema import classify_columns, missing_conditions
from stayscore.session import run_in_parallel
from stayscore.sources.storage import JsonSerializable


@dataclass(frozen=True)
class Imputer(JsonSerializable):
    """Per-column fill values. A column that was entirely missing at fit time maps to None and is not imputed."""

    medians: dict[str, float | None]
    modes: dict[str, str | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Imputer:
        """Compute exact medians and modes, breaking mode ties by the smallest value. Boolean columns are skipped."""
        column_kinds = classify_columns(df, columns)
        column_stats, modes = run_in_parallel(
            df.sparkSession,
            [
                lambda: column_statistics(df, column_kinds.numeric),
                lambda: _compute_modes(df, column_kinds.text),
            ],
        )
        return cls({name: stats.median for name, stats in column_stats.items()}, modes)

    def transform(self, df: DataFrame, count_as: str | None = None) -> DataFrame:
        """Impute null and NaN values. If ``count_as`` is set, add it as a per-row count of imputed values."""
        column_exprs = {
            name: f"coalesce({sql.number(name)}, {sql.double(value)})"
            for name, value in self.medians.items()
        }
        column_exprs |= {
            name: f"coalesce({sql.ident(name)}, {sql.literal(value)})"
            for name, value in self.modes.items()
        }
        if count_as:
            imputable_columns = [
                name
                for name, value in (self.medians | self.modes).items()
                if value is not None
            ]
            column_exprs[count_as] = sql.count_true_conditions(
                missing_conditions(df, imputable_columns).values()
            )
        return sql.with_columns(df, column_exprs)


def require_same_shape(before_df: DataFrame, after_df: DataFrame) -> None:
    """Raise if the columns or row count changed. Counting rows reads no column data from a Parquet table."""
    if before_df.columns != after_df.columns:
        raise ValueError(
            f"Columns changed from {before_df.columns} to {after_df.columns}"
        )
    row_count_diff = (
        after_df.selectExpr("1 AS n")
        .union(before_df.selectExpr("-1 AS n"))
        .selectExpr("sum(n)")
        .first()[0]
    )
    if row_count_diff:
        raise ValueError(f"The number of rows changed by {row_count_diff}")


def _compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    if not columns:
        return {}
    modes_df = (
        level_counts(df, columns)
        .groupBy("column_name")
        .agg(expr("min(struct(-n, level)).level"))
    )
    return dict.fromkeys(columns) | dict(modes_df.collect())
