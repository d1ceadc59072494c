"""Exploratory data analysis (EDA) report: dashboard tables before and after outlier removal."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from stayscore import hr
from stayscore.functions import sql
from stayscore.operators.correlation import correlations
from stayscore.operators.distributions import (
    QUARTILE_NAMES,
    DistributionProfiler,
    box_stats,
    describe,
)
from stayscore.operators.order_statistics import QUARTILES, column_statistics
from stayscore.operators.outliers import OutlierLimits, outlier_summary
from stayscore.operators.profiling import class_shares, combination_counts, shape
from stayscore.operators.schema import require_columns
from stayscore.plans.cleaning import REPORT_DATA
from stayscore.plans.hr_features import NUMERIC_COLUMNS, TEXT_COLUMNS
from stayscore.session import run_in_parallel, create_local_df
from stayscore.sources.storage import require_path, write_tables

PREVIEW_ROWS = 3


def eda_report(spark: SparkSession, prepared_path: str, folder: str) -> DataFrame:
    """Write EDA tables for both report datasets in ``prepared_path`` to ``<folder>/pre`` and ``<folder>/post``.

    Returns the main statistics in long format: ``dataset``, ``column_name``, ``item``, ``statistic``, ``value``.
    """

    def run_report(dataset: str, table: str) -> DataFrame:
        df = require_columns(
            spark.read.parquet(require_path(spark, f"{prepared_path}/{table}")),
            [hr.TARGET],
        )
        return _write_dataset_report(df, f"{folder}/{dataset}").selectExpr(
            f"{sql.literal(dataset)} AS dataset", "*"
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, [partial(run_report, *item) for item in REPORT_DATA.items()]
        ),
    )


def _write_dataset_report(df: DataFrame, folder: str) -> DataFrame:
    numeric_columns = [name for name in NUMERIC_COLUMNS if name in df.columns]
    text_columns = [name for name in TEXT_COLUMNS if name in df.columns]

    def write_counts() -> dict[str, DataFrame]:
        without_id_df = df.drop(hr.EMPLOYEE_ID)
        tables = {
            "correlations": correlations(df, [*numeric_columns, hr.TARGET]),
            "class_shares": class_shares(df, text_columns),
            "class_balance": combination_counts(df, [hr.TARGET]),
            "shape": shape(without_id_df),
            "preview": create_local_df(
                df.sparkSession, without_id_df.take(PREVIEW_ROWS), without_id_df.schema
            ),
        }
        return write_tables(tables, folder)

    def write_distributions() -> dict[str, DataFrame]:
        statistics = column_statistics(
            df, [*numeric_columns, hr.TARGET], QUARTILES, mad=True
        )
        limits = OutlierLimits.of({name: statistics[name] for name in numeric_columns})
        profiler = DistributionProfiler(df, limits)
        tables = {
            "describe": describe(df, list(statistics), statistics),
            "outliers": outlier_summary(df, limits),
            "histograms": profiler.histograms(),
            "densities": profiler.densities(),
        }
        return write_tables(tables, folder)

    def write_box_plots() -> dict[str, DataFrame]:
        return write_tables({"box_plots": box_stats(df, numeric_columns)}, folder)

    counts, distributions, box_plots = run_in_parallel(
        df.sparkSession, [write_counts, write_distributions, write_box_plots]
    )
    return _to_long_format(counts | distributions | box_plots, numeric_columns)


def _to_long_format(
    tables: Mapping[str, DataFrame], numeric_columns: list[str]
) -> DataFrame:
    quartiles = {name: name for name in QUARTILE_NAMES}
    summary = {
        "count": "n",
        "mean": "mean",
        "std": "std",
        "min": "min_value",
        **quartiles,
        "max": "max_value",
    }
    symmetric_corr_df = tables["correlations"].selectExpr(
        "r",
        "stack(2, column_a, column_b, nullif(column_b, column_a), column_a) AS (column_name, other)",
    )
    classes_df = tables["class_balance"].selectExpr(
        hr.TARGET, f"explode({sql.array(numeric_columns)}) AS column_name"
    )
    long_dfs = [
        _unpivot_statistics(tables["describe"], "''", summary),
        _unpivot_statistics(
            symmetric_corr_df.where("column_name IS NOT NULL"), "other", {"corr": "r"}
        ),
        _unpivot_statistics(tables["outliers"], "''", {"outliers": "n_outside"}),
        _unpivot_statistics(
            classes_df.join(tables["box_plots"], ["column_name", hr.TARGET], "left"),
            hr.TARGET,
            quartiles,
        ),
        _unpivot_statistics(
            tables["class_shares"],
            "level",
            {"count": "n_yes + n_no", "yes_pct": "yes_pct", "no_pct": "no_pct"},
        ),
    ]
    return reduce(DataFrame.union, long_dfs)


def _unpivot_statistics(
    df: DataFrame, item_expr: str, statistics: Mapping[str, str]
) -> DataFrame:
    pairs = ", ".join(
        f"{sql.literal(name)}, double({expr})" for name, expr in statistics.items()
    )
    return df.selectExpr(
        "column_name",
        f"string({item_expr}) AS item",
        f"explode(map({pairs})) AS (statistic, value)",
    )
