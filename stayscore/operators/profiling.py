"""Data profiling for raw tables: key uniqueness, missing values, stray quotes and categorical levels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType

from stayscore.functions import sql
from stayscore.functions.numbers import format_decimal, has_quote
from stayscore.hr import TARGET
from stayscore.operators.running_totals import positions
from stayscore.operators.schema import (
    classify_columns,
    columns_of_type,
    missing_conditions,
)
from stayscore.operators.stacking import slot_name_sql, stack_numbers, stack_texts


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return a single-row summary of whether ``key`` is unique. Null counts as a value."""
    return (
        df.groupBy(expr(f"{sql.ident(key)} AS key"))
        .agg(expr("count(*) AS n"))
        .selectExpr(
            "coalesce(sum(n), 0) AS n_rows",
            "coalesce(sum(IF(key IS NULL, n, 0)), 0) AS n_null",
            "count(*) AS n_distinct",
        )
        .selectExpr("*", "n_distinct = n_rows AS is_unique")
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise if ``key`` has duplicate values."""
    key_stats = key_uniqueness(df, key).first()
    if not key_stats.is_unique:
        raise ValueError(
            f"{key} is not unique: {key_stats.n_distinct} values in {key_stats.n_rows} rows"
        )


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, column count and column types."""
    column_types = sql.literal(
        ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    )
    return df.selectExpr(
        "count(*) AS n_rows",
        f"{len(df.columns)} AS n_columns",
        f"{column_types} AS column_types",
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Return the count (``n_missing``) and fraction (``missing_share``) of null or NaN values in each column."""
    count_exprs = ", ".join(
        f"count_if({condition})"
        for condition in missing_conditions(df, df.columns).values()
    )
    return (
        df.selectExpr("count(*) AS n_rows", f"array({count_exprs}) AS counts")
        .selectExpr("n_rows", "posexplode(counts) AS (slot, n_missing)")
        .selectExpr(
            slot_name_sql(df.columns),
            "n_missing",
            "try_divide(n_missing, n_rows) AS missing_share",
        )
    )


def find_incomplete_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the key, ``n_missing`` and ``missing_columns`` for each row with missing values."""
    conditions = missing_conditions(df, columns)
    return df.selectExpr(
        sql.ident(key),
        f"{sql.count_true_conditions(conditions.values())} AS n_missing",
        f"{sql.concat_matching_names(conditions)} AS missing_columns",
    ).where("n_missing > 0")


def quote_profile(df: DataFrame) -> DataFrame:
    """Count the values containing a quote in each string column, which can indicate numbers entered as text."""
    columns = columns_of_type(df, StringType)
    count_structs = ", ".join(
        f"struct(count({column}), count_if({has_quote(column)}))"
        for column in map(sql.ident, columns)
    )
    counts_expr = f"CAST(array({count_structs}) AS array<struct<n_values: bigint, n_quoted: bigint>>) AS counts"
    return (
        df.agg(expr(counts_expr))
        .selectExpr("posexplode(counts) AS (slot, counts)")
        .selectExpr(
            slot_name_sql(columns), "counts.*", "counts.n_quoted > 0 AS has_quotes"
        )
    )


def count_invalid_values(
    df: DataFrame, column: str, allowed_values: Sequence[sql.Scalar]
) -> DataFrame:
    """Count the rows (``n_rows``) for each ``raw_value`` not in ``allowed_values``. Null is always invalid."""
    raw_value = col(sql.ident(column))
    return (
        df.where(raw_value.isNull() | ~raw_value.isin(*allowed_values))
        .groupBy(raw_value.alias("raw_value"))
        .agg(expr("count(*) AS n_rows"))
    )


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows (``n``) for each ``column_name`` and non-null ``level`` of the string columns."""
    counts_df = (
        stack_texts(df, columns).groupBy("slot", "value").agg(expr("count(*) AS n"))
    )
    return counts_df.selectExpr(slot_name_sql(columns), "value AS level", "n")


def ranked_level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``level_counts`` with a ``level_rank`` by descending frequency, breaking ties in code point order."""
    ranked_df = positions(
        level_counts(df, columns), ["column_name"], ["-n", "level"], "level_rank"
    )
    return ranked_df.selectExpr(
        "column_name", "level", "n", "int(level_rank) AS level_rank"
    )


def combination_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows (``n``) for each observed combination of ``columns``, excluding rows with missing values."""
    is_complete = sql.all_of(
        f"NOT ({is_missing})" for is_missing in missing_conditions(df, columns).values()
    )
    return (
        df.where(is_complete)
        .groupBy(*map(sql.ident, columns))
        .agg(expr("count(*) AS n"))
    )


def class_counts(stacked_df: DataFrame, target: str = TARGET) -> DataFrame:
    """Build a contingency table from stacked columns: ``n_yes`` and ``n_no`` counts per ``slot`` and ``value``."""
    label = sql.ident(target)
    return stacked_df.groupBy("slot", "value").agg(
        expr(f"count_if({label} = 1) AS n_yes"), expr(f"count_if({label} = 0) AS n_no")
    )


def class_shares(
    df: DataFrame, columns: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Compute the count and percentage of both target classes for each level of ``columns``."""
    column_kinds = classify_columns(df, columns)
    categorical_columns = [*column_kinds.text, *column_kinds.boolean]
    cast_df = sql.with_columns(
        df, {name: f"string({sql.ident(name)})" for name in column_kinds.boolean}
    )
    count_dfs = []
    if categorical_columns:
        counts_df = class_counts(
            stack_texts(cast_df, categorical_columns, [target]), target
        )
        count_dfs.append(
            counts_df.selectExpr(
                slot_name_sql(categorical_columns), "value AS level", "n_yes", "n_no"
            )
        )
    if column_kinds.numeric:
        counts_df = class_counts(
            stack_numbers(df, column_kinds.numeric, [target]), target
        )
        levels_df = counts_df.withColumn("level", format_decimal(col("value")))
        count_dfs.append(
            levels_df.selectExpr(
                slot_name_sql(column_kinds.numeric), "level", "n_yes", "n_no"
            )
        )
    return reduce(DataFrame.unionByName, count_dfs).selectExpr(
        "*",
        "n_yes * 100D / (n_yes + n_no) AS yes_pct",
        "n_no * 100D / (n_yes + n_no) AS no_pct",
    )
