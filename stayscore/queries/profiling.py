"""Profiling queries for the raw tables: key uniqueness, missing values, quotes, level counts and class balance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stayscore import hr
from stayscore.functions import sql
from stayscore.functions.numbers import repair_quoted_number
from stayscore.operators import profiling
from stayscore.operators.cleaning import drop_sparse, with_target
from stayscore.plans.cleaning import with_numeric_satisfaction
from stayscore.session import resolve_output_folder
from stayscore.sources.storage import write_table
from stayscore.sources.tables import read_table

SATISFACTION_SCORES = (1, 2, 3, 4, 5)


def id_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the employee ID is a unique key in each table that contains it."""

    def check_uniqueness(table_name: str) -> DataFrame:
        uniqueness_df = profiling.key_uniqueness(
            read_table(spark, data_dir, table_name), hr.EMPLOYEE_ID
        )
        return uniqueness_df.selectExpr(f"{sql.literal(table_name)} AS table_name", "*")

    return reduce(
        DataFrame.union,
        map(check_uniqueness, ("employees", "scoring_rows", "holdout_scores")),
    )


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the employees table without columns that are over 50% missing. Return missing counts for all columns."""
    dense_df, profile_df = drop_sparse(read_table(spark, data_dir, "employees"))
    write_table(
        dense_df, resolve_output_folder(spark, "drop-sparse", output), "employees"
    )
    return profile_df


def rows_with_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with missing feature or label values, along with the affected columns."""
    return profiling.find_incomplete_rows(
        read_table(spark, data_dir, "employees"),
        hr.EMPLOYEE_ID,
        [*hr.FEATURES, hr.LABEL],
    )


def quoted_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag string columns that contain quotes, which may indicate numbers stored as text."""
    return profiling.quote_profile(read_table(spark, data_dir, "employees"))


def unexpected_satisfaction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid satisfaction values and flag those that remain invalid after repair."""
    allowed_values = [str(score) for score in SATISFACTION_SCORES]
    return (
        profiling.count_invalid_values(
            read_table(spark, data_dir, "employees"), hr.SATISFACTION, allowed_values
        )
        .withColumn("repaired", repair_quoted_number("raw_value"))
        .selectExpr(
            "*",
            f"array_contains({sql.array(SATISFACTION_SCORES)}, repaired) IS NOT TRUE AS still_unexpected",
        )
    )


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the levels of each categorical column and the label. The label counts show class balance."""
    return profiling.ranked_level_counts(
        read_table(spark, data_dir, "employees"), [*hr.CATEGORIES, hr.LABEL]
    )


def role_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by job role and job level."""
    return profiling.combination_counts(
        read_table(spark, data_dir, "employees"), ["job_role", "job_level"]
    )


def class_share_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition class counts and percentages for each level of the categorical and ordinal columns."""
    employees_df = with_target(
        with_numeric_satisfaction(read_table(spark, data_dir, "employees"))
    )
    return profiling.class_shares(employees_df, [*hr.CATEGORIES, *hr.ORDINALS])
