"""Feature engineering queries for the raw HR sheet, the cleaned sheet and scoring requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayscore import hr
from stayscore.functions import sql
from stayscore.operators.copies import drop_exact_duplicates
from stayscore.operators.features import Feature, FeatureSet
from stayscore.plans.cleaning import (
    CLEAN_COLUMNS,
    CleaningPlan,
    clean_sheet,
    with_numeric_satisfaction,
)
from stayscore.plans.hr_features import (
    STANDARD_FEATURES,
    fit_features,
    with_survey_fields,
)
from stayscore.plans.prepare import write_feature_report
from stayscore.session import cached, resolve_output_folder
from stayscore.sources.storage import write_table
from stayscore.sources.tables import read_table


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratios of time in role and time since promotion to tenure, and of salary hike to income."""
    return _compute_raw_sheet_features(
        spark,
        data_dir,
        ["role_tenure_ratio", "promotion_tenure_ratio", "salary_hike_to_income"],
    )


def income_to_department_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each employee's income to their department's mean income."""
    return _compute_raw_sheet_features(
        spark, data_dir, ["income_to_dept_mean"], keep=["department"]
    )


def satisfaction_versus_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's satisfaction with the mode for their job role and for their department."""
    return _compute_raw_sheet_features(
        spark, data_dir, ["satisfaction_to_job_role", "satisfaction_to_department"]
    )


def department_overtime_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each employee's department that works overtime."""
    return _compute_raw_sheet_features(
        spark, data_dir, ["dept_overtime_ratio"], keep=["department"]
    )


def distance_and_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin employees into commute distance quartiles and age groups."""
    return _compute_raw_sheet_features(spark, data_dir, ["distance_group", "age_group"])


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three pairwise feature crosses and the product of tenure and performance rating."""
    feature_names = [
        "marital_gender",
        "overtime_satisfaction",
        "performance_satisfaction",
        "tenure_performance",
    ]
    return _compute_raw_sheet_features(spark, data_dir, feature_names)


def random_survey_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate four reproducible placeholder survey answers for each employee."""
    return with_survey_fields(
        read_table(spark, data_dir, "employees").select(hr.EMPLOYEE_ID)
    )


def report_data_with_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the second report dataset: cleaned employee records with the standard features."""
    with cached(
        CleaningPlan.fit(read_table(spark, data_dir, "employees")).clean
    ) as clean_df:
        saved_df, features = write_feature_report(
            clean_df, resolve_output_folder(spark, "report-data", output)
        )
    return sql.select(saved_df, [*CLEAN_COLUMNS, *features.added])


def features_with_missing_columns(
    spark: SparkSession,
    data_dir: str,
    withheld: Sequence[str] = ("distance_from_home", "marital_status"),
    extra: Sequence[Feature] = (),
    output: str | None = None,
) -> DataFrame:
    """Report which standard and ``extra`` features can be built without the ``withheld`` columns.

    Writes the eligible employees with those features added.
    """
    eligible = CleaningPlan.fit(
        read_table(spark, data_dir, "employees"), outlier_columns=None
    ).eligible.drop(*withheld)
    features = FeatureSet.fit(eligible, [*STANDARD_FEATURES, *extra])
    saved_df = write_table(
        features.transform(eligible),
        resolve_output_folder(spark, "partial-features", output),
        "employees",
    )
    return features.report(saved_df).drop("error")


def engineer_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's group-relative and binned features using statistics fitted on the cleaned sheet."""
    feature_names = [
        "satisfaction_to_job_role",
        "satisfaction_to_department",
        "dept_overtime_ratio",
        "distance_group",
    ]
    input_columns = [
        "job_role",
        "department",
        hr.SATISFACTION,
        "over_time",
        "distance_from_home",
    ]
    with cached(
        sql.select(clean_sheet(read_table(spark, data_dir, "employees")), input_columns)
    ) as clean_df:
        features = fit_features(clean_df, feature_names)
    requests = drop_exact_duplicates(
        sql.select(
            read_table(spark, data_dir, "scoring_rows"), [hr.REQUEST_ID, *input_columns]
        )
    )
    return sql.select(features.transform(requests), [hr.REQUEST_ID, *feature_names])


def _compute_raw_sheet_features(
    spark: SparkSession,
    data_dir: str,
    feature_names: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    employees = with_numeric_satisfaction(read_table(spark, data_dir, "employees"))
    return sql.select(
        fit_features(employees, feature_names).transform(employees),
        [hr.EMPLOYEE_ID, *keep, *feature_names],
    )
