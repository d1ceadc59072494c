"""Queries for the individual cleaning steps and the full cleaning stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayscore import hr
from stayscore.functions import sql
from stayscore.functions.labels import strict_target
from stayscore.functions.numbers import repair_quoted_number
from stayscore.operators.cleaning import validate_upper_bound, with_target
from stayscore.operators.copies import drop_exact_duplicates
from stayscore.operators.imputation import Imputer, require_same_shape
from stayscore.operators.outliers import OutlierLimits
from stayscore.operators.profiling import combination_counts
from stayscore.plans.cleaning import CLEAN_COLUMNS, CleaningPlan
from stayscore.session import resolve_output_folder
from stayscore.sources.storage import write_tables
from stayscore.sources.tables import SHEET_COLUMNS, read_sheet, read_table, table_path

_IMPUTED_COLUMNS = (*hr.MEASURES, *hr.CATEGORIES)


def repair_quoted_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's raw satisfaction score and its parsed numeric value."""
    return read_table(spark, data_dir, "employees").select(
        hr.EMPLOYEE_ID,
        col(hr.SATISFACTION).alias("raw_value"),
        repair_quoted_number(hr.SATISFACTION).alias(hr.SATISFACTION),
    )


def impute_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with the median and missing categorical values with the mode."""
    employees = sql.select(
        read_table(spark, data_dir, "employees"), [hr.EMPLOYEE_ID, *_IMPUTED_COLUMNS]
    )
    imputed = Imputer.fit(employees, _IMPUTED_COLUMNS).transform(employees)
    require_same_shape(employees, imputed)
    return imputed


def impute_new_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an imputer on the HR sheet, then load it to impute the scoring requests."""
    path = f"{resolve_output_folder(spark, 'impute', output)}/fill_values.json"
    Imputer.fit(read_table(spark, data_dir, "employees"), _IMPUTED_COLUMNS).save(
        spark, path
    )
    requests = drop_exact_duplicates(
        sql.select(
            read_table(spark, data_dir, "scoring_rows"),
            [hr.REQUEST_ID, *_IMPUTED_COLUMNS],
        )
    )
    return Imputer.load(spark, path).transform(requests, count_as="n_filled")


def encode_target(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode the label as ``target`` and as ``strict_target``, which is null unless the label is Yes or No.

    Any other label maps to target 0, or fails the job if ``strict`` is set. The label column is required.
    """
    sheet = read_sheet(
        spark,
        table_path(data_dir, "employees"),
        SHEET_COLUMNS,
        required=[hr.EMPLOYEE_ID, hr.LABEL],
    )
    employees = with_target(sheet, strict=strict)
    return employees.select(
        hr.EMPLOYEE_ID,
        hr.LABEL,
        hr.TARGET,
        strict_target(col(hr.LABEL)).alias("strict_target"),
    )


def tenure_consistency_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate that no tenure span exceeds total tenure. Writes the valid rows, invalid rows and their counts."""
    employees = read_table(spark, data_dir, "employees")
    validated = validate_upper_bound(employees, hr.TENURE, hr.TENURE_SPANS)
    tables = {
        "valid": sql.select(validated.where("is_valid"), employees.columns),
        "invalid": sql.select(
            validated.where("NOT is_valid"),
            [hr.EMPLOYEE_ID, hr.TENURE, *hr.TENURE_SPANS],
        ),
        "counts": combination_counts(validated, ["is_valid"]),
    }
    write_tables(tables, resolve_output_folder(spark, "tenure-check", output))
    return validated.select(hr.EMPLOYEE_ID, "is_valid", "failed_columns")


def modified_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modified z-score and outlier flag for each employee and measure."""
    measures = _read_measures(spark, data_dir)
    return OutlierLimits.fit(measures, hr.MEASURES).flag(measures).drop(*hr.MEASURES)


def outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measure columns, excluding employees with an outlier in any of them."""
    measures = _read_measures(spark, data_dir)
    inliers = OutlierLimits.fit(measures, hr.MEASURES).remove_outliers(measures)
    return sql.with_columns(inliers, {name: sql.number(name) for name in hr.MEASURES})


def report_data_with_outliers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the first report dataset: eligible employees after repair and imputation, with outliers."""
    plan = CleaningPlan.fit(
        read_table(spark, data_dir, "employees"), outlier_columns=None
    )
    return sql.select(
        plan.write_report(resolve_output_folder(spark, "report-data", output)),
        CLEAN_COLUMNS,
    )


def clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees that pass all cleaning steps, with imputed values and the target column."""
    return sql.select(
        CleaningPlan.fit(read_table(spark, data_dir, "employees")).clean, CLEAN_COLUMNS
    )


def cleaning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning step and the attrition cases remaining after it."""
    return CleaningPlan.fit(
        sql.select(read_table(spark, data_dir, "employees"), SHEET_COLUMNS)
    ).step_counts()


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql.select(
        read_table(spark, data_dir, "employees"), [hr.EMPLOYEE_ID, *hr.MEASURES]
    )
