"""DuckDB reference SQL for the feature engineering queries."""

from stayscore.queries.shared_sql import (
    DERIVED_NUMERIC_COLUMNS,
    DERIVED_TEXT_COLUMNS,
    ELIGIBLE_CTES,
    REQUESTS_CTES,
    SHEET_CTE,
    cleaning_ctes,
    for_each_column,
    featured,
)

_RAW_FEATURES = f"WITH {SHEET_CTE}, {featured('sheet', 'sheet')} SELECT employee_id"

RATIO_FEATURES = f"{_RAW_FEATURES}, role_tenure_ratio, promotion_tenure_ratio, salary_hike_to_income FROM featured"

INCOME_TO_DEPARTMENT_MEAN = f"""
    WITH {SHEET_CTE}
    SELECT employee_id, department,
           if(department IS NULL, NULL, monthly_income / nullif(avg(monthly_income) OVER (PARTITION BY department), 0))
           AS income_to_dept_mean
    FROM sheet"""

SATISFACTION_VERSUS_GROUP_MODE = f"{_RAW_FEATURES}, satisfaction_to_job_role, satisfaction_to_department FROM featured"

DEPARTMENT_OVERTIME_RATIO = (
    f"{_RAW_FEATURES}, department, dept_overtime_ratio FROM featured"
)

DISTANCE_AND_AGE_GROUPS = f"{_RAW_FEATURES}, distance_group, age_group FROM featured"

INTERACTION_FEATURES = f"""
    {_RAW_FEATURES}, marital_gender, overtime_satisfaction,
    performance_rating::VARCHAR || '_' || job_satisfaction::VARCHAR AS performance_satisfaction, tenure_performance
    FROM featured"""

REPORT_DATA_WITH_FEATURES = (
    f"WITH {cleaning_ctes()}, {featured('clean', 'clean')} SELECT * FROM featured"
)

_BUILDABLE_FEATURES = [
    name
    for name in (*DERIVED_NUMERIC_COLUMNS, *DERIVED_TEXT_COLUMNS)
    if name not in ("distance_group", "marital_gender")
]

FEATURES_WITH_MISSING_COLUMNS = f"""
    WITH {ELIGIBLE_CTES}, {featured("eligible", "eligible")}
    SELECT 'distance_group' AS feature, false AS applied, 'distance_from_home' AS missing_columns,
           NULL::BIGINT AS n_null, NULL::BIGINT AS n_distinct
    UNION ALL SELECT 'marital_gender', false, 'marital_status', NULL, NULL
    {for_each_column("UNION ALL SELECT '@', true, '', count(*) - count(@), count(DISTINCT @) FROM featured", _BUILDABLE_FEATURES, " ")}"""

ENGINEER_NEW_ROWS = f"""
    WITH {cleaning_ctes()}, {REQUESTS_CTES}, {featured("requests", "clean")}
    SELECT request_id, satisfaction_to_job_role, satisfaction_to_department, dept_overtime_ratio, distance_group
    FROM featured"""
