"""DuckDB reference SQL for the cleaning queries."""

from stayscore.hr import CATEGORIES, MEASURES, TENURE_SPANS
from stayscore.queries.shared_sql import (
    ELIGIBLE_CTES,
    REQUESTS_CTES,
    SHEET_CTE,
    any_outlier_sql,
    cleaning_ctes,
    mode_sql,
    for_each_column,
    repaired,
    outlier_limits_cte,
)

_FILL_VALUES_CTE = f"""fills AS (SELECT {for_each_column("(SELECT median(@) FROM sheet) AS fill_@", MEASURES)},
                              {for_each_column(mode_sql("sheet", "@") + " AS fill_@", CATEGORIES)})"""
_IMPUTED_COLUMNS_SQL = for_each_column(
    "coalesce(r.@, fill_@) AS @", [*MEASURES, *CATEGORIES]
)

REPAIR_QUOTED_NUMBERS = f"""
    SELECT employee_id, job_satisfaction AS raw_value, {repaired("job_satisfaction")} AS job_satisfaction
    FROM employees"""

IMPUTE_MEDIAN_MODE = f"WITH {SHEET_CTE}, {_FILL_VALUES_CTE} SELECT employee_id, {_IMPUTED_COLUMNS_SQL} FROM sheet r, fills"

IMPUTE_NEW_ROWS = f"""
    WITH {SHEET_CTE}, {REQUESTS_CTES}, {_FILL_VALUES_CTE}
    SELECT request_id, {_IMPUTED_COLUMNS_SQL},
           {for_each_column("(r.@ IS NULL AND fill_@ IS NOT NULL)::INT", [*MEASURES, *CATEGORIES], " + ")} AS n_filled
    FROM requests r, fills"""

ENCODE_TARGET = """
    SELECT employee_id, attrition, if(attrition = 'Yes', 1, 0) AS target,
           CASE attrition WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS strict_target
    FROM employees"""

TENURE_CONSISTENCY_CHECK = f"""
    WITH {SHEET_CTE},
    checked AS (SELECT *, concat_ws('|', {for_each_column("if(@ <= years_at_company, NULL, '@')", TENURE_SPANS)}) AS failed
                FROM sheet)
    SELECT employee_id, failed = '' AS is_valid, failed AS failed_columns FROM checked"""

MODIFIED_ZSCORES = f"""
    WITH {SHEET_CTE}, {outlier_limits_cte("sheet", MEASURES)}
    SELECT employee_id, {for_each_column("0.6745 * (@ - median_@) / mad_@ AS z_@", MEASURES)},
           {for_each_column("coalesce(abs(z_@) > 3.5, false) AS anomaly_@", MEASURES)}
    FROM sheet, limits"""

OUTLIER_FILTER = f"""
    WITH {SHEET_CTE}, {outlier_limits_cte("sheet", MEASURES)}
    SELECT employee_id, {for_each_column("@", MEASURES)} FROM sheet, limits WHERE NOT {any_outlier_sql(MEASURES)}"""

REPORT_DATA_WITH_OUTLIERS = f"WITH {ELIGIBLE_CTES} SELECT * FROM eligible"

CLEAN_EMPLOYEES = f"WITH {cleaning_ctes()} SELECT * FROM clean"

CLEANING_STEP_COUNTS = f"""
    WITH {cleaning_ctes()},
    steps AS (
        SELECT 1 AS step_no, 'filled' AS step, count(*) AS n, count(*) FILTER (target = 1) AS leavers FROM filled
        UNION ALL SELECT 2, 'has_tenure', count(*), count(*) FILTER (target = 1) FROM filled WHERE years_at_company > 0
        UNION ALL SELECT 3, 'adult', count(*), count(*) FILTER (target = 1) FROM eligible
        UNION ALL SELECT 4, 'no_outlier', count(*), count(*) FILTER (target = 1) FROM inliers
        UNION ALL SELECT 5, 'consistent', count(*), count(*) FILTER (target = 1) FROM clean)
    SELECT step_no, step, lag(n, 1, n) OVER (ORDER BY step_no) AS rows_in, n AS rows_out,
           rows_in - rows_out AS rows_removed, leavers AS leavers_out
    FROM steps"""
