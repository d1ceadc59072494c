"""DuckDB reference SQL for the profiling queries."""

from stayscore.hr import CATEGORIES, FEATURES, LABEL, MEASURES, ORDINALS, SATISFACTION
from stayscore.queries.shared_sql import (
    SHEET_CTE,
    for_each_column,
    unpivot_sql,
    repaired,
)

_RAW = f"""raw AS (SELECT * REPLACE ({for_each_column("if(isfinite(@), @, NULL) AS @", [*MEASURES, "bonus_amount"])})
                   FROM employees)"""

ID_UNIQUENESS_CHECK = for_each_column(
    """SELECT '@' AS table_name, count(*) AS n_rows, count(*) - count(employee_id) AS n_null,
              (SELECT count(*) FROM (SELECT DISTINCT employee_id FROM @)) AS n_distinct,
              count(*) = count(DISTINCT employee_id) + least(n_null, 1) AS is_unique
       FROM @""",
    ["employees", "scoring_rows", "holdout_scores"],
    " UNION ALL ",
)

DROP_SPARSE_COLUMNS = f"WITH {_RAW} " + for_each_column(
    """SELECT '@' AS column_name, count(*) - count(@) AS n_missing, n_missing / nullif(count(*), 0) AS missing_share,
              coalesce(missing_share > 0.5, false) AS dropped
       FROM raw""",
    ["employee_id", *FEATURES, LABEL, "bonus_amount", "hr_note"],
    " UNION ALL ",
)

ROWS_WITH_MISSING_VALUES = f"""
    WITH {_RAW}
    SELECT employee_id, {for_each_column("(@ IS NULL)::INT", [*FEATURES, LABEL], " + ")} AS n_missing,
           concat_ws('|', {for_each_column("if(@ IS NULL, '@', NULL)", [*FEATURES, LABEL])}) AS missing_columns
    FROM raw WHERE n_missing > 0"""

QUOTED_TEXT_COLUMNS = for_each_column(
    """SELECT '@' AS column_name, count(@) AS n_values, count(*) FILTER (regexp_matches(@, '["'']')) AS n_quoted,
              n_quoted > 0 AS has_quotes
       FROM employees""",
    [SATISFACTION, *CATEGORIES, LABEL, "hr_note"],
    " UNION ALL ",
)

UNEXPECTED_SATISFACTION_VALUES = f"""
    SELECT raw_value, n_rows, {repaired("raw_value")} AS repaired,
           NOT coalesce(repaired IN (1, 2, 3, 4, 5), false) AS still_unexpected
    FROM (SELECT job_satisfaction AS raw_value, count(*) AS n_rows FROM employees GROUP BY 1)
    WHERE NOT coalesce(raw_value IN ('1', '2', '3', '4', '5'), false)"""

LEVEL_COUNTS = f"""
    WITH {SHEET_CTE}
    SELECT column_name, value AS level, count(*) AS n,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS level_rank
    FROM {unpivot_sql("sheet", [*CATEGORIES, LABEL])} WHERE value IS NOT NULL GROUP BY 1, 2"""

ROLE_LEVEL_COUNTS = """
    SELECT job_role, job_level, count(*) AS n FROM employees
    WHERE job_role IS NOT NULL AND isfinite(job_level) GROUP BY 1, 2"""

CLASS_SHARE_BY_LEVEL = f"""
    WITH {SHEET_CTE}, levelled AS (SELECT * REPLACE ({for_each_column("@::VARCHAR AS @", ORDINALS)}) FROM sheet)
    SELECT column_name, value AS level, count(*) FILTER (target = 1) AS n_yes, count(*) FILTER (target = 0) AS n_no,
           100 * n_yes / count(*) AS yes_pct, 100 * n_no / count(*) AS no_pct
    FROM {unpivot_sql("levelled", [*CATEGORIES, *ORDINALS])} WHERE value IS NOT NULL GROUP BY 1, 2"""
