"""DuckDB SQL fragments shared by the ``*_sql`` modules. ``*_CTE`` and ``*_CTES`` constants hold CTE definitions.

NaN is detected with ``isfinite`` because DuckDB may constant-fold ``isnan`` to false based on Parquet statistics,
which exclude NaN.
"""

from __future__ import annotations

from collections.abc import Iterable

from stayscore.hr import CATEGORIES, FEATURES, LABEL, MEASURES, NUMBERS, TENURE_SPANS

DERIVED_NUMERIC_COLUMNS = (
    "role_tenure_ratio",
    "promotion_tenure_ratio",
    "salary_hike_to_income",
    "dept_overtime_ratio",
    "tenure_performance",
)
DERIVED_TEXT_COLUMNS = (
    "satisfaction_to_job_role",
    "satisfaction_to_department",
    "distance_group",
    "age_group",
    "marital_gender",
    "overtime_satisfaction",
)


def for_each_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render ``template`` for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def unpivot_sql(table: str, columns: Iterable[str], id_columns: str = "target") -> str:
    """Build a subquery that unpivots to ``column_name``, ``place`` (column index) and ``value``, keeping nulls."""
    selects = (
        f"SELECT {id_columns}, '{name}' AS column_name, {index} AS place, {name} AS value FROM {table}"
        for index, name in enumerate(columns)
    )
    return f"({' UNION ALL '.join(selects)})"


def column_names_sql(columns: Iterable[str]) -> str:
    """Build a subquery with one ``column_name`` row per column."""
    return f"(SELECT unnest({list(columns)}) AS column_name)"


def mode_sql(table: str, column: str) -> str:
    """Build a scalar subquery for the mode of a column, breaking ties by the smallest value."""
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def repaired(column: str) -> str:
    """Build an expression that parses a satisfaction value as a number. Quoted values must be between 1 and 5."""
    unquoted = f"""trim(trim(trim({column}, '"'), ''''), ' ')"""
    return f"""CASE WHEN regexp_full_match({unquoted}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                     AND (NOT regexp_matches({column}, '["'']') OR TRY_CAST({unquoted} AS DOUBLE) BETWEEN 1 AND 5)
                    THEN TRY_CAST({unquoted} AS DOUBLE) END"""


def outlier_limits_cte(table: str, columns: Iterable[str]) -> str:
    """Build the single-row ``limits`` CTE with ``median_<column>`` and a nonzero ``mad_<column>``."""
    return f"""
        centres AS (SELECT {for_each_column("median(@) AS median_@", columns)} FROM {table}),
        spreads AS (SELECT {for_each_column("median(abs(@ - median_@)) AS spread_@", columns)} FROM {table}, centres),
        limits AS (SELECT centres.*, {for_each_column("if(spread_@ = 0, 1e-10, spread_@) AS mad_@", columns)}
                   FROM centres, spreads)"""


def any_outlier_sql(columns: Iterable[str]) -> str:
    """Build a predicate matching rows with any absolute modified z-score above 3. Requires a join to ``limits``."""
    return f"({for_each_column('coalesce(abs(0.6745 * (@ - median_@) / mad_@) > 3, false)', columns, ' OR ')})"


def cleaning_ctes(outlier_columns: Iterable[str] = NUMBERS) -> str:
    """Build the cleaning pipeline CTEs, from ``sheet`` through ``clean``."""
    return f"""{ELIGIBLE_CTES}, {outlier_limits_cte("eligible", outlier_columns)},
        inliers AS (SELECT eligible.* FROM eligible, limits WHERE NOT {any_outlier_sql(outlier_columns)}),
        clean AS (SELECT * FROM inliers WHERE {for_each_column("@ <= years_at_company", TENURE_SPANS, " AND ")})"""


def featured(table: str, training_table: str) -> str:
    """Build the ``featured`` CTE: ``table`` plus the eleven engineered features, fitted on ``training_table``."""
    mode_template = f"""usual_in_@ AS (
        SELECT @, job_satisfaction AS usual FROM {training_table} WHERE job_satisfaction IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY @ ORDER BY count(*) DESC, job_satisfaction) = 1)"""
    comparison_template = """CASE WHEN job_satisfaction > usual_in_@.usual THEN 'greater'
                       WHEN job_satisfaction = usual_in_@.usual THEN 'equal' ELSE 'less' END AS satisfaction_to_@"""
    return f"""
        {for_each_column(mode_template, ["job_role", "department"])},
        overtime AS (SELECT department, avg(if(over_time = 'Yes', 1, 0)) AS ratio FROM {training_table} GROUP BY 1),
        distances AS (SELECT quantile_cont(distance_from_home, [0.25, 0.5, 0.75]) AS q FROM {training_table}),
        featured AS (
            SELECT r.*,
                   years_in_current_role / nullif(years_at_company, 0) AS role_tenure_ratio,
                   years_since_last_promotion / nullif(years_at_company, 0) AS promotion_tenure_ratio,
                   percent_salary_hike / nullif(monthly_income, 0) AS salary_hike_to_income,
                   overtime.ratio AS dept_overtime_ratio,
                   years_at_company * performance_rating AS tenure_performance,
                   {for_each_column(comparison_template, ["job_role", "department"])},
                   CASE WHEN 0 < q[1] AND q[1] < q[2] AND q[2] < q[3] AND distance_from_home > 0 THEN
                        CASE WHEN distance_from_home <= q[1] THEN 'Close'
                             WHEN distance_from_home <= q[2] THEN 'Moderate'
                             WHEN distance_from_home <= q[3] THEN 'Far' ELSE 'Very Far' END END AS distance_group,
                   CASE WHEN age > 50 THEN '50+' WHEN age > 40 THEN '40-50'
                        WHEN age > 30 THEN '30-40' WHEN age > 0 THEN 'Under 30' END AS age_group,
                   marital_status || '_' || gender AS marital_gender,
                   over_time || '_' || job_satisfaction::VARCHAR AS overtime_satisfaction
            FROM {table} r
            LEFT JOIN usual_in_job_role ON usual_in_job_role.job_role = r.job_role
            LEFT JOIN usual_in_department ON usual_in_department.department = r.department
            LEFT JOIN overtime ON overtime.department = r.department, distances)"""


def scoring_ctes(table: str) -> str:
    """Build the recursive CTEs ending in ``scored``: ``table`` plus the current model's ``prediction_prob``."""
    return f"""
        numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {table}),
        nodes AS (SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true)
                  FROM model_trees WHERE run_id = 'r-current'),
        cells AS (SELECT row_no, column_name, value AS number, NULL::VARCHAR AS text
                  FROM {unpivot_sql("numbered", NUMBERS, "row_no")}
                  UNION ALL SELECT row_no, column_name, NULL, value FROM {unpivot_sql("numbered", CATEGORIES, "row_no")}),
        walk AS (
            SELECT row_no, tree_id, 0 AS node_no FROM numbered, (SELECT DISTINCT tree_id FROM nodes)
            UNION ALL
            SELECT walk.row_no, tree_id, CASE WHEN number IS NULL AND text IS NULL THEN missing_child
                                              WHEN number < threshold OR text = category THEN yes_child
                                              ELSE no_child END
            FROM walk JOIN nodes USING (tree_id, node_no)
            JOIN cells ON cells.row_no = walk.row_no AND column_name = feature),
        margins AS (SELECT row_no, sum(leaf_value ORDER BY tree_id) AS margin
                    FROM walk JOIN nodes USING (tree_id, node_no) WHERE feature IS NULL GROUP BY 1),
        scored AS (SELECT numbered.*, 1 / (1 + exp(-margin)) AS prediction_prob
                   FROM numbered JOIN margins USING (row_no))"""


def evaluation_cte(scores_table: str, prediction_expr: str) -> str:
    """Build the ``evaluated`` CTE: confusion counts, ROC AUC and all other metrics per ``run_id`` and ``dataset``."""
    return f"""
        ranked AS (
            SELECT *, {prediction_expr} AS predicted,
                   rank() OVER (PARTITION BY run_id, dataset ORDER BY prediction_prob)
                   + (count(*) OVER (PARTITION BY run_id, dataset, prediction_prob) - 1) / 2 AS mid_rank
            FROM {scores_table}),
        counted AS (
            SELECT run_id, dataset, count(*) AS n, count(*) FILTER (target = 0) AS n_0,
                   count(*) FILTER (target = 1) AS n_1,
                   count(*) FILTER (target = 0 AND NOT predicted) AS tn,
                   count(*) FILTER (target = 0 AND predicted) AS fp,
                   count(*) FILTER (target = 1 AND NOT predicted) AS fn,
                   count(*) FILTER (target = 1 AND predicted) AS tp,
                   (sum(mid_rank) FILTER (target = 1) - n_1 * (n_1 + 1) / 2) / nullif(n_0 * n_1, 0) AS roc_auc
            FROM ranked GROUP BY 1, 2),
        evaluated AS (
            SELECT *, coalesce(tn / nullif(tn + fn, 0), 0) AS precision_0, coalesce(tn / nullif(n_0, 0), 0) AS recall_0,
                   coalesce(tp / nullif(tp + fp, 0), 0) AS precision_1, coalesce(tp / nullif(n_1, 0), 0) AS recall_1,
                   {for_each_column("coalesce(2 / (1 / nullif(precision_@, 0) + 1 / recall_@), 0) AS f1_score_@", "01")},
                   {for_each_column('(@_0 * n_0 + @_1 * n_1) / n AS "@"', ["precision", "recall", "f1_score"])},
                   (tn + tp) / n AS accuracy, (recall_0 + recall_1) / if(n_0 * n_1 > 0, 2, 1) AS balanced_accuracy
            FROM counted)"""


SHEET_CTE = f"""
    sheet AS (SELECT * REPLACE ({for_each_column("if(isfinite(@), @, NULL) AS @", [*MEASURES, "bonus_amount"])},
                                {repaired("job_satisfaction")} AS job_satisfaction),
                     if(attrition = 'Yes', 1, 0) AS target
              FROM employees)"""

ELIGIBLE_CTES = f"""{SHEET_CTE},
    imputed AS (SELECT employee_id, {for_each_column("coalesce(@, (SELECT median(@) FROM sheet)) AS @", NUMBERS)},
                       {for_each_column(f"coalesce(@, {mode_sql('sheet', '@')}) AS @", [*CATEGORIES, LABEL])}
                FROM sheet),
    filled AS (SELECT employee_id, {for_each_column("@", FEATURES)}, if(attrition = 'Yes', 1, 0) AS target FROM imputed),
    eligible AS (SELECT * FROM filled WHERE years_at_company > 0 AND age >= 18)"""

REQUESTS_CTES = f"""
    sent AS (SELECT * REPLACE ({for_each_column("if(isfinite(@), @, NULL) AS @", NUMBERS)}) FROM scoring_rows),
    requests AS (SELECT DISTINCT ON (request_id) * FROM sent)"""

VALID_SCORES_CTE = "usable AS (SELECT * FROM holdout_scores WHERE target IN (0, 1) AND isfinite(prediction_prob))"

CURRENT_METRICS_CTES = """
    entries AS (SELECT * REPLACE (if(isfinite(metric_value), metric_value, NULL) AS metric_value) FROM run_metrics),
    current_metrics AS (
        SELECT * FROM entries QUALIFY row_number() OVER (
            PARTITION BY run_id, metric_name ORDER BY step DESC, logged_at DESC, metric_value DESC NULLS LAST) = 1)"""
