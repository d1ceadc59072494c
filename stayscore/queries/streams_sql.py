"""DuckDB reference SQL for the streaming query results after all input has been processed."""

from stayscore.hr import MEASURES, TENURE_SPANS
from stayscore.queries.deliveries_sql import VALIDATED_LINES_CTES
from stayscore.queries.shared_sql import (
    CURRENT_METRICS_CTES,
    REQUESTS_CTES,
    SHEET_CTE,
    VALID_SCORES_CTE,
    any_outlier_sql,
    for_each_column,
    evaluation_cte,
    outlier_limits_cte,
    scoring_ctes,
)

STREAM_LATEST_RISK = f"""
    WITH RECURSIVE {REQUESTS_CTES}, {scoring_ctes("requests")}
    SELECT employee_id, request_id, as_of, prediction_prob, (prediction_prob >= 0.4)::INT AS prediction
    FROM scored WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY as_of DESC NULLS LAST, request_id DESC) = 1"""

STREAM_DAILY_PREDICTION_COUNTS = f"""
    WITH RECURSIVE {REQUESTS_CTES}, {scoring_ctes("requests")}
    SELECT as_of::DATE AS as_of_date, department, count(*) FILTER (prediction_prob >= 0.4) AS n_leave,
           count(*) FILTER (prediction_prob < 0.4) AS n_stay, avg(prediction_prob) AS mean_prob
    FROM scored WHERE as_of IS NOT NULL AND department IS NOT NULL GROUP BY 1, 2"""

STREAM_ROW_VALIDATION = f"""
    WITH {SHEET_CTE}, {REQUESTS_CTES}, {outlier_limits_cte("sheet", MEASURES)},
    filled AS (SELECT request_id, {for_each_column("coalesce(@, median_@) AS @", MEASURES)}, limits.* FROM requests, limits)
    SELECT request_id,
           CASE WHEN years_at_company <= 0 THEN 'no_tenure' WHEN age < 18 THEN 'under_age'
                WHEN {any_outlier_sql(MEASURES)} THEN 'outlier'
                WHEN {for_each_column("@ > years_at_company", TENURE_SPANS, " OR ")} THEN 'inconsistent' ELSE 'ok' END AS verdict
    FROM filled"""

STREAM_EXPORT_INGEST = f"""
    WITH {VALIDATED_LINES_CTES}
    SELECT file_id, {for_each_column("count(*) FILTER (status = '@') AS n_@", ["ok", "bad_shape", "bad_number"])},
           count(*) FILTER (status = 'ok' AND attrition = 'Yes') AS n_leavers
    FROM export_files LEFT JOIN judged USING (file_id) GROUP BY 1"""

STREAM_CONFUSION_COUNTS = f"""
    WITH {VALID_SCORES_CTE}, {evaluation_cte("usable", "prediction_prob >= 0.3232")}
    SELECT run_id, dataset, tn, fp, fn, tp, accuracy, balanced_accuracy FROM evaluated"""

STREAM_CURRENT_RUN_METRICS = (
    f"WITH {CURRENT_METRICS_CTES} SELECT * FROM current_metrics"
)
