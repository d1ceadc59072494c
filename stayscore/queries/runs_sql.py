"""DuckDB reference SQL for the run store queries."""

from stayscore.functions.metrics import STANDARD_METRICS
from stayscore.queries.shared_sql import (
    CURRENT_METRICS_CTES,
    VALID_SCORES_CTE,
    for_each_column,
    evaluation_cte,
)

_ACTIVE_RUNS_CTE = """active AS (SELECT *, 'runs:/' || run_id || '/model' AS model_uri
                        FROM model_runs JOIN experiments USING (experiment_id) WHERE lifecycle_stage = 'active')"""

RUN_REPORT = f"""
    WITH {_ACTIVE_RUNS_CTE}, {CURRENT_METRICS_CTES}
    SELECT DISTINCT experiment_name, run_id, model_uri, 'param' AS kind, param_name AS name, param_value,
           NULL::DOUBLE AS metric_value
    FROM active JOIN run_params USING (run_id) WHERE NOT regexp_full_match(param_value, '[[:space:]]*None[[:space:]]*')
    UNION ALL
    SELECT experiment_name, run_id, model_uri, 'metric', metric_name, NULL, metric_value
    FROM active JOIN current_metrics USING (run_id)"""

LIST_MODEL_URIS = f"""
    WITH {_ACTIVE_RUNS_CTE}, {CURRENT_METRICS_CTES},
    listed AS (
        SELECT experiment_id, experiment_name, run_id, model_uri,
               row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id) AS list_position,
               metric_value AS f1_score
        FROM active LEFT JOIN (SELECT * FROM current_metrics WHERE metric_name = 'f1_score') USING (run_id))
    SELECT *, f1_score IS NOT NULL
              AND row_number() OVER (PARTITION BY experiment_id
              ORDER BY f1_score DESC NULLS LAST, list_position) = 1 AS is_best
    FROM listed"""

RESOLVE_MODEL_URIS = """
    WITH calls AS (SELECT *, string_split(model_uri, '/')[2] AS named
                   FROM job_calls WHERE job_name IN ('evaluate', 'score'))
    SELECT call_id, named AS run_id,
           CASE WHEN model_uri IS NULL THEN 'no_uri' WHEN named IS NULL THEN 'malformed'
                WHEN r.run_id IS NULL THEN 'unknown_run'
                WHEN named NOT IN (SELECT run_id FROM model_trees) THEN 'no_saved_model' ELSE 'ok' END AS status,
           e.experiment_name
    FROM calls LEFT JOIN model_runs r ON r.run_id = named
    LEFT JOIN experiments e ON e.experiment_id = r.experiment_id"""

LOG_TEST_METRICS = f"""
    WITH {CURRENT_METRICS_CTES}, {VALID_SCORES_CTE}, {evaluation_cte("usable", "prediction_prob >= 0.3232")},
    computed AS (SELECT run_id, 'test_' || unnest({list(STANDARD_METRICS)}) AS metric_name,
                        unnest([{for_each_column('"@"', STANDARD_METRICS)}]) AS value
                 FROM evaluated WHERE dataset = 'test' AND run_id IN (SELECT run_id FROM model_runs))
    SELECT run_id, metric_name, coalesce(value, metric_value) AS metric_value, value IS NOT NULL AS is_new
    FROM current_metrics FULL JOIN (SELECT * FROM computed WHERE value IS NOT NULL) USING (run_id, metric_name)"""
