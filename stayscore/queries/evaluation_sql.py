"""DuckDB reference SQL for the evaluation queries with exact results."""

from stayscore.queries.shared_sql import (
    VALID_SCORES_CTE,
    for_each_column,
    evaluation_cte,
)

_WITH_DEFAULT_THRESHOLD = (
    f"WITH {VALID_SCORES_CTE}, {evaluation_cte('usable', 'prediction_prob > 0.5')}"
)
_STANDARD_METRICS_SQL = (
    'f1_score, accuracy, balanced_accuracy, "precision", recall, roc_auc'
)

_SWEEP_CTES = f"""{VALID_SCORES_CTE},
    tried AS (SELECT *, range::INT AS threshold_no, range / 99 AS threshold, prediction_prob >= threshold AS predicted
              FROM usable, range(100) WHERE dataset = 'validation'),
    sweep AS (
        SELECT run_id, threshold_no, threshold,
               count(*) FILTER (target = 0 AND NOT predicted) AS tn, count(*) FILTER (target = 0 AND predicted) AS fp,
               count(*) FILTER (target = 1 AND NOT predicted) AS fn, count(*) FILTER (target = 1 AND predicted) AS tp,
               list_avg([tn / nullif(tn + fp, 0), tp / nullif(tp + fn, 0)]) AS balanced_accuracy
        FROM tried GROUP BY 1, 2, 3)"""

_WITH_BEST_THRESHOLD = f"""WITH {_SWEEP_CTES},
    best AS (SELECT run_id, if(balanced_accuracy = 0, 0.5, threshold) AS cutoff FROM sweep
             QUALIFY row_number() OVER (
                 PARTITION BY run_id
                 ORDER BY tp * greatest(tn + fp, 1) + tn * greatest(tp + fn, 1) DESC, threshold_no) = 1),
    {evaluation_cte("usable JOIN best USING (run_id)", "prediction_prob >= cutoff")}"""

METRICS_AT_CUTOFF = f"""
    WITH {VALID_SCORES_CTE}, {evaluation_cte("usable", "prediction_prob >= 0.5")}
    SELECT run_id, dataset, n AS n_rows, {_STANDARD_METRICS_SQL} FROM evaluated"""

THRESHOLD_SWEEP = f"WITH {_SWEEP_CTES} SELECT * FROM sweep"

BEST_THRESHOLD_METRICS = f"""
    {_WITH_BEST_THRESHOLD}
    SELECT run_id, cutoff AS threshold, {_STANDARD_METRICS_SQL}
    FROM evaluated JOIN best USING (run_id) WHERE dataset = 'validation'"""

VALIDATION_CUTOFF_ON_TEST = f"""
    {_WITH_BEST_THRESHOLD}
    SELECT run_id, cutoff, v.balanced_accuracy AS validation_balanced_accuracy,
           t.balanced_accuracy AS test_balanced_accuracy, t.tn, t.fp, t.fn, t.tp
    FROM best JOIN evaluated v USING (run_id) JOIN evaluated t USING (run_id)
    WHERE v.dataset = 'validation' AND t.dataset = 'test'"""

CONFUSION_MATRICES = f"""
    {_WITH_DEFAULT_THRESHOLD}
    SELECT run_id, dataset, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
           unnest([tn, fp, fn, tp]) AS n
    FROM evaluated"""

CLASS_REPORTS = f"""
    {_WITH_DEFAULT_THRESHOLD},
    classes AS (
        SELECT run_id, dataset, '0' AS label, precision_0 AS "precision", recall_0 AS recall, f1_score_0 AS f1_score,
               n_0 AS support
        FROM evaluated WHERE n_0 + fn > 0
        UNION ALL SELECT run_id, dataset, '1', precision_1, recall_1, f1_score_1, n_1 FROM evaluated WHERE n_1 + fp > 0)
    SELECT * FROM classes
    UNION ALL SELECT run_id, dataset, 'macro avg', avg("precision"), avg(recall), avg(f1_score), sum(support)::BIGINT
              FROM classes GROUP BY 1, 2
    UNION ALL SELECT run_id, dataset, 'weighted avg',
                     {for_each_column('sum("@" * support) / sum(support)', ["precision", "recall", "f1_score"])},
                     sum(support)::BIGINT
              FROM classes GROUP BY 1, 2
    UNION ALL SELECT run_id, dataset, 'accuracy', accuracy, accuracy, accuracy, n FROM evaluated"""

ROC_CURVE_POINTS = f"""
    {_WITH_DEFAULT_THRESHOLD},
    curves AS (SELECT run_id, dataset, n_0, n_1
               FROM evaluated WHERE dataset IN ('train', 'validation') AND n_0 * n_1 > 0)
    SELECT DISTINCT run_id, dataset, dense_rank() OVER down AS point_no, prediction_prob AS threshold,
           sum(1 - target) OVER down / n_0 AS fpr, sum(target) OVER down / n_1 AS tpr
    FROM usable JOIN curves USING (run_id, dataset)
    WINDOW down AS (PARTITION BY run_id, dataset ORDER BY prediction_prob DESC)
    UNION ALL SELECT run_id, dataset, 0, NULL, 0, 0 FROM curves"""

TRAIN_VALIDATION_AUC = f"""
    {_WITH_DEFAULT_THRESHOLD}
    SELECT run_id, coalesce(t.n, 0) AS n_train, coalesce(v.n, 0) AS n_validation,
           t.roc_auc AS train_auc, v.roc_auc AS validation_auc
    FROM (SELECT * FROM evaluated WHERE dataset = 'train') t
    FULL JOIN (SELECT * FROM evaluated WHERE dataset = 'validation') v USING (run_id)"""

EVALUATION_JSON_EXPORT = f"""
    {_WITH_DEFAULT_THRESHOLD}
    SELECT run_id, dataset, accuracy, balanced_accuracy, roc_auc,
           precision_1 AS "precision", recall_1 AS recall, f1_score_1 AS f1_score, tn, fp, fn, tp
    FROM evaluated"""

MODEL_COMPARISON_TABLE = f"""
    {_WITH_DEFAULT_THRESHOLD},
    names AS (SELECT run_id, max(param_value) AS name FROM run_params WHERE param_name = 'model_name' GROUP BY 1)
    SELECT run_id, coalesce(name, 'N/A') AS model, unnest([0, 1]) AS class_label, roc_auc,
           {for_each_column('unnest([@_0, @_1]) AS "@"', ["precision", "recall", "f1_score"])}
    FROM evaluated LEFT JOIN names USING (run_id) WHERE dataset = 'test'"""
