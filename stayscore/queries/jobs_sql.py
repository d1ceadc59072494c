"""DuckDB reference SQL for the end-to-end jobs with exact results."""

from collections.abc import Sequence

from stayscore.functions.metrics import STANDARD_METRICS
from stayscore.hr import CATEGORIES, NUMBERS, ORDINALS
from stayscore.queries.encoding_sql import scaler
from stayscore.queries.shared_sql import (
    DERIVED_NUMERIC_COLUMNS,
    DERIVED_TEXT_COLUMNS,
    REQUESTS_CTES,
    cleaning_ctes,
    for_each_column,
    evaluation_cte,
    featured,
    unpivot_sql,
    column_names_sql,
    scoring_ctes,
)
from stayscore.queries.statistics_sql import pearson_sql


def _indicators_sql(columns: Sequence[str]) -> str:
    name_exprs = for_each_column("'@_' || @::VARCHAR", columns)
    return (
        f"coalesce(array_to_string(list_sort([{name_exprs}]), '|'), '') AS indicators"
    )


def _eda_sql(
    dataset: str,
    table: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> str:
    numeric_with_target = [*numeric_columns, "target"]
    quartiles = "quantile_cont(value, 0.25), median(value), quantile_cont(value, 0.75)"
    return f"""
        SELECT '{dataset}' AS dataset, column_name, item, unnest(names) AS statistic, unnest(figures) AS value FROM (
            SELECT column_name, '' AS item, ['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max'] AS names,
                   [count(value), avg(value), stddev_samp(value), min(value), {quartiles}, max(value)] AS figures
            FROM {column_names_sql(numeric_with_target)} LEFT JOIN {unpivot_sql(table, numeric_with_target)} USING (column_name) GROUP BY 1
            UNION ALL
            SELECT column_name, other, ['corr'], [r]
            FROM (SELECT *, unnest({numeric_with_target}) AS other FROM {column_names_sql(numeric_with_target)})
            LEFT JOIN {pearson_sql(table, numeric_with_target)} ON column_a = column_name AND column_b = other
            UNION ALL
            SELECT column_name, '', ['outliers'], [count(*) FILTER (distance > 3.5 * spread / 0.6745)]
            FROM {column_names_sql(numeric_columns)} LEFT JOIN (
                SELECT *, median(distance) OVER (PARTITION BY column_name) AS spread
                FROM (SELECT *, abs(value - median(value) OVER (PARTITION BY column_name)) AS distance
                      FROM {unpivot_sql(table, numeric_columns)})) USING (column_name)
            GROUP BY 1
            UNION ALL
            SELECT column_name, target::VARCHAR, ['q1', 'median', 'q3'], [{quartiles}]
            FROM {unpivot_sql(table, numeric_columns)} GROUP BY 1, 2
            UNION ALL
            SELECT column_name, value, ['count', 'yes_pct', 'no_pct'],
                   [count(*), 100 * avg(target), 100 * avg(1 - target)]
            FROM {unpivot_sql(table, categorical_columns)} WHERE value IS NOT NULL GROUP BY 1, 2)"""


# All columns of the prepared datasets except the split, which is randomly assigned.
PREPARED_ROWS = f"""
    WITH {cleaning_ctes()}, {featured("clean", "clean")}
    SELECT employee_id, target, {for_each_column("@", [*NUMBERS, *DERIVED_NUMERIC_COLUMNS])}, {_indicators_sql([*CATEGORIES, *DERIVED_TEXT_COLUMNS])}
    FROM featured"""

EVALUATE_SAVED_MODEL = f"""
    WITH RECURSIVE {REQUESTS_CTES}, {scoring_ctes("sent WHERE target IN (0, 1)")},
    {evaluation_cte("(SELECT *, 'r-current' AS run_id, 'test' AS dataset FROM scored)", "prediction_prob >= 0.3232")},
    own_rule AS (
        SELECT count(*) FILTER (target = 0 AND prediction_prob <= 0.5) AS tn,
               count(*) FILTER (target = 0 AND prediction_prob > 0.5) AS fp,
               count(*) FILTER (target = 1 AND prediction_prob <= 0.5) AS fn,
               count(*) FILTER (target = 1 AND prediction_prob > 0.5) AS tp
        FROM scored)
    SELECT run_id, n AS n_rows, {for_each_column('"@" AS test_@', STANDARD_METRICS)}, own_rule.* FROM evaluated, own_rule"""

SCORE_WITH_SAVED_MODEL = f"""
    WITH RECURSIVE {REQUESTS_CTES}, {scoring_ctes("sent")}
    SELECT request_id, employee_id, 'r-current' AS run_id, prediction_prob, (prediction_prob >= 0.4)::INT AS prediction
    FROM scored"""

EDA_REPORT = f"""
    WITH {cleaning_ctes()}, {featured("clean", "clean")}
    {_eda_sql("pre", "eligible", NUMBERS, CATEGORIES)}
    UNION ALL {_eda_sql("post", "featured", [*NUMBERS, *DERIVED_NUMERIC_COLUMNS], [*CATEGORIES, *DERIVED_TEXT_COLUMNS])}"""

_CONTINUOUS = [name for name in NUMBERS if name not in ORDINALS]

EXPLORE_ENCODE_AND_SCALE = f"""
    WITH {cleaning_ctes(_CONTINUOUS)}, {featured("clean", "clean")}, {scaler("featured", [*_CONTINUOUS, *DERIVED_NUMERIC_COLUMNS])}
    SELECT employee_id, target, {for_each_column("(@ - mean_@) / sd_@ AS @", [*_CONTINUOUS, *DERIVED_NUMERIC_COLUMNS])},
           {_indicators_sql([*CATEGORIES, *DERIVED_TEXT_COLUMNS, *ORDINALS])}
    FROM featured, scaler"""
