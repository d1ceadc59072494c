"""DuckDB reference SQL for the encoding and scaling queries."""

from collections.abc import Sequence

from stayscore.hr import CATEGORIES, MEASURES, NUMBERS, TENURE_SPANS
from stayscore.queries.shared_sql import (
    REQUESTS_CTES,
    SHEET_CTE,
    for_each_column,
    unpivot_sql,
)


def scaler(table: str, columns: Sequence[str]) -> str:
    """Build the single-row ``scaler`` CTE with ``mean_<column>`` and ``sd_<column>`` for each column."""
    stats_template = "if(min(@) = max(@), min(@), avg(@)) AS mean_@, if(min(@) = max(@), 1, stddev_pop(@)) AS sd_@"
    return f"scaler AS (SELECT {for_each_column(stats_template, columns)} FROM {table})"


_LEVELS_CTES = f"""{SHEET_CTE},
    levels AS (SELECT *, row_number() OVER (ORDER BY place, value) - 1 AS number
               FROM (SELECT DISTINCT place, value FROM {unpivot_sql("sheet", CATEGORIES)} WHERE value IS NOT NULL))"""

ONE_HOT_ENCODE = f"""
    WITH {_LEVELS_CTES}
    SELECT employee_id, coalesce(string_agg(column_name || '_' || value, '|' ORDER BY place), '') AS indicators,
           coalesce(string_agg(number, '|' ORDER BY place), '') AS positions, (SELECT count(*)
                                                                               FROM levels)::INT AS n_columns
    FROM {unpivot_sql("sheet", CATEGORIES, "employee_id")} LEFT JOIN levels USING (place, value) GROUP BY 1"""

ENCODE_NEW_ROWS = f"""
    WITH {_LEVELS_CTES}, {REQUESTS_CTES}
    SELECT request_id, coalesce(string_agg(number, '|' ORDER BY place), '') AS positions,
           coalesce(string_agg(column_name, '|' ORDER BY place) FILTER (value IS NOT NULL AND number IS NULL), '')
           AS unseen_columns
    FROM {unpivot_sql("requests", CATEGORIES, "request_id")} LEFT JOIN levels USING (place, value) GROUP BY 1"""

STANDARD_SCALE = f"""
    WITH {SHEET_CTE}, {scaler("sheet", MEASURES)}
    SELECT employee_id, {for_each_column("(@ - mean_@) / sd_@ AS @", MEASURES)} FROM sheet, scaler"""

REVERSE_SCALING = f"""
    WITH {SHEET_CTE}, {REQUESTS_CTES}, {scaler("sheet", MEASURES)}
    SELECT request_id, {for_each_column("(r.@ - mean_@) / sd_@ AS scaled_@", MEASURES)},
           {for_each_column("round(scaled_@ * sd_@ + mean_@, 6) AS @", MEASURES)}
    FROM requests r, scaler"""

_NUMERIC_INPUTS = [
    *(name for name in NUMBERS if name not in TENURE_SPANS),
    "work_life_balance_score_dummy",
    "work_place_satisfaction_score_dummy",
]

PREPROCESS_MODEL_INPUTS = f"""
    WITH {REQUESTS_CTES}, {scaler("requests WHERE target IN (0, 1)", _NUMERIC_INPUTS)}
    SELECT request_id, {for_each_column("(@ - mean_@) / sd_@ AS @", _NUMERIC_INPUTS)},
           training_opportunities_bool_dummy::INT AS training_opportunities_bool_dummy,
           {for_each_column("@", CATEGORIES)}, employee_engagement_level_dummy, target
    FROM requests, scaler"""
