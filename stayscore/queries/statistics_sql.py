"""DuckDB reference SQL for the exact statistics queries."""

from collections.abc import Sequence

from stayscore.hr import CATEGORIES, MEASURES, NUMBERS
from stayscore.queries.shared_sql import (
    DERIVED_NUMERIC_COLUMNS,
    DERIVED_TEXT_COLUMNS,
    SHEET_CTE,
    cleaning_ctes,
    featured,
    unpivot_sql,
    column_names_sql,
)

_MEASURE_STATS_CTES = f"""{SHEET_CTE},
    cells AS (SELECT * FROM {unpivot_sql("sheet", MEASURES)} WHERE value IS NOT NULL),
    centred AS (SELECT *, median(value) OVER (PARTITION BY column_name) AS centre FROM cells),
    measured AS (SELECT *, median(abs(value - centre)) OVER (PARTITION BY column_name) AS spread FROM centred)"""


def pearson_sql(table: str, columns: Sequence[str]) -> str:
    """Build a subquery with ``n`` and Pearson's ``r`` for each ordered column pair that has a complete observation."""
    unpivoted = unpivot_sql(table, columns, "employee_id")
    return f"""(SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
                       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value),
                       NULL) AS r
                FROM {unpivoted} a JOIN {unpivoted} b USING (employee_id)
                WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY 1, 2)"""


def _anova_cte(table: str, columns: Sequence[str]) -> str:
    """Build the ``anova`` CTE. P-values use the finite Student's t series (Abramowitz and Stegun 26.7.3 and 26.7.4)."""
    return f"""
        classed AS (SELECT *, avg(value) OVER (PARTITION BY column_name, target) AS class_mean,
                           avg(value) OVER (PARTITION BY column_name) AS grand_mean
                    FROM {unpivot_sql(table, columns)} WHERE value IS NOT NULL),
        f_tests AS (
            SELECT column_name, count(*) FILTER (target = 1) AS n_yes, count(*) FILTER (target = 0) AS n_no,
                   avg(value) FILTER (target = 1) AS mean_yes, avg(value) FILTER (target = 0) AS mean_no,
                   n_yes + n_no - 2 AS dof,
                   CASE WHEN n_yes > 0 AND n_no > 0 AND count(DISTINCT (target, value)) > 2
                        THEN sum((class_mean - grand_mean) ** 2) / sum((value - class_mean) ** 2) * dof
                        END AS f_statistic,
                   atan(sqrt(f_statistic / dof)) AS angle
            FROM {column_names_sql(columns)} LEFT JOIN classed USING (column_name) GROUP BY 1),
        f_series AS (
            SELECT column_name, sum(cos(angle) ** k * exp(lgamma((k + 1) / 2) - lgamma(k / 2 + 1))) AS series
            FROM (SELECT *, unnest(range(dof % 2, dof - 1, 2)) AS k FROM f_tests WHERE angle IS NOT NULL) GROUP BY 1),
        anova AS (
            SELECT * EXCLUDE (dof, angle, series),
                   round(1 - dof % 2 * 2 * angle / pi() - sin(angle) * coalesce(series, 0) / sqrt(pi()), 4) AS p_value
            FROM f_tests LEFT JOIN f_series USING (column_name))"""


def _chi_square_cte(table: str, columns: Sequence[str]) -> str:
    """Build the ``chi_square`` CTE. P-values use the series from Abramowitz and Stegun 26.4.6."""
    return f"""
        seen AS (SELECT column_name, value, target, count(*) AS observed
                 FROM {unpivot_sql(table, columns)} WHERE value IS NOT NULL GROUP BY ALL),
        grid AS (
            SELECT column_name, value, target, total, level_total * class_total / total AS expected,
                   abs(coalesce(observed, 0) - expected) AS gap
            FROM (SELECT column_name, value, sum(observed) AS level_total FROM seen GROUP BY ALL)
            JOIN (SELECT column_name, target, sum(observed) AS class_total FROM seen GROUP BY ALL) USING (column_name)
            JOIN (SELECT column_name, sum(observed) AS total FROM seen GROUP BY ALL) USING (column_name)
            LEFT JOIN seen USING (column_name, value, target)),
        x_tests AS (
            SELECT column_name, max(total)::BIGINT AS n,
                   ((count(DISTINCT value) - 1) * (count(DISTINCT target) - 1))::INT AS dof,
                   CASE dof WHEN 0 THEN 0 WHEN 1 THEN sum(greatest(gap - 0.5, 0) ** 2 / expected)
                            ELSE sum(gap ** 2 / expected) END AS statistic
            FROM grid GROUP BY 1),
        x_terms AS (
            SELECT column_name, dof, statistic / 2 AS h, unnest(range(0, 400 + dof)) + dof % 2 / 2 AS a
            FROM x_tests WHERE statistic > 0),
        x_tails AS (
            SELECT column_name,
                   if(max(h) > 100 + max(dof), 0,
                   1 - sum(exp(a * ln(h) - h - lgamma(a + 1))) FILTER (a >= dof / 2)) AS tail
            FROM x_terms GROUP BY 1),
        chi_square AS (
            SELECT column_name, coalesce(n, 0) AS n, dof, statistic, if(statistic = 0, 1, round(tail, 4)) AS p_value
            FROM {column_names_sql(columns)} LEFT JOIN x_tests USING (column_name) LEFT JOIN x_tails USING (column_name))"""


DESCRIBE_NUMERIC = f"""
    WITH {SHEET_CTE}
    SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
           quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
           max(value) AS max_value
    FROM {column_names_sql([*MEASURES, "bonus_amount"])}
    LEFT JOIN {unpivot_sql("sheet", [*MEASURES, "bonus_amount"])} USING (column_name) GROUP BY 1"""

OUTLIER_SUMMARY = f"""
    WITH {_MEASURE_STATS_CTES},
    bounded AS (SELECT *, centre - 3.5 * spread / 0.6745 AS low, centre + 3.5 * spread / 0.6745 AS high,
                       value BETWEEN low AND high AS inside FROM measured)
    SELECT column_name, count(value) AS n, max(centre) AS median, max(spread) AS mad, max(low) AS lower_bound,
           max(high) AS upper_bound, count(*) FILTER (NOT inside) AS n_outside, avg(value) AS mean,
           stddev_samp(value) AS std, avg(value) FILTER (inside) AS mean_inside,
           stddev_samp(value) FILTER (inside) AS std_inside
    FROM {column_names_sql(MEASURES)} LEFT JOIN bounded USING (column_name) GROUP BY 1"""

HISTOGRAMS = f"""
    WITH {_MEASURE_STATS_CTES},
    scoped AS (SELECT column_name, 'all' AS scope, value FROM measured
               UNION ALL SELECT column_name, 'inside', value
                         FROM measured WHERE abs(value - centre) <= 3.5 * spread / 0.6745),
    extents AS (SELECT column_name, scope, min(value) AS lo, max(value) AS hi FROM scoped GROUP BY ALL),
    binned AS (SELECT column_name, scope,
                      if(hi = lo, 0, least(floor((value - lo) / (hi - lo) * 30), 29))::INT AS bin_no,
                      count(*) AS n
               FROM scoped JOIN extents USING (column_name, scope) GROUP BY ALL)
    SELECT column_name, scope, bin_no, lo + (hi - lo) * bin_no / 30 AS bin_start,
           lo + (hi - lo) * (bin_no + 1) / 30 AS bin_end, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(if(hi = lo, 1, 30)))::INT AS bin_no FROM extents)
    LEFT JOIN binned USING (column_name, scope, bin_no)"""

BOX_STATS_BY_CLASS = f"""
    WITH {_MEASURE_STATS_CTES},
    boxes AS (SELECT column_name, target, quantile_cont(value, 0.25) AS q1, median(value) AS median,
                     quantile_cont(value, 0.75) AS q3 FROM cells GROUP BY ALL),
    placed AS (SELECT *, q1 - 1.5 * (q3 - q1) - value > 1e-9 AS below, value - (q3 + 1.5 * (q3 - q1)) > 1e-9 AS above
               FROM cells JOIN boxes USING (column_name, target))
    SELECT column_name, target, count(*) AS n, q1, median, q3,
           least(min(value) FILTER (NOT below AND NOT above), q1) AS whisker_low,
           greatest(max(value) FILTER (NOT below AND NOT above), q3) AS whisker_high,
           count(*) FILTER (below) AS n_below, count(*) FILTER (above) AS n_above
    FROM placed GROUP BY column_name, target, q1, median, q3"""

_CORRELATION_COLUMNS = [*MEASURES, "target"]

CORRELATION_MATRIX = f"""
    WITH {SHEET_CTE},
    pairs AS (SELECT {_CORRELATION_COLUMNS}[a + 1] AS column_a, {_CORRELATION_COLUMNS}[b + 1] AS column_b
              FROM (SELECT range AS a, unnest(range(range + 1)) AS b FROM range({len(_CORRELATION_COLUMNS)})))
    SELECT column_a, column_b, coalesce(n, 0) AS n, r
    FROM pairs LEFT JOIN {pearson_sql("sheet", _CORRELATION_COLUMNS)} USING (column_a, column_b)"""

ANOVA_TESTS = f"WITH {SHEET_CTE}, {_anova_cte('sheet', MEASURES)} SELECT * FROM anova"

CHI_SQUARE_TESTS = (
    f"WITH {SHEET_CTE}, {_chi_square_cte('sheet', CATEGORIES)} SELECT * FROM chi_square"
)

FEATURE_SCREENING = f"""
    WITH {cleaning_ctes()}, {featured("clean", "clean")},
    {_anova_cte("featured", [*NUMBERS, *DERIVED_NUMERIC_COLUMNS])}, {_chi_square_cte("featured", [*CATEGORIES, *DERIVED_TEXT_COLUMNS])}
    SELECT column_name AS feature, 'anova' AS test, n_yes + n_no AS n, f_statistic AS statistic, p_value,
           p_value <= 0.05 AS significant
    FROM anova
    UNION ALL SELECT column_name, 'chi_square', n, statistic, p_value, p_value <= 0.05 FROM chi_square"""
