"""DuckDB reference SQL for the gain-based feature importance of saved models."""

SAVED_MODEL_IMPORTANCE = """
    WITH inputs AS (
        SELECT run_id, feature || coalesce('_' || category, '') AS input, count(*) AS n_splits, avg(gain) AS gain
        FROM (SELECT run_id, unnest(nodes, recursive := true) FROM model_trees) WHERE feature IS NOT NULL GROUP BY 1, 2)
    SELECT run_id, input AS feature, n_splits, gain / sum(gain) OVER (PARTITION BY run_id) AS importance,
           row_number() OVER (PARTITION BY run_id ORDER BY gain DESC, input)::INT AS importance_rank
    FROM inputs QUALIFY importance_rank <= 20"""
