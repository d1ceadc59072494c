"""DuckDB reference SQL for the export file queries."""

from stayscore.hr import CATEGORIES, FEATURES, LABEL, MEASURES, SATISFACTION
from stayscore.queries.shared_sql import for_each_column

_COLUMNS = ["employee_id", *FEATURES, LABEL]

_LINES_CTES = """
    split_files AS (SELECT file_id, regexp_split_to_array(csv_text, '\\r?\\n') AS lines
                    FROM export_files WHERE csv_text != ''),
    lines AS (SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM split_files),
    fielded AS (
        SELECT *, [if(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field)
                   FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"?|[^,"])*)', 1)] AS fields
        FROM lines),
    headers AS (SELECT file_id, fields AS header FROM fielded WHERE line_no = 1),
    body AS (SELECT *, len(fields) = len(header) AND len(regexp_extract_all(line, '"')) % 2 = 0 AS fits
             FROM fielded JOIN headers USING (file_id) WHERE line_no > 1 AND line != '')"""

VALIDATED_LINES_CTES = f"""{_LINES_CTES},
    texts AS (SELECT file_id, line_no, fits, {for_each_column("nullif(fields[list_position(header, '@')], '') AS @", _COLUMNS)}
              FROM body),
    judged AS (
        SELECT *, CASE WHEN NOT fits THEN 'bad_shape'
                       WHEN NOT regexp_full_match(employee_id, '[+-]?[0-9]+')
                         OR (employee_id IS NOT NULL AND TRY_CAST(employee_id AS BIGINT) IS NULL)
                         OR {for_each_column("NOT regexp_full_match(@, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')", MEASURES, " OR ")}
                       THEN 'bad_number' ELSE 'ok' END AS status
        FROM texts)"""

INGEST_EXPORT_FILES = f"""
    WITH {VALIDATED_LINES_CTES}
    SELECT file_id, line_no, status, if(status = 'ok', employee_id, NULL)::BIGINT AS employee_id,
           {for_each_column("if(status = 'ok', @, NULL)::DOUBLE AS @", MEASURES)},
           {for_each_column("if(status = 'ok', @, NULL) AS @", [SATISFACTION, *CATEGORIES, LABEL])}
    FROM judged"""

EXPORT_FILE_AUDIT = f"""
    WITH {_LINES_CTES},
    tallies AS (SELECT file_id, count(*) FILTER (fits) AS good, count(*) FILTER (NOT fits) AS bad,
                       count(DISTINCT fields[list_position(header, 'employee_id')]) FILTER (fits) AS ids
                FROM body GROUP BY 1)
    SELECT file_id, coalesce(len(header), 0)::INT AS n_columns, coalesce(good, 0) AS n_rows,
           coalesce(bad, 0) AS n_bad_shape,
           concat_ws('|', {for_each_column("if(list_contains(header, '@'), NULL, '@')", _COLUMNS)}) AS missing_columns,
           coalesce(list_contains(header, 'attrition'), false) AS has_label,
           if(list_contains(header, 'employee_id'), coalesce(ids = good, true), NULL) AS id_unique
    FROM export_files LEFT JOIN headers USING (file_id) LEFT JOIN tallies USING (file_id)"""
