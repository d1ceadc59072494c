"""Parse and validate HR exports: CSV files delivered by sites, with headers that vary between files.

Spark's CSV reader applies one header to all files and provides no line numbers, so each file is read as a single
row with ``file_id`` and ``csv_text`` and parsed with native expressions. Multiline fields are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.functions import sql
from stayscore.functions.numbers import PLAIN_DECIMAL, is_plain_integer
from stayscore.hr import EMPLOYEE_ID, LABEL
from stayscore.session import spread
from stayscore.sources.storage import require_path
from stayscore.sources.tables import SHEET_COLUMNS

STATUSES = ("ok", "bad_shape", "bad_number")

# Matches a comma and the next field, including any quoted commas. Possessive quantifiers prevent backtracking.
_NEXT_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?+)*+)'
# Validates all decimal fields of a line in one match. They are joined by newlines, which no field can contain.
_DECIMAL_LINES_PATTERN = rf"\A(?:{PLAIN_DECIMAL}(?:\n|\z))*+\z"


class LinesByStatus(NamedTuple):
    """Parsed lines split into typed ``good`` rows and ``quarantined`` rows with raw text and a rejection reason."""

    good: DataFrame
    quarantined: DataFrame


def read_csv_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ``*.csv`` files under a directory, one row per file; ``file_id`` is a hash of the file path."""
    raw_df = spark.read.text(
        require_path(spark, input_dir),
        wholetext=True,
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    return raw_df.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_name AS file_name",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS delivered_at",
        "value AS csv_text",
    )


def parse_lines(
    files: DataFrame,
    columns: Mapping[str, str] = SHEET_COLUMNS,
    keep_headers: bool = False,
) -> DataFrame:
    """Parse each non-empty data line into ``file_id``, ``line_no``, ``status``, ``line`` and ``columns``.

    The status is ``bad_shape`` if a quote is unclosed or the field count differs from the header's,
    ``bad_number`` if a numeric field is malformed, and ``ok`` otherwise. Valid lines have typed values,
    with null for empty and missing fields; invalid lines keep only their raw text. With ``keep_headers``, every
    file, even an empty one, also gets a row for line 1 with a null status.
    """
    casts = (
        f"CAST(get(cells, {i}) AS {dtype}) AS {sql.ident(name)}"
        for i, (name, dtype) in enumerate(columns.items())
    )
    return (
        _validate_lines(files, columns, {})
        .where("is_data OR line_no = 1" if keep_headers else "is_data")
        .withColumn("cells", F.expr("IF(status = 'ok', cells, NULL)"))
        .selectExpr(
            "file_id",
            "line_no",
            "status",
            "IF(status = 'ok', NULL, line) AS line",
            *casts,
        )
    )


def parse_valid_lines_with_all_columns(files: DataFrame) -> DataFrame:
    """Return the ``ok`` lines with their file's sorted, distinct header ``names`` and the matching string ``cells``.

    Empty fields become null. For duplicate column names, the first occurrence is used.
    """
    names = "array_sort(array_distinct(header))"
    header_exprs = {
        "names": names,
        "own_places": f"transform({names}, name -> int(array_position(header, name) - 1))",
    }
    cells = "transform(own_places, place -> nullif(get(fields, place), ''))"
    # Avoid a status filter: predicate pushdown would re-evaluate the field splitting for every cell.
    valid_cells = f"explode(IF(status = 'ok', array({cells}), NULL)) AS cells"
    return _validate_lines(files, SHEET_COLUMNS, header_exprs).selectExpr(
        "file_id", "line_no", "names", valid_cells
    )


def split_lines_by_status(parsed_df: DataFrame) -> LinesByStatus:
    """Split the output of ``parse_lines`` into valid and quarantined rows."""
    return LinesByStatus(
        parsed_df.where("status = 'ok'").drop("status", "line"),
        parsed_df.where("status != 'ok'").selectExpr(
            "file_id", "line_no", "line", "status AS reason"
        ),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's row and column counts, missing columns, and whether it has the label and unique IDs."""
    is_missing = {name: f"{_place(name)} < 0" for name in SHEET_COLUMNS}
    header_exprs = {
        "n_columns": "size(header)",
        "missing_columns": sql.concat_matching_names(is_missing),
        "has_label": f"NOT {is_missing[LABEL]}",
        "id_place": _place(EMPLOYEE_ID),
    }
    counts_by_id = (
        _explode_lines(files, header_exprs)
        .groupBy(
            "file_id",
            *header_exprs,
            F.expr("IF(is_data AND fits, get(fields, id_place), NULL)"),
        )
        .agg(
            F.expr("count_if(is_data AND fits) AS n_rows"),
            F.expr("count_if(is_data AND NOT fits) AS n_bad_shape"),
        )
    )
    return (
        counts_by_id.groupBy("file_id", *header_exprs)
        .agg(
            *map(
                F.expr,
                [
                    "sum(n_rows) AS n_rows",
                    "sum(n_bad_shape) AS n_bad_shape",
                    "max(n_rows) AS most",
                ],
            )
        )
        .selectExpr(
            "file_id",
            "n_columns",
            "n_rows",
            "n_bad_shape",
            "missing_columns",
            "has_label",
            "IF(id_place < 0, NULL, most <= 1) AS id_unique",
        )
    )


def _validate_lines(
    files: DataFrame, columns: Mapping[str, str], header_exprs: Mapping[str, str]
) -> DataFrame:
    """Return the output of ``_explode_lines`` with ``cells`` for the declared ``columns`` and a ``status``."""
    cells = {name: f"get(cells, {index})" for index, name in enumerate(columns)}
    decimal_args = "".join(
        f", {cells[name]}" for name, dtype in columns.items() if dtype == "double"
    )
    checks = [
        rf"concat_ws('\n'{decimal_args}) RLIKE {sql.literal(_DECIMAL_LINES_PATTERN)}"
    ]
    checks += [
        f"{cells[name]} IS NULL OR {is_plain_integer(cells[name])}"
        for name, dtype in columns.items()
        if dtype == "bigint"
    ]
    status = f"CASE WHEN NOT fits THEN 'bad_shape' WHEN {sql.all_of(checks)} THEN 'ok' ELSE 'bad_number' END"
    return (
        _explode_lines(
            files,
            {"places": f"array({', '.join(map(_place, columns))})", **header_exprs},
        )
        .selectExpr(
            "*", "transform(places, place -> nullif(get(fields, place), '')) AS cells"
        )
        .selectExpr("*", f"IF(is_data, {status}, NULL) AS status")
    )


def _explode_lines(files: DataFrame, header_exprs: Mapping[str, str]) -> DataFrame:
    """Explode each file into lines (at least one), with ``fields`` and ``header_exprs`` evaluated on its ``header``."""
    first_line = r"regexp_extract(text, '\\A([^\\n]*?)(?:\\r?\\n|\\z)', 1)"
    quote_count = """octet_length(line) - octet_length(replace(line, '"'))"""
    return (
        files.selectExpr("file_id", "coalesce(csv_text, '') AS text")
        .selectExpr("*", f"IF(text = '', array(), {_fields(first_line)}) AS header")
        .selectExpr(
            "file_id",
            "text",
            "size(header) AS width",
            *(f"{expr} AS {name}" for name, expr in header_exprs.items()),
        )
        .withColumn("text", F.expr(r"replace(text, '\r\n', '\n')"))
        .selectExpr(
            "file_id",
            "width",
            *header_exprs,
            r"posexplode(split(text, '\n')) AS (index, line)",
        )
        .transform(spread)
        .selectExpr(
            "*",
            "index + 1 AS line_no",
            "index > 0 AND line != '' AS is_data",
            f"{_fields('line')} AS fields",
        )
        .selectExpr("*", f"size(fields) = width AND ({quote_count}) % 2 = 0 AS fits")
    )


def _fields(line: str) -> str:
    """Build SQL that splits a line into unquoted fields. Most lines have no quotes and only need a plain split."""
    unescaped = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    unquote_fn = f"""field -> IF(startswith(field, '"') AND endswith(field, '"'), {unescaped}, field)"""
    raw_fields = (
        f"regexp_extract_all(',' || {line}, {sql.literal(_NEXT_FIELD_PATTERN)}, 1)"
    )
    return f"""IF(contains({line}, '"'), transform({raw_fields}, {unquote_fn}), split({line}, ','))"""


def _place(column: str) -> str:
    return f"int(array_position(header, {sql.literal(column)}) - 1)"
