"""Schemas and readers for the input tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stayscore import hr
from stayscore.functions import sql
from stayscore.operators.schema import require_columns
from stayscore.sources.storage import require_path

log = logging.getLogger(__name__)

# The columns that every HR sheet is expected to have.
SHEET_COLUMNS = {
    hr.EMPLOYEE_ID: "bigint",
    **dict.fromkeys(hr.MEASURES, "double"),
    **dict.fromkeys((hr.SATISFACTION, *hr.CATEGORIES, hr.LABEL), "string"),
}
SURVEY_COLUMNS = {
    "work_life_balance_score_dummy": "int",
    "work_place_satisfaction_score_dummy": "int",
    "employee_engagement_level_dummy": "string",
    "training_opportunities_bool_dummy": "boolean",
}
NODE_FIELDS = {
    "feature": "string",
    "threshold": "double",
    "category": "string",
    "yes_child": "int",
    "no_child": "int",
    "missing_child": "int",
    "gain": "double",
    "cover": "bigint",
    "leaf_value": "double",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{sql.ident(name)} {dtype}" for name, dtype in columns.items())


TABLES = {
    "employees": {**SHEET_COLUMNS, "bonus_amount": "double", "hr_note": "string"},
    "scoring_rows": {
        hr.REQUEST_ID: "bigint",
        hr.EMPLOYEE_ID: "bigint",
        "as_of": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(hr.NUMBERS, "double"),
        **dict.fromkeys(hr.CATEGORIES, "string"),
        **SURVEY_COLUMNS,
        hr.TARGET: "int",
    },
    "export_files": {
        "file_id": "bigint",
        "file_name": "string",
        "delivered_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "holdout_scores": {
        "run_id": "string",
        "dataset": "string",
        hr.EMPLOYEE_ID: "bigint",
        hr.TARGET: "int",
        hr.PROBABILITY: "double",
        "scored_at": "timestamp_ntz",
    },
    "model_trees": {
        "tree_id": "bigint",
        "run_id": "string",
        "tree_no": "int",
        "nodes": f"array<struct<{to_ddl(NODE_FIELDS)}>>",
    },
    "experiments": {
        "experiment_id": "bigint",
        "experiment_name": "string",
        "created_at": "timestamp_ntz",
    },
    "model_runs": {
        "run_id": "string",
        "experiment_id": "bigint",
        "run_name": "string",
        "run_status": "string",
        "lifecycle_stage": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
    },
    "run_params": {"run_id": "string", "param_name": "string", "param_value": "string"},
    "run_metrics": {
        "run_id": "string",
        "metric_name": "string",
        "metric_value": "double",
        "step": "bigint",
        "logged_at": "timestamp_ntz",
    },
    "job_calls": {
        "call_id": "bigint",
        "called_at": "timestamp_ntz",
        "job_name": "string",
        "experiment_name": "string",
        "model_uri": "string",
    },
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def read_any_sheet(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read all columns of a Parquet or CSV input. CSV is detected by file extension and read as strings.

    An empty CSV field is null, and ``""`` is an empty string. Files with multiline fields cannot be split across
    tasks. If ``multi_line`` is not set, it is inferred by scanning for lines with an unclosed quote.
    """
    require_path(spark, path)
    if not path.rstrip("/").lower().endswith((".csv", ".csv.gz")):
        return spark.read.parquet(path)
    if multi_line is None:
        quote_count = """octet_length(value) - octet_length(replace(value, '"'))"""
        multi_line = (
            not spark.read.text(path).where(f"({quote_count}) % 2 = 1").isEmpty()
        )
    csv_options = {
        "header": True,
        "escape": '"',
        "nullValue": "\0",
        "multiLine": multi_line,
    }
    return spark.read.csv(path, enforceSchema=False, mode="FAILFAST", **csv_options)


def read_sheet(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    required: Iterable[str],
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a user-supplied input with ``read_any_sheet`` and cast it to the declared ``columns``.

    Headers are matched by name, in snake case or camel case (``MonthlyIncome``), and in any order. Declared
    columns are optional unless listed in ``required``; undeclared columns are dropped and logged.
    """
    raw_df = read_any_sheet(spark, path, multi_line)
    headers = {snake_case(header): header for header in reversed(raw_df.columns)}
    source_types = dict(raw_df.dtypes)
    if extra_columns := [
        header for header in raw_df.columns if snake_case(header) not in columns
    ]:
        log.info(
            "Columns of %s that this job leaves out: %s", path, ", ".join(extra_columns)
        )

    def build_cast_expr(name: str, dtype: str) -> str:
        expr = sql.ident(headers[name])
        expr = (
            f"nullif({expr}, '')"
            if source_types[headers[name]] == "string" != dtype
            else expr
        )
        return f"CAST({expr} AS {dtype}) AS {name}"

    casts = [
        build_cast_expr(name, dtype)
        for name, dtype in columns.items()
        if name in headers
    ]
    return require_columns(raw_df.selectExpr(*casts), required)


def read_employees(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw HR sheet; fail if the path, the label or any other expected column is missing."""
    return read_sheet(spark, path, TABLES["employees"], SHEET_COLUMNS)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read scoring requests. Only the feature columns are required."""
    return read_sheet(spark, path, TABLES["scoring_rows"], hr.FEATURES)


def snake_case(header: str) -> str:
    """Convert a header to snake case, e.g. ``MonthlyIncome`` to ``monthly_income``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", header).lower()
