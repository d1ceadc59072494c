"""Queries that ingest, prepare and audit the HR export files delivered by sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore.functions import sql
from stayscore.plans.any_sheet import prepare_deliveries
from stayscore.plans.ingest import ingest
from stayscore.session import resolve_output_folder
from stayscore.sources.exports import audit_files
from stayscore.sources.tables import SHEET_COLUMNS, read_table


def ingest_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each export line with its status and typed values. Writes valid lines and quarantines the rest."""
    lines = ingest(
        read_table(spark, data_dir, "export_files"),
        resolve_output_folder(spark, "ingest", output),
    )
    return sql.select(lines, ["file_id", "line_no", "status", *SHEET_COLUMNS])


def prepare_any_sheet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prepare files with the same columns as one dataset and return every cell of the retained rows."""
    return prepare_deliveries(
        read_table(spark, data_dir, "export_files"),
        resolve_output_folder(spark, "sheets", output),
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's row and column counts, missing columns, label presence and ID uniqueness."""
    return audit_files(read_table(spark, data_dir, "export_files"))
