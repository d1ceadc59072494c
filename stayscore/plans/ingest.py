"""Ingestion job: load delivered CSV files into a typed table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayscore.sources.exports import parse_lines, split_lines_by_status
from stayscore.sources.storage import write_table


def ingest(files_df: DataFrame, folder: str) -> DataFrame:
    """Parse each file once, write all lines partitioned by ``status``, and return the written table.

    ``<folder>/lines/status=ok`` is the typed table, and ``<folder>/quarantine`` holds the other lines with their raw
    text and rejection reason. Both are fully overwritten, so reruns are idempotent.
    """
    lines_df = write_table(
        parse_lines(files_df), folder, "lines", partition_by=["status"]
    )
    write_table(split_lines_by_status(lines_df).quarantined, folder, "quarantine")
    return lines_df
