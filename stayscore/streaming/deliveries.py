"""Streaming ingestion of HR export files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscore.functions import sql
from stayscore.functions.labels import YES
from stayscore.hr import LABEL
from stayscore.sources.exports import STATUSES, parse_lines, split_lines_by_status
from stayscore.streaming.job import StreamJob, append_job


def export_ingest(files: DataFrame, folder: str) -> StreamJob:
    """Append valid lines to ``<folder>/lines`` and the rest to ``<folder>/quarantine``; report counts per file."""
    transforms = {
        "lines": lambda lines: split_lines_by_status(lines).good,
        "quarantine": lambda lines: split_lines_by_status(lines).quarantined,
        "tally": _count_lines_per_file,
    }
    return append_job(
        files,
        folder,
        transforms,
        lambda _lines, _quarantine, file_counts: file_counts,
        _parse_files,
    )


def _parse_files(files: DataFrame) -> DataFrame:
    return parse_lines(files, keep_headers=True)


def _count_lines_per_file(lines: DataFrame) -> DataFrame:
    """Count each file's lines by status, and its leavers. No state is needed, as a file never spans micro-batches."""
    return lines.groupBy("file_id").agg(
        *(
            expr(f"count_if(status = {sql.literal(status)}) AS n_{status}")
            for status in STATUSES
        ),
        expr(f"count_if({LABEL} = {sql.literal(YES)}) AS n_leavers"),
    )
