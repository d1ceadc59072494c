"""Corpus table schemas, and helpers for joining per-document decisions back to the source rows."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    isnull,
    struct,
    when,
    xxhash64,
)

from stayscore.functions import sql
from stayscore.llm.batches import sanitize_text
from stayscore.operators.lookup import Lookup
from stayscore.session import spread
from stayscore.sources.tables import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Range = tuple[int, int]
Edit = Callable[[str, list[Range]], str]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` from ``data_dir``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def prepare_for_text_udfs(df: DataFrame) -> DataFrame:
    """Distribute rows across all cores and cap Arrow batches at 4 MiB, unless the session already sets a limit.

    Each batch is copied several times in both the JVM and Python, so Spark's default uses hundreds of MB per core.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_KEY, 2**22)
    return spread(df)


def document_key() -> Column:
    """Build a join and sort key that handles null or duplicate ids. It orders by id (nulls last), then text hash."""
    fields = (
        isnull("doc_id").alias("no_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    return struct(*fields).alias("document")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, rare: bool = True
) -> tuple[DataFrame, Column]:
    """Left-join ``document, decision`` rows to ``docs``; return the result and its decision column, null if unmatched.

    With ``rare``, decisions are materialized and sized first, then broadcast if small enough to avoid shuffling text.
    Pass ``rare=False`` to join directly when the decisions cover a large fraction of the corpus.
    """
    key = sql.unique_column_name("_document", docs)
    decision_col = sql.unique_column_name("_decision", docs)
    keyed = docs.withColumn(key, document_key())
    table = decisions.select(
        col("document").alias(key), col("decision").alias(decision_col)
    )
    return (
        Lookup.of(table, key).attach(keyed) if rare else keyed.join(table, key, "left")
    ), col(decision_col)


def rewrite_text(text: Column | str, ranges: Column, edit: Edit) -> Column:
    """Apply ``edit`` to the texts that have ``ranges`` (``start``, ``end``); other texts are not sent to Python.

    ``edit`` receives the ranges sorted, with adjacent or overlapping ranges merged.
    """

    def apply_edits(texts: pa.Array, range_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), range_lists.to_pylist())
        return pa.array(
            [edit(doc, _merge_ranges(spans)) if spans else None for doc, spans in rows],
            pa.string(),
        )

    return coalesce(
        arrow_udf(apply_edits, "string")(
            when(ranges.isNotNull(), sanitize_text(text)), ranges
        ),
        text,
    )


def rewrite_documents(
    docs: DataFrame, ranges: DataFrame, edit: Edit, rare: bool = True
) -> DataFrame:
    """Apply ``rewrite_text`` using ``document, start, end`` rows; keep all columns and update any ``n_chars``."""
    df, doc_ranges = join_decisions(docs, aggregate_ranges(ranges), rare)
    df = df.withColumn("text", rewrite_text("text", doc_ranges, edit))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        df = df.withColumn(
            "n_chars", when(doc_ranges.isNull(), col("n_chars")).otherwise(length)
        )
    return sql.select(df, docs.columns)


def aggregate_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each document's distinct ranges into one ``decision`` array, whose size is bounded by the text."""
    return ranges.groupBy("document").agg(
        collect_set(struct("start", "end")).alias("decision")
    )


def _merge_ranges(ranges: list[dict[str, int]]) -> list[Range]:
    merged: list[Range] = []
    for start, end in sorted((span["start"], span["end"]) for span in ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
