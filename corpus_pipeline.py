"""Corpus pipeline: quality filtering, near-deduplication, decontamination, secret redaction and sequence packing.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input schema. The first stage drops null and empty texts
and treats duplicate rows identically; the second deduplicates them. A null id is a valid id, and empty input produces
empty output. See each operator's docstring for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore.llm import packing
from stayscore.llm.decontamination import drop_contaminated
from stayscore.llm.documents import prepare_for_text_udfs, read_corpus_table
from stayscore.llm.quality import CompressionClassifier
from stayscore.llm.queries import END_ID, PACKING_VOCABULARY
from stayscore.llm.secret_scan import redact_secrets
from stayscore.llm.simhash import drop_near_duplicates
from stayscore.llm.vocabulary import tokenizer_path
from stayscore.session import store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop the documents it rejects."""
    return CompressionClassifier.fit(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(prepare_for_text_udfs(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(prepare_for_text_udfs(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(
        prepare_for_text_udfs(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied example values. No documents are dropped."""
    return redact_secrets(prepare_for_text_udfs(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    examples = packing.build_document_examples(
        prepare_for_text_udfs(docs), tokenizer_path(PACKING_VOCABULARY), END_ID
    )
    return packing.plan_packing(examples).withColumnRenamed(
        "example_tokens", "doc_tokens"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
