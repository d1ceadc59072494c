"""Queries that run each corpus operator with production settings over the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad

from stayscore.llm import packing
from stayscore.llm.context_mixing import ContextMixingModel
from stayscore.llm.decontamination import find_contamination
from stayscore.llm.documents import prepare_for_text_udfs, read_corpus_table
from stayscore.llm.extraction import extract_main_text
from stayscore.llm.quality import CompressionClassifier
from stayscore.llm.secret_scan import BASE_PATTERNS, scan_secrets
from stayscore.llm.sentence_spans import span_removal_report
from stayscore.llm.simhash import find_near_duplicate_groups
from stayscore.llm.token_counts import count_tokens
from stayscore.llm.unigrams import UnigramModel
from stayscore.llm.vocabulary import tokenizer_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing (``score``) and unigram (``base_score``) models.

    Both models are trained on six of seven folds; documents in the remaining fold are flagged ``held_out``.
    """
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(2, of=7)
    unigram_lm = UnigramModel.fit(docs.where(~held_out))
    mixing_lm = ContextMixingModel.fit(docs.where(~held_out))
    base_scores = unigram_lm.score(
        docs,
        "doc_id",
        held_out.alias("held_out"),
        mixing_lm.begin("text").alias("code"),
    )
    return mixing_lm.finish(
        base_scores, col("code"), *base_scores.drop("code").columns
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigram_lm.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains at least half of a benchmark item."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, along with its length."""
    articles = extract_main_text(
        prepare_for_text_udfs(read_corpus_table(spark, data_dir, "pages"))
    )
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good text. One of five folds is ``held_out`` from training."""
    held_out = _is_in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    classifier = CompressionClassifier.fit(
        read_corpus_table(spark, data_dir, "documents"), labels
    )
    scores = classifier.classify(_read_documents(spark, data_dir))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on each document after removing sentence spans that occur earlier in the corpus."""
    return span_removal_report(_read_documents(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def document_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in 4,096-token sequences, with a checksum of its token ids."""
    vocabulary = tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    examples = packing.build_document_examples(
        _read_documents(spark, data_dir), vocabulary, END_ID
    )
    return packing.plan_packing(examples).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "example_tokens AS doc_tokens",
        "sequence_id",
        "offset",
    )


def conversation_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack conversations into 4,096-token sequences, each with at most 16 segments and 3,584 loss tokens."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    examples = packing.build_conversation_examples(
        turns, tokenizer_path(PACKING_VOCABULARY, tokenizer_dir), END_ID
    )
    limits = packing.SequenceLimits(tokens=4096, segments=16, loss_tokens=3584)
    return packing.assemble_sequences(
        packing.place(packing.cut(examples, limits), limits), limits
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets in each document, treating the document as a repository and its source as the owner.

    ``spans`` lists them as ``kind:start:end``, and ``base_sha256`` hashes that list without the weak-pattern matches.
    """

    def filter_findings(condition: str) -> str:
        return f"filter(findings, it -> {condition})"

    def format_spans(findings_sql: str) -> str:
        return f"array_join(transform({findings_sql}, it -> concat_ws(':', it.kind, it.start, it.end)), ',')"

    return scan_secrets(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_findings(f'it.kind = {kind!r}')})) AS n_{kind}"
            for kind in BASE_PATTERNS
        ),
        f"sha2({format_spans(filter_findings(f'it.kind IN {tuple(BASE_PATTERNS)}'))}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
        *(
            f"bigint(size({filter_findings(f'it.verdict = {verdict!r}')})) AS n_{verdict}"
            for verdict in ("live", "example")
        ),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_text_udfs(read_corpus_table(spark, data_dir, "documents"))


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
