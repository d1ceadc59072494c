"""An exact unigram model with add-one smoothing, used as a baseline for language model scores."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from stayscore.llm.batches import (
    LARGE_SLICE_BYTES,
    count_values,
    to_list_array,
    apply_text_kernel,
    to_struct_array,
    segment_sums,
)
from stayscore.operators.lookup import Lookup
from stayscore.session import store, materialize_with_metrics

COMMON_WORDS = 250_000

_LONGEST_COMMON_WORD = 48
_EQUAL_WORDS_PER_TASK = 100_000


@dataclass(frozen=True)
class UnigramModel:
    """Training token counts: words split on ASCII whitespace with A-Z lowercased, plus one end token per text.

    The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded number of the most frequent short
    words are broadcast. These cover most tokens, and the rest are looked up with a join. The join is salted because a
    hot word may be too long to broadcast, or hot only in the texts being scored.
    """

    counts: DataFrame
    common: Broadcast
    tokens: int
    distinct: int

    @classmethod
    def fit(cls, docs: DataFrame, common_words: int = COMMON_WORDS) -> UnigramModel:
        """Fit the model by counting the tokens in every row. Null or empty texts contribute only the end token."""
        word_counts = count_values(
            docs, _count_tokens, "word", "string", LARGE_SLICE_BYTES
        )
        counts, metrics = materialize_with_metrics(
            word_counts, "word-counts", tokens="sum(count)"
        )
        short_words = counts.where(octet_length("word") <= _LONGEST_COMMON_WORD)
        common = (
            keep_most_frequent(short_words, common_words).toArrow().combine_chunks()
        )
        return cls(
            counts,
            docs.sparkSession.sparkContext.broadcast(common),
            metrics["tokens"],
            metrics["rows"],
        )

    def score(self, docs: DataFrame, *keep: Column | str) -> DataFrame:
        """Return the ``keep`` columns, ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability) for each row.

        Rows are scored independently, regardless of id. A model trained on no rows scores every text as 0.
        """
        schema = "n_tokens bigint, known bigint, evidence double, others array<string>"
        common_scores = apply_text_kernel(
            partial(_score_common, self.common), "text", schema, LARGE_SLICE_BYTES
        )
        partial_scores = docs.select(
            struct(*keep).alias("kept"), common_scores.alias("common")
        )
        indexed = store(
            partial_scores.withColumn("row", monotonically_increasing_id()),
            "word-scores",
        )
        rare_scores = (
            Lookup(self.counts, "word", is_small=False)
            .attach(
                indexed.select("row", explode("common.others").alias("word")),
                _EQUAL_WORDS_PER_TASK,
            )
            .where("count IS NOT NULL")
            .groupBy("row")
            .agg(
                count("*").alias("known"),
                F.sum(log10(col("count") + 1)).alias("evidence"),
            )
        )
        log_counts = expr("common.evidence + coalesce(evidence, 0)")
        return indexed.join(rare_scores, "row", "left").select(
            "kept.*",
            "common.n_tokens",
            expr("common.known + coalesce(known, 0) AS n_known"),
            (
                log_counts
                - col("common.n_tokens") * math.log10(self.tokens + self.distinct + 1)
            ).alias("base_score"),
        )


def keep_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Keep up to ``limit`` top words via a count histogram. A sort would send each partition's top rows to one task."""
    bucket = floor(8 * log2("count"))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    totals = accumulate(size for _, size in histogram)
    return counts.where(
        bucket
        > next(
            (level for (level, _), total in zip(histogram, totals) if total > limit), -1
        )
    )


def _tokenize(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into words and append an empty string as the end token."""
    normalised = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(normalised, "", " "))
    )


def _count_tokens(texts: pa.StringArray) -> pa.StructArray:
    return _tokenize(texts).flatten().value_counts()


def _score_common(common: Broadcast, texts: pa.StringArray) -> pa.StructArray:
    tokens = _tokenize(texts)
    bounds = tokens.offsets.to_numpy()
    encoded = tokens.flatten().dictionary_encode()
    vocab_idx = pc.index_in(encoded.dictionary, common.value["word"].cast(pa.string()))
    counts = common.value["count"].take(vocab_idx).fill_null(0).to_numpy()
    codes = encoded.indices.to_numpy()
    unmatched = np.flatnonzero(counts[codes] == 0)
    unmatched_bounds = np.searchsorted(unmatched, bounds)
    return to_struct_array(
        n_tokens=np.diff(bounds).astype(np.int64),
        known=np.diff(bounds) - np.diff(unmatched_bounds),
        evidence=segment_sums(np.log10(counts + 1.0)[codes], bounds, np.float64),
        others=to_list_array(tokens.flatten().take(unmatched), unmatched_bounds),
    )
