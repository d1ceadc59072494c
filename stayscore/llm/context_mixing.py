"""A byte-level language model using online logistic context mixing (Mahoney, 2005), trained on a whole corpus.

Training scans the corpus once and counts its distinct byte windows, which are the model's sufficient statistics.
The windows are first aggregated into exact counts for the bit predictors, with one row per context. They are then
hash-partitioned into shards of bounded size, a mixer is trained online on each, and the mixers are averaged. Nothing is
sampled, and no step depends on how the corpus is partitioned. Scoring does not update the model, so identical texts
get identical scores.

Code lengths for the most frequent windows, which cover most bytes, are precomputed and broadcast. The remaining
windows are scored by joining to the context counts. The broadcast size does not affect the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from stayscore.llm.batches import (
    LARGE_SLICE_BYTES,
    count_values,
    to_list_array,
    apply_text_kernel,
    to_struct_array,
    segment_sums,
)
from stayscore.llm.context_counts import COMMON_CONTEXTS, ContextCounts, Predictors
from stayscore.llm.mixer import (
    Contexts,
    Mixer,
    search_sorted,
    leave_one_out_log_odds,
    log_odds,
)
from stayscore.llm.unigrams import keep_most_frequent
from stayscore.llm.words import normalise_texts
from stayscore.operators.lookup import Lookup
from stayscore.session import store, materialize_with_metrics

WINDOWS_PER_SHARD = 200_000
MAX_COMMON_WINDOWS = 1_000_000

_CACHE_INDEX_BITS = 21
# Code lengths are fixed-point integers with this many units per bit, so sums are order-independent.
_CODE_LENGTH_SCALE = 2**28


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted model. ``common`` holds the ``window, count, length`` rows of the most frequent windows.

    Texts are normalised to words separated by single spaces, with A-Z lowercased and an end-of-text marker appended.
    """

    contexts: Contexts
    counts: ContextCounts
    mixer: Mixer
    common: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        contexts: Contexts = Contexts(),
        shard_windows: int = WINDOWS_PER_SHARD,
        common_contexts: int = COMMON_CONTEXTS,
        common_windows: int = MAX_COMMON_WINDOWS,
    ) -> ContextMixingModel:
        """Train on every row, including duplicates. An empty corpus gives a model that scores 8 bits per byte."""
        window_counts = count_values(
            docs,
            partial(_count_windows, contexts),
            "window",
            "bigint",
            LARGE_SLICE_BYTES,
        )
        windows, metrics = materialize_with_metrics(window_counts, "byte-windows")
        counts = ContextCounts.of(windows, contexts, common_contexts)
        windows = store(counts.attach(windows), "window-contexts")
        mixer = Mixer.untrained(len(contexts.orders))
        if metrics["rows"]:
            num_shards = math.ceil(metrics["rows"] / shard_windows)
            mixer = mixer.with_parameters(
                _fit_averaged_mixer(windows, counts.predictors, num_shards)
            )
        common = _with_code_lengths(
            keep_most_frequent(windows, common_windows), counts.predictors, mixer
        ).toArrow()
        common_broadcast = docs.sparkSession.sparkContext.broadcast(
            common.sort_by("window").combine_chunks()
        )
        return cls(contexts, counts, mixer, common_broadcast)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the scores from ``finish`` for every row, including duplicates and null ids."""
        return self.finish(docs, self.begin("text"), "doc_id")

    def begin(self, text: Column | str) -> Column:
        """Score common windows and list the rest for ``finish``. Null or empty text is scored as an end marker."""
        schema = "bytes bigint, length bigint, others array<bigint>"
        return apply_text_kernel(
            _Scorer(self.contexts, self.common).score, text, schema
        )

    def finish(
        self, df: DataFrame, partial_score: Column, *keep_cols: Column | str
    ) -> DataFrame:
        """Add rare windows to ``partial_score``; return ``keep_cols``, ``log10_probability`` and ``bits_per_byte``."""
        partial_scores = df.select(
            struct(*keep_cols).alias("kept"), partial_score.alias("common")
        )
        df = store(
            partial_scores.withColumn("row", monotonically_increasing_id()),
            "byte-scores",
        )
        rare_windows = df.select("row", explode("common.others").alias("window"))
        windows = self.counts.attach(
            store(rare_windows.select("window").distinct(), "rare-windows")
        )
        lengths = Lookup(
            _with_code_lengths(windows, self.counts.predictors, self.mixer),
            "window",
            is_small=False,
        )
        rare_totals = (
            lengths.attach(rare_windows)
            .groupBy("row")
            .agg(F.sum("length").alias("length"))
        )
        bits = expr("common.length + coalesce(length, 0)") / _CODE_LENGTH_SCALE
        return df.join(rare_totals, "row", "left").select(
            "kept.*",
            (-bits * math.log10(2)).alias("log10_probability"),
            (bits / col("common.bytes")).alias("bits_per_byte"),
        )


def _count_windows(contexts: Contexts, texts: pa.StringArray) -> pa.StructArray:
    windows, counts = np.unique(
        contexts.windows(*normalise_texts(texts)), return_counts=True
    )
    return to_struct_array(window=windows.view(np.int64), count=counts)


def _fit_averaged_mixer(
    windows: DataFrame, predictors: Predictors, num_shards: int
) -> np.ndarray:
    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("window")
        weights = shard["count"].to_numpy() / shard["count"].to_numpy().mean()
        # Split a frequent window's weight across several updates to keep each gradient step small.
        repeats = np.ceil(weights).astype(np.intp)
        order = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(shard)), repeats)
        )
        chunks = predictors.outcomes(shard.to_batches())
        logits = np.concatenate(
            [
                leave_one_out_log_odds(*outcomes, packed)
                for _, packed, outcomes in chunks
            ],
            axis=2,
        )
        mixer = Mixer.untrained(len(logits))
        mixer.learn(
            logits, shard["window"].to_numpy().view(np.uint64), weights / repeats, order
        )
        params = mixer.parameters()
        return pa.table({"place": np.arange(len(params)), "value": params})

    sharded = windows.withColumn("shard", pmod(xxhash64("window"), lit(num_shards)))
    shard_params = (
        sharded.repartition(4 * num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "place bigint, value float")
    )
    # Average as decimals so that the result does not depend on summation order.
    mean = avg(col("value").cast("decimal(18, 9)")).cast("float").alias("value")
    return (
        shard_params.groupBy("place")
        .agg(mean)
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )


def _with_code_lengths(
    windows: DataFrame, predictors: Predictors, mixer: Mixer
) -> DataFrame:
    """Replace each window's ``rare`` contexts with its code ``length``."""

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, packed, outcomes in predictors.outcomes(batches):
            lengths = np.rint(
                mixer.bits(log_odds(*outcomes), packed) * _CODE_LENGTH_SCALE
            ).astype(np.int64)
            yield pa.record_batch(
                [*chunk.select(keep_cols).columns, lengths], [*keep_cols, "length"]
            )

    keep_cols = windows.drop("rare").columns
    return windows.mapInArrow(
        compute_lengths, ", ".join(f"{name} bigint" for name in [*keep_cols, "length"])
    )


class _Scorer:
    """Per-task text scorer. A fixed-size cache avoids a binary search of the broadcast table for most windows."""

    def __init__(self, contexts: Contexts, common: Broadcast) -> None:
        self.contexts, self.common = contexts, common
        self.known = self.lengths = None

    def score(self, texts: pa.StringArray) -> pa.StructArray:
        common, counts, common_lengths = (
            self.common.value[name].to_numpy() for name in ("window", "count", "length")
        )
        if self.known is None:
            self._remember(common, counts, common_lengths)
        data, offsets = normalise_texts(texts)
        windows = self.contexts.windows(data, offsets).view(np.int64)
        slots = self._places(windows)
        lengths = self.lengths.take(slots)
        cache_misses = np.flatnonzero(self.known.take(slots) != windows)
        row_indices, found = search_sorted(common, windows[cache_misses])
        rare_indices = cache_misses[~found]
        lengths[cache_misses[found]], lengths[rare_indices] = (
            common_lengths[row_indices[found]],
            0,
        )
        rare_windows = to_list_array(
            windows[rare_indices], np.searchsorted(rare_indices, offsets)
        )
        return to_struct_array(
            bytes=np.diff(offsets),
            length=segment_sums(lengths, offsets),
            others=rare_windows,
        )

    def _remember(
        self, windows: np.ndarray, counts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Cache the most frequent window for each slot. Empty slots hold a sentinel that hashes to another slot."""
        self.known, self.lengths, max_counts = (
            np.zeros(2**_CACHE_INDEX_BITS, np.int64) for _ in range(3)
        )
        self.known[0] = 1
        slots = self._places(windows)
        np.maximum.at(max_counts, slots, counts)
        is_most_frequent = counts == max_counts[slots]
        self.known[slots[is_most_frequent]] = windows[is_most_frequent]
        is_cached = self.known[slots] == windows
        self.lengths[slots[is_cached]] = lengths[is_cached]

    @staticmethod
    def _places(windows: np.ndarray) -> np.ndarray:
        return (
            (windows.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            >> (64 - _CACHE_INDEX_BITS)
        ).view(np.int64)
