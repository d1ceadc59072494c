"""Nibble counts per context, stored as a distributed table that grows with the corpus.

Each row holds a context key, its ``count``, and ``tallies``: one value per nibble seen after the context, packed as
``count * 16 + nibble``. A bounded number of the most frequent contexts are broadcast; the rest are joined to the
distinct windows. The join is salted because a context that is rare in training may be a hot key at scoring time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct

from stayscore.llm.mixer import (
    NIBBLE_VALUES,
    Contexts,
    Counts,
    search_sorted,
    split_nibbles,
)
from stayscore.llm.unigrams import keep_most_frequent
from stayscore.operators.lookup import Lookup
from stayscore.session import store

COMMON_CONTEXTS = 250_000

_WINDOWS_AT_ONCE = 4096


@dataclass(frozen=True)
class Predictors:
    """Counts available to every task: the broadcast rows of the ``common`` contexts, sorted by key."""

    contexts: Contexts
    common: Broadcast

    def lacking(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``window, context`` pairs for the contexts missing from the broadcast table."""
        common_keys = self.common.value["context"].to_numpy()
        for batch in batches:
            windows = batch["window"].to_numpy()
            keys = self.contexts.keys(windows.view(np.uint64))
            is_rare = ~search_sorted(common_keys, keys)[1]
            yield pa.record_batch(
                {
                    "window": np.broadcast_to(windows, keys.shape)[is_rare],
                    "context": keys[is_rare],
                }
            )

    def outcomes(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield ``ContextCounts.attach`` rows in chunks, each with its windows and their combined outcome counts."""
        common = _to_counts(
            *(
                self.common.value[name].combine_chunks()
                for name in ("context", "tallies")
            )
        )
        for batch in batches:
            for offset in range(0, len(batch), _WINDOWS_AT_ONCE):
                chunk = batch[offset : offset + _WINDOWS_AT_ONCE]
                windows = chunk["window"].to_numpy().view(np.uint64)
                rare = _to_counts(*chunk["rare"].flatten().flatten())
                yield chunk, windows, common.outcomes(
                    self.contexts, windows
                ) + rare.outcomes(self.contexts, windows)


@dataclass(frozen=True)
class ContextCounts:
    """The ``table`` of all contexts, and the ``predictors`` that tasks use to read it."""

    table: DataFrame
    predictors: Predictors

    @classmethod
    def of(
        cls,
        windows: DataFrame,
        contexts: Contexts,
        common_contexts: int = COMMON_CONTEXTS,
    ) -> ContextCounts:
        """Compute exact nibble counts per context from ``window, count`` rows, independent of row order."""

        def emit_context_nibbles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                packed = batch["window"].to_numpy().view(np.uint64)
                columns = np.broadcast_arrays(
                    contexts.keys(packed),
                    split_nibbles(packed),
                    batch["count"].to_numpy(),
                )
                yield pa.record_batch(
                    [column.ravel() for column in columns], ["context", "half", "count"]
                )

        counts = (
            windows.mapInArrow(
                emit_context_nibbles, "context bigint, half bigint, count bigint"
            )
            .groupBy("context", "half")
            .agg(F.sum("count").alias("count"))
            .groupBy("context")
            .agg(
                F.sum("count").alias("count"),
                expr(f"collect_list(count * {NIBBLE_VALUES} + half) AS tallies"),
            )
        )
        table = store(counts, "context-counts")
        common = (
            keep_most_frequent(table, common_contexts)
            .drop("count")
            .toArrow()
            .sort_by("context")
            .combine_chunks()
        )
        return cls(
            table,
            Predictors(contexts, windows.sparkSession.sparkContext.broadcast(common)),
        )

    def attach(self, windows: DataFrame) -> DataFrame:
        """Join distinct windows to their ``rare`` contexts and tallies; null if none was seen in training."""
        rare_keys = windows.select("window").mapInArrow(
            self.predictors.lacking, "window bigint, context bigint"
        )
        rare_counts = (
            Lookup(self.table.drop("count"), "context", is_small=False)
            .attach(rare_keys)
            .where("tallies IS NOT NULL")
            .groupBy("window")
            .agg(collect_list(struct("context", "tallies")).alias("rare"))
        )
        return windows.join(rare_counts, "window", "left")


def _to_counts(contexts: pa.Array, tallies: pa.ListArray) -> Counts:
    keys, row_indices = np.unique(contexts.to_numpy(), return_inverse=True)
    counts, nibbles = np.divmod(tallies.flatten().to_numpy(), NIBBLE_VALUES)
    count_matrix = np.zeros((len(keys), NIBBLE_VALUES), np.float32)
    count_matrix[
        np.repeat(row_indices, tallies.value_lengths().to_numpy()), nibbles
    ] = counts
    return Counts.of(keys, count_matrix)
