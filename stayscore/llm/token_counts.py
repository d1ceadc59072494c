"""BPE token counting using a heap and a linked list, without producing token ids."""

from __future__ import annotations

import re
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from stayscore.llm.batches import (
    LARGE_SLICE_BYTES,
    BoundedCache,
    apply_text_kernel,
    segment_sums,
)
from stayscore.llm.vocabulary import PreTokenizer, split_chunks, read_vocabulary


def token_count(text: Column | str, path: str) -> Column:
    """Count the tokens in a text using the vocabulary at ``path``. Each special token counts as one."""
    return apply_text_kernel(
        _TokenCounter(read_vocabulary(path)).count_texts,
        text,
        "bigint",
        LARGE_SLICE_BYTES,
    )


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates and rows with null ids.

    Both counts are 0 for null or empty texts. Texts are not truncated. Other columns are dropped. Does not shuffle.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), token_count("text", path).alias("n_tokens")
    )


class MergeTable:
    """BPE merge rules in priority order. Symbols are mapped to internal ids only to speed up comparisons."""

    def __init__(self, merges: Sequence[Sequence[str]]) -> None:
        # Id 0 is a sentinel that never merges.
        self.numbers: dict[str, int] = {"": 0}
        rules = [
            [
                self.numbers.setdefault(symbol, len(self.numbers))
                for symbol in (a, b, a + b)
            ]
            for a, b in merges
        ]
        self.stride = len(self.numbers)
        self.ranks = {
            left * self.stride + right: rank
            for rank, (left, right, _) in enumerate(rules)
        }
        self.merged = [merged for _, _, merged in rules]

    def count_merges(self, word: Sequence[str]) -> int:
        """Merge adjacent pairs by lowest rank, leftmost first, until no rule applies. Return the number of merges.

        Each merge pushes at most two new pairs onto the heap, and stale entries are skipped when popped, so n symbols
        take O(n log n) time. A heap entry packs the rank and the index of the pair's left symbol into one integer.
        """
        get_rank = self.ranks.get
        get_symbol_id = self.numbers.get
        stride = self.stride
        # The sentinel 0 terminates the linked list at both ends and replaces symbols consumed by a merge.
        symbols = [get_symbol_id(symbol, 0) for symbol in word] + [0]
        size = len(symbols)
        next_idx = list(range(1, size + 1))
        prev_idx = list(range(-1, size))
        heap = [
            rank * size + left
            for left in range(size - 2)
            if (rank := get_rank(symbols[left] * stride + symbols[left + 1]))
            is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            rank, left = divmod(heappop(heap), size)
            right = next_idx[left]
            if get_rank(symbols[left] * stride + symbols[right]) != rank:
                continue
            num_merges += 1
            symbols[left] = merged = self.merged[rank]
            symbols[right] = 0
            next_idx[left] = right = next_idx[right]
            prev_idx[right] = left
            if (rank := get_rank(merged * stride + symbols[right])) is not None:
                heappush(heap, rank * size + left)
            if (
                rank := get_rank(symbols[prev_idx[left]] * stride + merged)
            ) is not None:
                heappush(heap, rank * size + prev_idx[left])
        return num_merges


class _TokenCounter:
    """Per-task token counter that caches counts by chunk."""

    def __init__(self, spec: dict[str, Any]) -> None:
        model = spec["model"]
        self.table = MergeTable(
            [
                merge.split(" ") if isinstance(merge, str) else merge
                for merge in model["merges"]
            ]
        )
        self.word_end = model.get("end_of_word_suffix")
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.splitter = PreTokenizer(spec)
        self.known = BoundedCache(self._count_chunk)

    def count_texts(self, texts: pa.StringArray) -> pa.Array:
        unique_chunks, codes, bounds = split_chunks(texts)
        counts = np.array([self.known[chunk] for chunk in unique_chunks], np.int64)
        return pa.array(segment_sums(counts[codes], bounds))

    def _count_chunk(self, chunk: str) -> int:
        if word := self.splitter.plain_word(chunk):
            return self._count_word(word)
        parts = self.special.split(chunk)
        return (
            len(parts)
            - 1
            + sum(
                self._count_word(word)
                for part in parts
                for word in self.splitter.split(part)
            )
        )

    def _count_word(self, word: str) -> int:
        symbols = [*word[:-1], word[-1] + self.word_end] if self.word_end else word
        return len(symbols) - self.table.count_merges(symbols)
