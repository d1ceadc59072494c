"""Compact document fingerprints for estimating Jaccard similarity, using one-permutation MinHash."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)
from xxhash import xxh64_intdigest

from stayscore.llm.batches import to_list_array, owners, apply_text_kernel
from stayscore.llm.words import Words, range_hashes, splitmix64_mix, shingle_ranges

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHasher:
    """Hashes each shingle once into one of ``bins`` bins and keeps the lowest ``bits`` bits of each bin's minimum.

    Empty bins use optimal densification (Shrivastava, 2017): each has its own probe sequence, fixed across texts, and
    copies from the first non-empty bin it hits. The defaults use 128 bytes per text, with an error of about 0.03.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits % 64
            or not 0 < self.bins <= 2048
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and at most 2048 bins must fill whole 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the text's fingerprint, packed into an array of 64-bit integers.

        Words are case-insensitive alphanumeric runs. A text shorter than ``shingle_words`` words forms one shingle. A
        text with no words is hashed verbatim as one shingle, and null is treated as the empty string.
        """
        return apply_text_kernel(
            partial(self._pack, self._first_probes()), text, "array<bigint>"
        )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids, without a shuffle."""
        return docs.select("doc_id", self.fingerprint("text").alias("fingerprint"))

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity in [0, 1], corrected for random b-bit collisions (Li and König, 2010)."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(a: Column, b: Column) -> Column:
            shifted = (
                shiftrightunsigned(a.bitwiseXOR(b), shift) for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                    low_bit_mask
                )
            )

        match_rate = (
            1
            - aggregate(
                zip_with(left, right, count_mismatches), lit(0), lambda a, b: a + b
            )
            / self.bins
        )
        collision_prob = 2.0**-self.bits
        return when(match_rate < collision_prob, 0.0).otherwise(
            (match_rate - collision_prob) / (1 - collision_prob)
        )

    def _first_probes(self) -> np.ndarray:
        """Build the probe table: entry [source, target] is ``attempt * bins + source`` for the first attempt to hit."""
        unset = np.iinfo(np.uint32).max
        table = np.full((self.bins, self.bins), unset, np.uint32)
        target_bins = np.arange(self.bins, dtype=np.uint64)
        attempts = target_bins[:, None] + 1
        while (table == unset).any():
            source_bins = splitmix64_mix(attempts << 32 | target_bins) % self.bins
            np.minimum.at(
                table,
                (source_bins, target_bins),
                (attempts * self.bins + source_bins).astype(np.uint32),
            )
            attempts = attempts + self.bins
        return table

    def _pack(self, first_probes: np.ndarray, texts: pa.StringArray) -> pa.ListArray:
        min_hashes = self._smallest_hashes(texts)
        filled = min_hashes != _EMPTY_BIN
        probes = np.zeros(min_hashes.shape, np.intp)
        for row in np.flatnonzero(~filled.all(axis=1)):
            probes[row] = first_probes[filled[row]].min(axis=0)
        # Rehash copied values per target bin; otherwise one collision in the low bits would be counted many times.
        salted = np.take_along_axis(min_hashes, probes % self.bins, axis=1) + np.arange(
            self.bins, dtype=np.uint64
        )
        low_bits = np.where(filled, min_hashes, splitmix64_mix(salted)) & np.uint64(
            2**self.bits - 1
        )
        packed = (
            low_bits.reshape(-1, 64 // self.bits)
            << np.arange(0, 64, self.bits, dtype=np.uint64)
        ).sum(axis=1)
        return to_list_array(
            packed.view(np.int64),
            np.arange(len(texts) + 1) * (self.bins * self.bits // 64),
        )

    def _smallest_hashes(self, texts: pa.StringArray) -> np.ndarray:
        words = Words.of(texts)
        first, last = shingle_ranges(words.bounds, self.shingle_words)
        wordless_rows = np.flatnonzero(np.diff(words.bounds) == 0)
        text_hashes = np.array(
            [
                xxh64_intdigest(text.encode())
                for text in texts.take(wordless_rows).to_pylist()
            ],
            np.uint64,
        )
        hashes = np.minimum(
            np.concatenate([range_hashes(words.hashes, first, last), text_hashes]),
            _EMPTY_BIN - 1,
        )
        rows = np.concatenate(
            [owners(np.searchsorted(first, words.bounds)), wordless_rows]
        )
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            min_hashes,
            rows * self.bins + (((hashes >> 32) * self.bins) >> 32).view(np.int64),
            hashes,
        )
        return min_hashes.reshape(-1, self.bins)


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
