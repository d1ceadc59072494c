"""Tests for MinHash estimates against exact Jaccard similarity, and for densification against its definition."""

from __future__ import annotations

from collections import Counter
from itertools import count

import numpy as np
import pyarrow as pa
import pytest

from stayscore.llm.minhash import MinHasher, to_hex
from stayscore.llm.words import Words, range_hashes, splitmix64_mix, shingle_ranges
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    create_df,
    prose,
    with_conflicting_columns,
)


def estimate_similarities(spark, hasher: MinHasher, pairs) -> np.ndarray:
    pairs_df = create_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "number int, a string, b string",
    )
    fingerprints_df = pairs_df.select(
        "number", hasher.fingerprint("a").alias("a"), hasher.fingerprint("b").alias("b")
    )
    return np.array(
        [
            value
            for _, value in sorted(
                fingerprints_df.select("number", hasher.similarity("a", "b")).collect()
            )
        ]
    )


def jaccard(*texts: str) -> float:
    a, b = (
        {tuple(words[n : n + 5]) for n in range(len(words) - 4)}
        for words in map(str.split, texts)
    )
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("words", [12, 60, 1_500])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bits, words):
    pairs = [
        tuple(
            f"{prose(n, words)} {prose(n + seed_offset, words // 3)}"
            for seed_offset in (500, 900)
        )
        for n in range(120)
    ]
    errors = estimate_similarities(spark, MinHasher(bits=bits), pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.07


def test_unrelated_single_word_texts_have_low_similarity(spark):
    similarities = estimate_similarities(
        spark, MinHasher(), [(f"left{n}", f"right{n}") for n in range(300)]
    )
    assert 0 <= similarities.min() and similarities.max() < 0.1


def test_densification_fills_empty_bin_from_first_non_empty_probe(spark):
    def mix_hash(value: int) -> int:
        return int(splitmix64_mix(np.array([value], np.uint64))[0])

    text = prose(1, 12)
    words = Words.of(pa.array([text]))
    hashes = range_hashes(words.hashes, *shingle_ranges(words.bounds, 5)).tolist()
    min_by_bin = {value >> 59: value for value in sorted(hashes, reverse=True)}
    expected = []
    for bin_idx in range(32):
        source_bin = next(
            filter(
                min_by_bin.__contains__,
                (mix_hash(attempt << 32 | bin_idx) % 32 for attempt in count(1)),
            )
        )
        expected.append(
            (
                min_by_bin[bin_idx]
                if bin_idx in min_by_bin
                else mix_hash(min_by_bin[source_bin] + bin_idx)
            )
            % 256
        )
    packed = (
        MinHasher(bins=32, bits=8)
        .fingerprints(create_df(spark, [(1, text)]))
        .first()
        .fingerprint
    )
    assert list(np.array(packed, "<i8").tobytes()) == expected


def test_handles_edge_cases_and_empty_input(spark):
    hasher = MinHasher()
    fingerprints_df = hasher.fingerprints(
        with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS))
    ).select("doc_id", to_hex("fingerprint"))
    rows = fingerprints_df.collect()
    assert Counter(doc_id for doc_id, _ in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {len(hex_digits) for _, hex_digits in rows} == {256}
    single_partition_df = hasher.fingerprints(
        create_df(spark, EDGE_CASE_ROWS[::-1], partitions=1)
    ).select("doc_id", to_hex("fingerprint"))
    assert count_row_occurrences(single_partition_df) == count_row_occurrences(
        fingerprints_df
    )
    pairs = [
        (None, ""),
        ("Two WORDS", " two, words"),
        ("!!!", "!!!"),
        ("!!!", "???"),
        ("", "word"),
    ]
    assert estimate_similarities(spark, hasher, pairs) == pytest.approx(
        [1, 1, 1, 0, 0], abs=0.06
    )
    assert hasher.fingerprints(create_df(spark, [])).collect() == []
