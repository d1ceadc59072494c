"""Tests for SimHash fingerprints and groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from stayscore.llm import queries
from stayscore.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    count_row_occurrences,
    create_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_components import find_connected_components


def reference_fingerprint(text) -> int:
    words = split_ascii_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = "".join(
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return sum(
        1 << 63 - bit
        for bit in range(64)
        if 2 * hash_bits[bit::64].count("1") > len(shingles)
    )


def group_by_hamming_distance(values, radius) -> set[frozenset]:
    return find_connected_components(
        [
            (a, b)
            for a, b in combinations(set(values), 2)
            if ((a ^ b) % 2**64).bit_count() <= radius
        ]
    )


def reference_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    group_by_fingerprint = {
        value: group
        for group in group_by_hamming_distance([value for _, value in fingerprints], 2)
        for value in group
    }

    def get_component_id(value):
        group = group_by_fingerprint.get(value, {value})
        return min(
            (
                doc_id
                for doc_id, fingerprint in fingerprints
                if fingerprint in group and doc_id is not None
            ),
            default=None,
        )

    return [(doc_id, value, get_component_id(value)) for doc_id, value in fingerprints]


def test_query_matches_brute_force(spark, small_data):
    expected = reference_groups(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(small_data, "documents")
        ]
    )
    actual = count_row_occurrences(
        queries.simhash_groups(spark, small_data),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == Counter(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )


def test_groups_edge_case_rows_and_near_duplicates(spark):
    original = prose(1, 1_500)
    rows = [
        *EDGE_CASE_ROWS,
        *((200 + n, f"{original} {prose(n, 3)}") for n in range(12)),
    ]
    actual = find_near_duplicate_groups(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    expected = reference_groups(rows)
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)
    assert len({value for _, value, _ in expected[-12:]}) > len(
        {component_id for _, _, component_id in expected[-12:]}
    )
    assert {row.group_size for row in actual if row.fingerprint == 0} == {4}


@pytest.mark.parametrize(
    ("radius", "tile_rows", "assumed"),
    [(2, 1024, 900), (2, 8, 1), (2, 8, 10**12), (5, 16, 10**6)],
)
def test_connected_components_are_independent_of_tiling(
    spark, radius, tile_rows, assumed
):
    rng, values = random.Random(radius), set()
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            values.add(value - 2**63)
    fingerprints = create_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = find_hamming_edges(fingerprints, assumed, radius, tile_rows).collect()
    assert find_connected_components(edges) == group_by_hamming_distance(values, radius)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [(doc_id, prose(7, 40)) for doc_id in (None, *range(300, 600))]
    docs = with_conflicting_columns(create_df(spark, [*EDGE_CASE_ROWS, *duplicates]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    dropped_rows = {
        (-1, ""),
        (0, " \t\r\n\x0b\x0c "),
        (None, None),
        (3, "  two\n\nwords "),
    }
    assert count_row_occurrences(deduplicated_df, "doc_id", "text") == Counter(
        {*EDGE_CASE_ROWS, duplicates[1]} - dropped_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).count() == 0
