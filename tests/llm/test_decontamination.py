"""Tests for greedy string tiling and the distributed contamination search against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from stayscore.llm import decontamination, queries
from stayscore.llm.decontamination import drop_contaminated, find_contamination
from stayscore.llm.tiling import greedy_string_tiling
from stayscore.operators import lookup
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    create_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_TEXT = prose(50, 40)


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def match_length(i, j):
        return (
            0
            if pattern[i] is None or pattern[i] != text[j]
            else 1 + match_length(i + 1, j + 1)
        )

    while True:
        neg_length, i, j = min(
            (-match_length(i, j), i, j)
            for i in range(len(pattern))
            for j in range(len(text))
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, j, -neg_length))
        pattern[i : i - neg_length] = text[j : j - neg_length] = [None] * -neg_length


@settings(max_examples=300, deadline=None, database=None)
@given(
    pattern=st.lists(st.integers(0, 2), max_size=25),
    text=st.lists(st.sampled_from([0, 1, 2, None]), max_size=40),
    min_match=st.integers(1, 4),
)
def test_greedy_tiling_matches_reference(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


def test_detects_and_locates_verbatim_reordered_and_edited_items(spark):
    words = BENCHMARK_TEXT.split()
    injected = {
        200: f"😀 {prose(1, 30)} {BENCHMARK_TEXT} {prose(2, 30)}",
        201: " filler ".join(
            " ".join(words[start : start + 10]) for start in (30, 10, 20, 0)
        ),
        202: BENCHMARK_TEXT.replace("k", "K").replace(".", " —").replace(" ", "\n"),
        203: " ".join(
            "changed" if i % 10 == 9 else word for i, word in enumerate(words)
        ),
        204: " ".join(words[:20]),
        205: " ".join(words[:19] * 5),
    }
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                *injected.items(),
                (200, injected[200]),
                (None, BENCHMARK_TEXT),
            ],
        )
    )
    items = [
        (8, BENCHMARK_TEXT),
        (7, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT),
        (1, None),
        (2, ""),
        (3, "two words"),
        (4, prose(51, 30)),
    ]
    rows = find_contamination(
        docs_df, with_conflicting_columns(create_df(spark, items, BENCHMARK_SCHEMA))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 8
    contaminated = {row.doc_id: row for row in rows if row.contaminated}
    coverage = {doc_id: row.coverage for doc_id, row in contaminated.items()}
    assert coverage == {200: 1, 201: 1, 202: 1, 203: 0.9, 204: 0.5, None: 1}
    assert {(row.item_id, row.n_items) for row in contaminated.values()} == {(7, 1)}
    assert [injected[200][start:end] for start, end in contaminated[200].tiles] == [
        BENCHMARK_TEXT.rstrip(".")
    ]
    assert len(contaminated[201].tiles) == 4
    assert all(
        (row.coverage, row.tiles, row.n_items) == (0, [], 0)
        for row in rows
        if not row.contaminated
    )

    clean_df = drop_contaminated(docs_df, create_df(spark, items, BENCHMARK_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert count_row_occurrences(clean_df, "doc_id", "text") == Counter(
        [*EDGE_CASE_ROWS, (205, injected[205])]
    )


def test_no_false_negatives_with_common_phrases_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 512)
    rng = random.Random(3)

    def generate_text(n_words):
        return " ".join(rng.choices("abcde", k=n_words))

    common_phrase = "which of the following is true"
    items = [
        (item_id, f"{common_phrase} {generate_text(rng.randint(2, 16))}")
        for item_id in range(25)
    ]
    docs = [
        (
            doc_id,
            f"{generate_text(rng.randint(0, 60))} {common_phrase * (doc_id % 2)} {generate_text(9)}",
        )
        for doc_id in range(60)
    ]

    def compute_coverage(item, doc):
        tiles = greedy_string_tiling(
            *([hash(word) for word in text.split()] for text in (item, doc)), 4
        )
        return sum(tile.length for tile in tiles) / len(item.split())

    coverages_by_doc = {
        doc_id: [c for _, item in items if (c := compute_coverage(item, doc)) >= 0.5]
        for doc_id, doc in docs
    }
    result_df = find_contamination(
        create_df(spark, docs), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    expected = Counter(
        (doc_id, len(coverages), max(coverages, default=0))
        for doc_id, coverages in coverages_by_doc.items()
    )
    assert count_row_occurrences(result_df, "doc_id", "n_items", "coverage") == expected


def test_query_flags_only_documents_containing_a_benchmark_item(spark, small_data):
    def normalise_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalise_text, read_table_rows(small_data, "benchmark")))
    texts = {
        row["doc_id"]: normalise_text(row)
        for row in read_table_rows(small_data, "documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    contaminated = (
        queries.benchmark_contamination(spark, small_data)
        .where("contaminated")
        .collect()
    )
    assert expected_ids and {row.doc_id for row in contaminated} == expected_ids


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            create_df(spark, []),
            create_df(spark, [(1, BENCHMARK_TEXT)], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            create_df(spark, [(1, BENCHMARK_TEXT)]),
            create_df(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )


def test_salting_skewed_seeds_items_and_excerpts_preserves_results(spark, monkeypatch):
    items = [(item_id, prose(9_000 + item_id, 30)) for item_id in range(40)]
    # The first item appears in 39 distinct excerpts, and one document contains the entire benchmark.
    rows = [(item_id, f"{items[0][1]} and {text}") for item_id, text in items[1:]]
    rows += [(100, " ".join(text for _, text in items)), (101, prose(1, 200))]
    docs_df = create_df(spark, rows)
    benchmark_df = create_df(spark, items, "item_id bigint, text string")
    unsalted = sorted(find_contamination(docs_df, benchmark_df).collect())
    assert [row.n_items for row in unsalted] == [2] * 39 + [40, 0]

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(decontamination, "_EQUAL_SEEDS_PER_TASK", 5)
    monkeypatch.setattr(decontamination, "_TILINGS_PER_TASK", 5)
    assert sorted(find_contamination(docs_df, benchmark_df).collect()) == unsalted
