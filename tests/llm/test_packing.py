"""Tests for sequence packing: limits, padding and the round trip of examples through packed sequences."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest

from stayscore.llm import packing, queries
from stayscore.llm.packing import SequenceLimits
from stayscore.llm.vocabulary import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    create_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import reference_token_ids

EXAMPLE_SCHEMA = "example bigint, ids binary, loss_mask string"


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_contiguous_within_limits(pieces, limits: SequenceLimits) -> None:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, n_tokens = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        assert n_tokens <= limits.tokens and len(sequence_pieces) <= limits.segments


def test_query_packs_every_token_once_with_little_padding(spark, small_data):
    docs = read_table_rows(small_data, "documents")
    encoded = reference_token_ids(
        tokenizer_path(queries.PACKING_VOCABULARY), [row["text"] for row in docs]
    )
    ids_by_doc = {
        row["doc_id"]: [*token_ids, 2] for row, token_ids in zip(docs, encoded)
    }
    pieces = queries.document_packing(spark, small_data).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[piece.start : piece.start + piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert_contiguous_within_limits(pieces, SequenceLimits())
    assert (
        len({piece.sequence_id for piece in pieces})
        <= packed_counts.total() // 4096 + 2
    )


def test_dot_product_heuristic_pairs_complementary_pieces():
    # Packing by length alone would pair the two pieces without loss tokens and need a sequence for each of the others.
    sequence_ids, _ = packing.pack_pieces(
        np.array([5, 5, 5, 5]), np.array([0, 0, 5, 5]), SequenceLimits(10, 9, 5)
    )
    assert sequence_ids.tolist() == [0, 1, 0, 1]


def test_enforces_each_limit_and_rejects_oversized_pieces():
    ones = np.ones(12, int)
    for limits in (
        SequenceLimits(3, 99, 99),
        SequenceLimits(99, 3, 99),
        SequenceLimits(99, 99, 3),
    ):
        assert (
            np.bincount(packing.pack_pieces(ones, ones, limits)[0]).tolist() == [3] * 4
        )
    with pytest.raises(ValueError, match="cut the examples"):
        packing.pack_pieces(ones * 4, ones, SequenceLimits(3, 3, 3))


def test_examples_round_trip_through_packed_sequences(spark):
    rng = np.random.default_rng(4)
    limits = SequenceLimits(tokens=50, segments=4, loss_tokens=30)
    bounds = list(pairwise(accumulate(rng.integers(0, 90, 150).tolist(), initial=1)))
    mask = "".join(rng.choice(["0", "1"], bounds[-1][1]))
    rows = [
        (example_id, as_bytes(range(start, end)), mask[start:end])
        for example_id, (start, end) in enumerate(bounds)
    ]
    examples_df = with_conflicting_columns(
        create_df(spark, [*rows, (None, None, None)], EXAMPLE_SCHEMA)
    )
    packed_df = packing.place(packing.cut(examples_df, limits), limits, pool_pieces=40)
    assert_contiguous_within_limits(packed_df.collect(), limits)
    assert count_row_occurrences(packed_df) == count_row_occurrences(
        packing.place(
            packing.cut(examples_df.repartition(5), limits), limits, pool_pieces=40
        )
    )

    tokens = []
    for row in packing.assemble_sequences(packed_df, limits).collect():
        n_tokens = sum(row.segment_lengths)
        assert len(row.input_ids) == (
            n_tokens if n_tokens.bit_count() == 1 else limits.tokens
        )
        assert row.loss_mask == "".join(
            mask[token] if token else "0" for token in row.input_ids
        )
        assert row.loss_mask.count("1") <= limits.loss_tokens
        tokens += row.input_ids[:n_tokens]
    assert sorted(tokens) == list(range(1, bounds[-1][1]))


def test_handles_edge_cases_many_duplicates_and_empty_input(spark):
    path = tokenizer_path(queries.PACKING_VOCABULARY)
    rows = [*EDGE_CASE_ROWS, *[(7, "the same row")] * 700]
    examples_df = packing.build_document_examples(
        with_conflicting_columns(create_df(spark, rows)), path, 2
    )
    pieces = packing.place(packing.cut(examples_df), pool_pieces=50).collect()
    assert_contiguous_within_limits(pieces, SequenceLimits())
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 100
    expected = Counter(
        (doc_id, start, as_bytes([*ids, 2][start : start + 4096]))
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(path, [text for _, text in rows])
        )
        for start in range(0, len(ids) + 1, 4096)
    )
    assert (
        Counter((piece.doc_id, piece.start, bytes(piece.ids)) for piece in pieces)
        == expected
    )
    assert (
        packing.plan_packing(
            packing.build_document_examples(create_df(spark, []), path, 2)
        ).count()
        == 0
    )


def test_only_assistant_tokens_contribute_to_loss(spark):
    # Synthetic chat turns.
    turns = [(1, 1, "assistant", "hello there"), *[(1, 0, "user", "hi")] * 2]
    turns += [(1, 2, None, None), (None, None, "user", "a")]
    turns_df = create_df(
        spark, turns, "conv_id bigint, turn bigint, role string, text string"
    )
    path = tokenizer_path(queries.PACKING_VOCABULARY)
    hi_ids, hello_ids, a_ids = reference_token_ids(path, ["hi", "hello there", "a"])
    examples = packing.build_conversation_examples(turns_df, path, 2).collect()
    actual = {(row.conv_id, bytes(row.ids), row.loss_mask) for row in examples}
    assert actual == {
        (1, as_bytes([*hi_ids, 2, *hello_ids, 2, 2]), "001110"),
        (None, as_bytes([*a_ids, 2]), "00"),
    }


def test_conversation_query_preserves_tokens_and_respects_all_limits(spark, small_data):
    turns = read_table_rows(small_data, "conversations")
    encoded = reference_token_ids(
        tokenizer_path(queries.PACKING_VOCABULARY), [turn["text"] for turn in turns]
    )
    turn_lengths = [len(ids) + 1 for ids in encoded]
    rows = queries.conversation_packing(spark, small_data).collect()
    assert sum(sum(row.segment_lengths) for row in rows) == sum(turn_lengths)
    loss_token_counts = [row.loss_mask.count("1") for row in rows]
    assert sum(loss_token_counts) == sum(
        length
        for length, turn in zip(turn_lengths, turns)
        if turn["role"] == "assistant"
    )
    assert max(loss_token_counts) <= 3584 and all(
        len(row.segment_lengths) <= 16 and len(row.input_ids) <= 4096 for row in rows
    )
