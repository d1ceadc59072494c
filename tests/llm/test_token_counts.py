"""Tests for token counts and token IDs against full-text encoding by the tokenizers library."""

from __future__ import annotations

import json
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from stayscore.llm import queries
from stayscore.llm.batches import BoundedCache
from stayscore.llm.token_counts import MergeTable, count_tokens, token_count
from stayscore.llm.vocabulary import read_vocabulary, token_ids, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    create_df,
    read_table_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aAbé1²'.,!?\"#<|> \t\n\r\x0b\x1c\x85\xa0 　́İΣж汉😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def reference_token_ids(path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    ("word", "merges"),
    [("", 0), ("z", 0), ("abc", 1), ("aaa", 1), ("aaaaa", 3), ("abzab", 2)],
)
def test_merges_lowest_rank_first_and_leftmost_on_ties(word, merges):
    table = MergeTable(
        [("b", "c"), ("a", "b"), ("ab", "c"), ("a", "a"), ("a", "aa"), ("aa", "aa")]
    )
    assert table.count_merges(word) == merges


@pytest.mark.parametrize(
    "name", [queries.COUNTING_VOCABULARY, queries.PACKING_VOCABULARY]
)
def test_counts_and_ids_match_reference_tokenizer_on_edge_cases(spark, name):
    rng, path = random.Random(2), tokenizer_path(name)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(20_000)
    ]
    texts += [
        f" a{chr(code_point)}b {chr(code_point)}" for code_point in range(1, 0x600)
    ]
    tokenized_df = create_df(spark, list(enumerate(texts))).select(
        "doc_id", token_count("text", path), token_ids("text", path)
    )
    results = [
        (count, np.frombuffer(ids, "<u4").tolist())
        for _, count, ids in sorted(tokenized_df.collect())
    ]
    assert [
        text
        for text, actual, ids in zip(texts, results, reference_token_ids(path, texts))
        if actual != (len(ids), ids)
    ] == []


def test_handles_edge_case_rows_and_empty_input(spark):
    path = tokenizer_path(queries.COUNTING_VOCABULARY)
    counts = map(len, reference_token_ids(path, [text for _, text in EDGE_CASE_ROWS]))
    expected = Counter(
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text), count in zip(EDGE_CASE_ROWS, counts)
    )
    assert (
        count_row_occurrences(
            count_tokens(
                with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS)), path
            )
        )
        == expected
    )
    assert count_tokens(create_df(spark, []), path).collect() == []


def test_query_matches_reference_tokenizer(spark, small_data):
    docs = read_table_rows(small_data, "documents")
    counts = map(
        len,
        reference_token_ids(
            tokenizer_path(queries.COUNTING_VOCABULARY), [row["text"] for row in docs]
        ),
    )
    expected = Counter(
        (row["doc_id"], len(row["text"].encode()), n, n > 512)
        for row, n in zip(docs, counts)
    )
    assert count_row_occurrences(queries.token_counts(spark, small_data)) == expected


def test_rejects_vocabulary_that_allows_cross_word_tokens(tmp_path):
    spec = read_vocabulary(tokenizer_path(queries.COUNTING_VOCABULARY))
    spec["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="splits text into words"):
        read_vocabulary(str(tmp_path / "whole.json"))


def test_cache_size_stays_bounded():
    cache = BoundedCache(len, max_bytes=2_000)
    assert [cache["x" * size] for size in range(300)] == list(range(300))
    assert len(cache) < 20
