"""Tests that the unigram baseline matches its formula and context mixing yields a valid probability distribution."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import sort_array

from stayscore.llm import queries, unigrams
from stayscore.llm.context_mixing import ContextMixingModel
from stayscore.llm.mixer import (
    NIBBLE_VALUES,
    Contexts,
    Counts,
    Mixer,
    split_nibbles,
    log_odds,
)
from stayscore.llm.unigrams import UnigramModel
from stayscore.llm.words import normalise_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    count_row_occurrences,
    create_df,
    junk,
    reference_bit_counts,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

CONTEXTS = Contexts()
TRAINING_DOCS = [(doc_id, prose(doc_id, 200)) for doc_id in range(1_000, 1_150)]


def reference_base_score(counts: Counter, text) -> tuple:
    tokens = [*split_ascii_words(text), None]
    smoothed_total = counts.total() + len(counts) + 1
    score = math.fsum(
        math.log10((counts[token] + 1) / smoothed_total) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), pytest.approx(score)


def token_counts(texts) -> Counter:
    return Counter(
        token for text in texts for token in [*split_ascii_words(text), None]
    )


def compute_bit_costs(model, windows, mixer=None) -> np.ndarray:
    train_counts = Counter(
        window for _, text in TRAINING_DOCS for window in windows_of(text).tolist()
    )
    unique_windows, inverse = np.unique(windows, return_inverse=True)
    logits = log_odds(
        *reference_bit_counts(train_counts, unique_windows, model.contexts.orders)
    )
    return (mixer or model.mixer).bits(logits, unique_windows).astype(float)[inverse]


@cache
def windows_of(text) -> np.ndarray:
    data = " ".join(split_ascii_words(text)).encode() + b"\n"
    return np.array(
        [
            int.from_bytes(data[max(0, end - 6) : end])
            for end in range(1, len(data) + 1)
        ],
        np.uint64,
    )


@pytest.fixture(scope="module")
def model(spark):
    return ContextMixingModel.fit(
        create_df(spark, TRAINING_DOCS), CONTEXTS, shard_windows=5_000
    )


def test_query_matches_reference_baseline_and_has_low_held_out_loss(spark, small_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_data, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = token_counts(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = queries.language_model_scores(spark, small_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == reference_base_score(
            counts, texts[row.doc_id]
        )
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.8


@pytest.mark.parametrize("common_words", [0, 5, 10**6])
def test_baseline_is_independent_of_broadcast_size(spark, common_words):
    train_rows = EDGE_CASE_ROWS[::2]
    counts = token_counts(text for _, text in train_rows)
    unigram_model = UnigramModel.fit(create_df(spark, train_rows), common_words)
    rows = unigram_model.score(
        with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS)), "doc_id", "text"
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(row[2:] == reference_base_score(counts, row.text) for row in rows)


def test_skewed_non_broadcast_words_are_salted_without_double_counting(
    spark, monkeypatch
):
    monkeypatch.setattr(unigrams, "_EQUAL_WORDS_PER_TASK", 10)
    train_rows = [(1, f"{'=' * 80} once")]
    eval_rows = [
        (doc_id, f"{'=' * 80} unseen {'=' * 80} once {doc_id}") for doc_id in range(100)
    ]
    counts = token_counts(text for _, text in train_rows)
    rows = (
        UnigramModel.fit(create_df(spark, train_rows))
        .score(create_df(spark, eval_rows), "doc_id", "text")
        .collect()
    )
    assert sorted(row[:2] for row in rows) == eval_rows
    assert all(row[2:] == reference_base_score(counts, row.text) for row in rows)


def test_bit_outcomes_are_counted_per_context():
    contexts = Contexts((1,))
    windows = contexts.windows(*normalise_texts(pa.array(["ab ab ac"])))
    keys, inverse = np.unique(contexts.keys(windows).ravel(), return_inverse=True)
    counters = np.bincount(
        inverse * NIBBLE_VALUES + split_nibbles(windows).ravel(),
        minlength=len(keys) * NIBBLE_VALUES,
    )
    # "a" is followed by "b" twice and "c" once; those two differ only in their last bit.
    zeros, ones = Counts.of(keys, counters).outcomes(contexts, windows[1:2])[:, 0, :, 0]
    assert (zeros.tolist(), ones.tolist()) == (
        [3, 0, 0, 3, 3, 3, 0, 2],
        [0, 3, 3, 0, 0, 0, 3, 1],
    )


@pytest.mark.parametrize("history", [b"", b" kalo", b"\xff\xfeq"])
def test_next_byte_probabilities_sum_to_one(model, history):
    windows = np.array(
        [int.from_bytes(history + bytes([byte])) for byte in range(256)], np.uint64
    )
    assert (2 ** -compute_bit_costs(model, windows)).sum() == pytest.approx(1, abs=1e-4)


def test_training_reduces_held_out_loss_and_junk_has_higher_loss(model):
    held_out_windows = windows_of(prose(5, 2_000))
    assert (
        compute_bit_costs(model, held_out_windows).mean()
        < compute_bit_costs(model, held_out_windows, Mixer.untrained(5)).mean()
        < 4
    )
    assert (
        compute_bit_costs(model, windows_of(junk(5, 200))).mean()
        > 2 * compute_bit_costs(model, held_out_windows).mean()
    )


def test_edge_case_scores_match_summed_per_byte_costs(spark, model):
    docs_df = with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS))
    assert count_row_occurrences(model.score(docs_df), "doc_id") == Counter(
        row[:1] for row in EDGE_CASE_ROWS
    )
    for text, *scores in model.finish(docs_df, model.begin("text"), "text").collect():
        bits = compute_bit_costs(model, windows_of(text))
        assert tuple(scores) == pytest.approx(
            (-bits.sum() * math.log10(2), bits.mean())
        )


def test_model_is_independent_of_partitioning(spark, model):
    refit_model = ContextMixingModel.fit(
        create_df(spark, TRAINING_DOCS[::-1], partitions=7),
        CONTEXTS,
        shard_windows=5_000,
    )
    assert np.array_equal(refit_model.mixer.parameters(), model.mixer.parameters())
    assert refit_model.common.value.equals(model.common.value)
    columns = "context", "count", sort_array("tallies").cast("string")
    assert count_row_occurrences(
        refit_model.counts.table, *columns
    ) == count_row_occurrences(model.counts.table, *columns)


def test_counts_table_has_one_row_per_context(model):
    windows = {
        window for _, text in TRAINING_DOCS for window in windows_of(text).tolist()
    }
    contexts = {
        (order, shift, window % 256 ** (order + 1) >> shift)
        for window in windows
        for order in CONTEXTS.orders
        for shift in (4, 8)
    }
    assert model.counts.table.count() == len(contexts)


@pytest.mark.parametrize("common", [0, 300])
def test_scores_are_independent_of_broadcast_size(spark, model, common):
    join_model = ContextMixingModel.fit(
        create_df(spark, TRAINING_DOCS), CONTEXTS, 5_000, common, common
    )
    assert (
        max(
            len(join_model.common.value), len(join_model.counts.predictors.common.value)
        )
        <= common
    )
    cjk_text = "".join(map(chr, range(0x4E00, 0x5000)))
    docs_df = create_df(
        spark,
        [
            *TRAINING_DOCS[:3],
            (1, prose(5, 200)),
            (2, cjk_text),
            (3, None),
            (4, "\x00" * 30_000),
        ],
    )
    assert count_row_occurrences(join_model.score(docs_df)) == count_row_occurrences(
        model.score(docs_df)
    )


def test_handles_empty_training_set(spark):
    empty_df = create_df(spark, [])
    docs_df = create_df(spark, [(1, "two words")])
    mixing_model = ContextMixingModel.fit(empty_df, CONTEXTS)
    unigram_model = UnigramModel.fit(empty_df)
    assert mixing_model.score(docs_df).first().bits_per_byte == pytest.approx(8)
    assert tuple(unigram_model.score(docs_df, "doc_id").first()) == (1, 3, 0, 0.0)
    assert (
        mixing_model.score(empty_df).count()
        == unigram_model.score(empty_df, "doc_id").count()
        == 0
    )
