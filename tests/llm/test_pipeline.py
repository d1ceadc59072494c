"""Tests for each corpus pipeline stage, using injected documents and edge-case rows."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from stayscore.llm.documents import TABLES
from stayscore.session import store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    junk,
    prose,
    with_conflicting_columns,
)

BENCHMARK_TEXT = prose(50, 40)
CLEAN_DOCS = [(doc_id, prose(doc_id, 150)) for doc_id in range(1_000, 1_100)]
JUNK_DOCS = [(doc_id, junk(doc_id, 80)) for doc_id in range(2_000, 2_030)]
# Fake credential, used only for testing.
SECRET = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
INJECTED_DOCS = [
    (3_000, CLEAN_DOCS[0][1]),
    (3_001, CLEAN_DOCS[1][1].replace(". ", ".\n")),
    (3_002, f"{prose(3, 100)} {BENCHMARK_TEXT}"),
    (3_003, f'{prose(4, 300)} token = "{SECRET}"'),
]


def documents(spark, rows):
    return create_df(
        spark,
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
        TABLES["documents"],
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 2_000), 0)
        for doc_id, _ in [*CLEAN_DOCS, *JUNK_DOCS]
        if doc_id % 3
    ]
    create_df(spark, labels, TABLES["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, [(1, BENCHMARK_TEXT)], TABLES["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_handles_its_target_cases_and_keeps_clean_documents(spark, data_dir):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*CLEAN_DOCS, *JUNK_DOCS, *INJECTED_DOCS, *EDGE_CASE_ROWS, CLEAN_DOCS[5]],
        )
    )
    expected_dtypes, removed_ids = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == expected_dtypes
        input_ids, output_ids = (
            Counter(row.doc_id for row in df.where("doc_id >= 1000").collect())
            for df in (input_df, docs_df)
        )
        removed_ids.append(set(input_ids - output_ids))
    assert removed_ids == [
        {doc_id for doc_id, _ in JUNK_DOCS},
        {1_005, 3_000, 3_001},
        {3_002},
        set(),
    ]
    rows = docs_df.collect()
    assert all(
        SECRET not in row.text and row.n_chars == len(row.text)
        for row in rows
        if row.text
    )
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .where("start = 0")
        .collect()
    )
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        row.doc_id for row in rows
    )


def test_empty_corpus_yields_empty_output(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).count() == 0
