"""Tests for the compression classifier, including held-out accuracy and calibration."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from stayscore.llm import queries
from stayscore.llm.quality import (
    CompressionClassifier,
    load_classifier,
    save_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    create_df,
    junk,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
DOCS = [
    (doc_id, (prose if doc_id % 4 else junk)(doc_id, 80))
    for doc_id in range(1_000, 1_200)
]
LABEL_ROWS = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in DOCS]


@pytest.fixture(scope="module")
def classifier(spark):
    return CompressionClassifier.fit(
        create_df(spark, DOCS), create_df(spark, LABEL_ROWS, LABEL_SCHEMA)
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_data):
    data_dir = str(Path(small_data).with_name("sf0.1"))
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    eval_rows = [
        (labels[row.doc_id], row.predicted, row.score)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred, y_score = np.array(eval_rows).T
    assert y_pred[y_true == 1].mean() > 0.98 and y_pred[y_true == 0].mean() < 0.1
    assert np.mean((y_score - y_true) ** 2) < 0.02


def test_long_documents_are_classified_on_full_text(spark, classifier):
    rows = [
        (1, prose(1, 20_000)),
        (2, prose(2, 500) + junk(2, 20_000)),
        (3, junk(3, 50) + prose(3, 20_000)),
    ]
    assert count_row_occurrences(
        classifier.classify(create_df(spark, rows)), "doc_id", "predicted"
    ) == Counter([(1, 1), (2, 0), (3, 1)])


def test_edge_case_scores_depend_only_on_text(spark, classifier):
    docs_df = with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS))
    rows = classifier.classify(docs_df).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if row.doc_id in (-2, -1, 0)} == {0}
    filtered_df = classifier.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert count_row_occurrences(filtered_df, "doc_id") == Counter(
        (row.doc_id,) for row in rows if row.predicted
    )
    assert classifier.classify(create_df(spark, [])).count() == 0


def test_fit_ignores_row_order_duplicates_and_invalid_labels(spark, classifier):
    docs_df = with_conflicting_columns(
        create_df(spark, [*DOCS[::-1], *DOCS[:9], *EDGE_CASE_ROWS], partitions=5)
    )
    labels = [
        *LABEL_ROWS,
        *LABEL_ROWS[:9],
        (None, 1),
        (1, None),
        (2, 7),
        (100, 0),
        (100, 1),
        (999_999, 1),
    ]
    assert (
        CompressionClassifier.fit(docs_df, create_df(spark, labels, LABEL_SCHEMA))
        == classifier
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1_001, 1), (1_002, 1)], 0.75)]
)
def test_score_is_constant_when_a_class_is_missing(spark, marks, score):
    model = CompressionClassifier.fit(
        create_df(spark, DOCS), create_df(spark, marks, LABEL_SCHEMA)
    )
    assert [
        row.score for row in model.classify(create_df(spark, DOCS[:2])).collect()
    ] == pytest.approx([score] * 2)


def test_classifier_save_load_round_trip(spark, classifier, tmp_path):
    save_classifier(spark, classifier, f"{tmp_path}/quality.json")
    assert load_classifier(spark, f"{tmp_path}/quality.json") == classifier


def test_fits_with_one_minimal_example_per_class(spark):
    docs_df = create_df(spark, [(1, "a"), (2, None)])
    model = CompressionClassifier.fit(
        docs_df, create_df(spark, [(1, 1), (2, 0)], LABEL_SCHEMA)
    )
    scores = dict(model.classify(docs_df).select("doc_id", "score").collect())
    assert 0 == scores[2] < scores[1] < 1
