"""Tests for repeated span removal against a sequential reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stayscore.llm import queries, sentence_spans
from stayscore.llm.sentence_spans import (
    SpanConfig,
    remove_repeated_spans,
    span_removal_report,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    create_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)


def test_removes_sentences_in_previously_seen_spans(spark):
    rng = random.Random(5)
    sentence_pool = [prose(seed, 6) for seed in range(7)]
    docs = {
        doc_id: rng.choices(sentence_pool, k=rng.randint(3, 12)) for doc_id in range(60)
    }
    seen, expected = set(), Counter()
    for doc_id, sentences in docs.items():
        duplicate_indices = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentences[start : start + 3])
            duplicate_indices |= (
                {start, start + 1, start + 2} if span in seen else set()
            )
            seen.add(span)
        expected[
            doc_id,
            " ".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            ),
        ] += 1
    rows = [(doc_id, " ".join(sentences)) for doc_id, sentences in docs.items()]
    assert (
        count_row_occurrences(remove_repeated_spans(create_df(spark, rows[::-1])))
        == expected
    )


def test_removes_mid_sentence_passage_and_preserves_surrounding_words(spark):
    words = prose(1, 52).replace(".", "").split()
    passage = f"{' '.join(words[:27])}. {' '.join(words[27:])}"
    docs = create_df(
        spark,
        [
            (1, f"First comes {passage} and more."),
            (2, f"My own words {passage} go on here."),
        ],
    )
    assert (
        dict(remove_repeated_spans(docs).collect())[2]
        == f"My own words {' '.join(words[:2])} go on here."
    )
    assert count_row_occurrences(
        remove_repeated_spans(docs, SpanConfig(edge_words=None))
    ) == count_row_occurrences(docs)


@pytest.mark.parametrize("stop_share", [0, 0.02, 0.1, 0.4, 1])
def test_detects_51_word_passages_regardless_of_sentence_boundaries(spark, stop_share):
    rng = random.Random(7)

    def generate_words(seed, count):
        words = prose(seed, count).replace(".", "").split()
        return [word + "." * (rng.random() < stop_share) for word in words]

    rows = []
    for first_id in range(0, 600, 2):
        passage = generate_words(first_id, 51)
        for doc_id in (first_id, first_id + 1):
            prefix, suffix = (
                generate_words(offset + doc_id, rng.choice([0, 1, 9, 70]))
                for offset in (1_000, 2_000)
            )
            rows.append((doc_id, " ".join(prefix + passage + suffix)))
    report = span_removal_report(create_df(spark, rows)).collect()
    assert {row.doc_id for row in report if row.has_repeats} == set(range(1, 600, 2))
    removed_word_counts = [
        len(rows[row.doc_id][1].split()) - len(row.text.split())
        for row in report
        if row.has_repeats
    ]
    # A word on either side of the passage may match by chance.
    assert 15 <= min(removed_word_counts) and max(removed_word_counts) <= 53


def test_handles_newlines_case_quotes_and_short_spans(spark):
    shared = "He said “one two three four five.” Six seven eight nine ten! Eleven twelve thirteen fourteen?"
    chinese = "这是第一句很长的话。这是第二句很长的话！这是第三句话？"
    rows = [
        (1, f"{shared}\nYes. No. Maybe.\n{chinese}"),
        (2, f"Heading\n{shared.upper()} Tail of the line.\nYes. No. Maybe."),
        (3, f"开头。{chinese}结尾。"),
    ]
    cleaned = dict(remove_repeated_spans(create_df(spark, rows)).collect())
    assert cleaned == {
        1: rows[0][1],
        2: "Heading\nTail of the line.\nYes. No. Maybe.",
        3: "开头。结尾。",
    }


def test_preserves_edge_case_rows_and_first_occurrence_of_hot_span(spark, monkeypatch):
    monkeypatch.setattr(sentence_spans, "_EQUAL_SPANS_PER_TASK", 20)
    passage = prose(8, 70)
    skewed_rows = [
        (doc_id, f"{prose(doc_id or 9, 20)}\n{passage}")
        for doc_id in (None, 300, *range(300, 500))
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*EDGE_CASE_ROWS, *skewed_rows]).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
    )
    cleaned_df = remove_repeated_spans(docs)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, text if doc_id == 300 else text.split("\n")[0])
            for doc_id, text in skewed_rows
        ),
    ]
    expected_with_lengths = Counter(
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    )
    assert (
        count_row_occurrences(cleaned_df, "doc_id", "text", "n_chars")
        == expected_with_lengths
    )


def test_query_strips_later_duplicates_and_leaves_most_documents_unchanged(
    spark, small_data
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_data, "documents")
    }
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    rows = queries.repeated_span_removal(spark, small_data).collect()
    assert (
        len(rows) == len(texts) and sum(row.has_repeats for row in rows) < len(rows) / 4
    )
    for row in rows:
        text = texts[row.doc_id]
        assert (row.has_repeats, row.removed_chars) == (
            row.text != text,
            len(text) - len(row.text),
        )
        assert (
            first_id_by_text[text] == row.doc_id
            or len(text) < 200
            or len(row.text) < len(text) / 10
        )


def test_report_handles_null_text_and_empty_input(spark):
    assert count_row_occurrences(
        span_removal_report(create_df(spark, [(1, None)]))
    ) == Counter([(1, "", False, 0)])
    assert span_removal_report(create_df(spark, [])).count() == 0
