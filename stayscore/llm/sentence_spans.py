"""Span-level deduplication of a corpus by hashing sliding windows of sentences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, rank

from stayscore.llm.batches import (
    to_list_array,
    owners,
    apply_text_kernel,
    to_struct_array,
    sanitize_text,
)
from stayscore.llm.documents import (
    Range,
    document_key,
    aggregate_ranges,
    rewrite_text,
    rewrite_documents,
    join_decisions,
)
from stayscore.llm.words import Words, range_hashes, shingle_ranges
from stayscore.operators.hot_keys import HotKeys
from stayscore.session import store

_EQUAL_SPANS_PER_TASK = 4_000
_STRETCHES_AT_ONCE = 4_096

# A sentence ends with a terminator, an optional closing mark and whitespace. CJK terminators need no whitespace.
_STOPS = [ord(char) for char in ".!?…"]
_CLOSING_MARKS = [ord(char) for char in "\"')]’”»"]
_UNSPACED_STOPS = [ord(char) for char in "。！？"]


@dataclass(frozen=True)
class SpanConfig:
    """Settings for extracting the spans to compare. Line breaks also count as sentence boundaries.

    A span is a sliding window of ``sentences`` sentences, or the entire text if it is shorter. Spans with fewer than
    ``min_words`` words may repeat by chance and are ignored. Spans are compared by their words, ignoring case.

    A passage pasted mid-sentence may contain too few complete sentences to match, so for long sentences the
    ``edge_words`` words before and after a boundary also form spans. Any window of more than twice that many words
    that still has no span (too few boundaries, or too few words between them) is assigned one, so shared passages of
    that length are always detected. With ``edge_words=None``, only complete sentences are compared and removed.
    """

    sentences: int = 3
    min_words: int = 15
    edge_words: int | None = 25

    def spans(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the ``hash`` and code point range of every span in each text."""
        words = Words.of(texts)
        edges = _find_sentence_boundaries(words)
        word_idx = np.searchsorted(words.starts, edges)
        valid = np.flatnonzero(np.diff(word_idx))
        starts = edges[valid]
        ends = edges[valid + 1]
        first_word = np.append(word_idx[valid], len(words.starts))
        bounds = np.searchsorted(starts, words.origins)

        def build_spans(
            first: np.ndarray, last: np.ndarray, min_words: int
        ) -> np.ndarray:
            """Return one column per span: word range, code point range and anchor type (0 for start-anchored)."""
            candidates = np.stack(
                [
                    first_word[first],
                    first_word[last],
                    starts[first],
                    ends[last - 1],
                    0 * first,
                ]
            )
            return candidates[:, candidates[1] - candidates[0] >= min_words]

        spans = build_spans(*shingle_ranges(bounds, self.sentences), self.min_words)
        if width := self.edge_words:
            idx = np.arange(len(starts))
            text_idx = owners(bounds)
            low, _, start, _, zeros = build_spans(
                idx, np.minimum(idx + self.sentences, bounds[text_idx + 1]), width + 1
            )
            prefixes = [low, low + width, start, words.ends[low + width - 1], zeros]
            _, high, _, end, zeros = build_spans(
                np.maximum(idx + 1 - self.sentences, bounds[text_idx]),
                idx + 1,
                width + 1,
            )
            suffixes = [
                high - width,
                high,
                _starts_with_leading_space(words, high - width),
                end,
                zeros + 1,
            ]
            spans = np.hstack([spans, prefixes, suffixes])
            low = _select_anchor_shingles(words, spans[0], spans[1], width)
            shingles = [
                low,
                low + width,
                _starts_with_leading_space(words, low),
                words.ends[low + width - 1],
                np.full_like(low, 2),
            ]
            spans = np.hstack([spans, shingles])
        low, high, start, end, anchor_type = spans[
            :, np.argsort(spans[0], kind="stable")
        ]

        span_bounds = np.searchsorted(low, words.bounds)
        text_offset = words.origins[owners(span_bounds)]
        records = to_struct_array(
            hash=range_hashes(words.hashes, low, high).view(np.int64) ^ anchor_type,
            start=(start - text_offset).astype(np.int32),
            end=(end - text_offset).astype(np.int32),
        )
        return to_list_array(records, span_bounds)


def repeated_spans(docs: DataFrame, config: SpanConfig = SpanConfig()) -> DataFrame:
    """Return ``document, start, end`` for each occurrence of a span after its first, within or across documents.

    The first occurrence is the earliest one in the document with the smallest id. Null ids sort last, and ties are
    broken by text hash. Hashes and positions are shuffled once to co-locate equal spans. Hot spans are salted across
    several tasks, and only the first occurrence from each task takes part in the final ranking.
    """
    spans_col = apply_text_kernel(
        config.spans, "text", "array<struct<hash: bigint, start: int, end: int>>"
    )
    doc_spans = store(
        docs.select(document_key(), spans_col.alias("spans")), "sentence-spans"
    )
    spans = doc_spans.select("document", inline("spans"))

    def flag_duplicates(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("document", "start")
        return df.withColumn("is_later", rank().over(window) > 1)

    salted = HotKeys.of(spans, "hash", _EQUAL_SPANS_PER_TASK).deal(spans, "salt")
    first_pass = store(
        flag_duplicates(salted, "hash", "salt").where("is_later OR salt > 0"),
        "repeated-spans",
    )
    second_pass = flag_duplicates(first_pass.where("NOT is_later").distinct(), "hash")
    return (
        first_pass.union(second_pass)
        .where("is_later")
        .select("document", "start", "end")
    )


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove the ranges found by ``repeated_spans`` from each text, preserving all rows and columns.

    A fully duplicated text becomes empty. Texts without repeats, including nulls, are unchanged.
    Duplicate rows count as one document, so they all get the same text.
    """
    return rewrite_documents(
        docs, repeated_spans(docs, config), _remove_ranges, rare=False
    )


def span_removal_report(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove repeated spans and return ``doc_id, text, has_repeats, removed_chars``. Null texts become empty."""
    joined, ranges = join_decisions(
        docs.select("doc_id", "text"),
        aggregate_ranges(repeated_spans(docs, config)),
        rare=False,
    )
    text = sanitize_text("text")
    rewritten = joined.select(
        "doc_id",
        rewrite_text(text, ranges, _remove_ranges),
        ranges.isNotNull(),
        F.length(text).cast("bigint"),
    ).toDF("doc_id", "text", "has_repeats", "before")
    return rewritten.selectExpr(
        "doc_id", "text", "has_repeats", "before - length(text) AS removed_chars"
    )


def _find_sentence_boundaries(words: Words) -> np.ndarray:
    """Return the offsets of sentence boundaries. Whitespace belongs to the following sentence."""
    points = words.points
    spaces = np.flatnonzero(points <= ord(" "))
    prev1 = points[spaces - 1]
    prev2 = points.take(spaces - 2, mode="wrap")
    ends_sentence = np.isin(prev1, _STOPS) | (
        np.isin(prev1, _CLOSING_MARKS) & np.isin(prev2, _STOPS)
    )
    cjk_candidates = np.flatnonzero(points >= min(_UNSPACED_STOPS))
    cjk_ends = cjk_candidates[np.isin(points[cjk_candidates], _UNSPACED_STOPS)] + 1
    return np.sort(
        np.concatenate(
            [
                spaces[ends_sentence | (points[spaces] == ord("\n"))],
                cjk_ends,
                words.origins,
            ]
        )
    )


def _starts_with_leading_space(words: Words, first: np.ndarray) -> np.ndarray:
    """Return the words' start offsets, including one leading whitespace character if it is in the same text."""
    start = words.starts[first]
    return start - (
        (words.points[start - 1] <= ord(" ")) & ~np.isin(start, words.origins)
    )


def _select_anchor_shingles(
    words: Words, low: np.ndarray, high: np.ndarray, length: int
) -> np.ndarray:
    """Return the start indices of ``length``-word shingles that fill gaps left by the ``[low, high)`` spans.

    Each window of ``2 * length + 1`` words containing no span contributes its minimum-hash shingle, regardless of
    context (winnowing; Schleimer et al., 2003). These shingles overlap, so they are deduplicated within each text.
    """
    window_starts, window_ends = shingle_ranges(
        words.bounds, 2 * length + 1, keep_short=False
    )
    span_end = np.full(len(words.hashes) + 1, len(words.hashes))
    np.minimum.at(span_end, low, high)
    earliest_end = np.minimum.accumulate(span_end[::-1])[::-1]
    uncovered = window_starts[earliest_end[window_starts + 1] >= window_ends]
    if not len(uncovered):
        return uncovered
    shingle_starts = np.arange(len(words.hashes) - length + 1)
    hashes = range_hashes(words.hashes, shingle_starts, shingle_starts + length)
    hash_windows = sliding_window_view(hashes, length + 2)
    batches = np.array_split(uncovered, len(uncovered) // _STRETCHES_AT_ONCE + 1)
    selected = np.concatenate(
        [batch + hash_windows[batch].argmin(axis=1) for batch in batches]
    )
    text_idx = np.searchsorted(words.bounds, selected, "right").astype(np.uint64)
    return selected[np.unique(hashes[selected] + text_idx, return_index=True)[1]]


def _remove_ranges(text: str, ranges: list[Range]) -> str:
    """Remove the ranges from the text without joining content from separate lines."""
    segments = [text[: ranges[0][0]]]
    for (start, end), (next_start, _) in zip(ranges, [*ranges[1:], (len(text), 0)]):
        segment = text[end:next_start]
        needs_newline = (
            "\n" in text[start:end]
            and segment.strip()
            and not segment.startswith(("\n", "\r"))
        )
        segments.append("\n" + segment.lstrip() if needs_newline else segment)
    return "".join(segments) if segments[0].strip() else "".join(segments).lstrip()
