"""Classify text quality by comparing compressed sizes under dictionaries trained on good and bad text."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, length, xxhash64

from stayscore.llm.batches import apply_text_kernel, sanitize_text
from stayscore.sources.storage import read_json, write_json

log = logging.getLogger(__name__)

SAMPLE_ROWS = 4_000
SAMPLE_TEXT_BYTES = 2**15
MIN_SCORE = 0.3

_DICTIONARY_BYTES = 2**16
# Compress in blocks; otherwise a long text would mostly match its own history instead of the trained dictionaries.
_BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_FOLDS = 3
# Prose compresses to about half its size. A higher ratio indicates noisy or short text and must not raise the score.
_TYPICAL_COMPRESSION_RATIO = 0.5
_HALF_CONFIDENCE_BYTES = 150


@dataclass(frozen=True)
class CompressionClassifier:
    """Two Zstandard dictionaries and a logistic model that maps their compression ratios to a probability.

    The main feature is the *margin*: the bytes the good dictionary saves over the bad one, per byte of text. The model
    also uses the mean compression ratio, since repetitive text gains little from either dictionary. Both features are
    down-weighted for short texts, where a few bytes can dominate them.
    """

    good: bytes
    bad: bytes
    curve: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_text_bytes: int = SAMPLE_TEXT_BYTES,
    ) -> CompressionClassifier:
        """Train a classifier from ``labels`` (``doc_id``, ``quality`` 0 or 1).

        Samples at most ``sample_rows`` labelled documents by id hash, skipping texts longer than
        ``sample_text_bytes``. The logistic model is fitted on out-of-fold features.

        Null ids and null or conflicting labels are ignored, and duplicate texts count once. If either class is empty,
        all non-blank texts get the same score: the smoothed fraction of good examples, or 0.5 if there are no examples.
        """
        texts, is_good = _sample_labelled_texts(
            docs, labels, sample_rows, sample_text_bytes
        )
        if is_good.all() or not is_good.any():
            log.warning(
                "The labels have no example of one class, so all texts get the same score"
            )
            prior = float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)))
            return cls(b"", b"", (0.0, 0.0, prior, prior))
        folds = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % _FOLDS
        features = np.zeros((len(texts), 4))
        for fold in range(_FOLDS):
            held_out = folds == fold
            features[held_out] = cls._uncalibrated(
                texts[~held_out], is_good[~held_out]
            ).measure(texts[held_out])
        return replace(
            cls._uncalibrated(texts, is_good),
            curve=_fit_platt_scaling(features, is_good),
        )

    @classmethod
    def _uncalibrated(
        cls, texts: np.ndarray, is_good: np.ndarray
    ) -> CompressionClassifier:
        """Train both dictionaries with the same target size to avoid bias towards the majority class."""
        size = min(
            _DICTIONARY_BYTES,
            *(sum(map(len, texts[mask])) // 2 for mask in (is_good, ~is_good)),
        )
        return cls(
            _train_dictionary(texts[is_good], size),
            _train_dictionary(texts[~is_good], size),
        )

    def measure(self, texts: Sequence[bytes]) -> np.ndarray:
        """Compute each text's features: margin, mean ratio and 1, each scaled by confidence, and ``1 - confidence``."""
        compressors = (
            _build_compressor(self.good).compress,
            _build_compressor(self.bad).compress,
        )
        ratios = np.zeros((2, len(texts)))
        for row, text in enumerate(texts):
            blocks = _split_blocks(text)
            ratios[:, row] = [
                sum(map(len, map(compress, blocks))) / max(len(text), 1)
                for compress in compressors
            ]
        mean_ratio = np.minimum(ratios.mean(axis=0), _TYPICAL_COMPRESSION_RATIO)
        confidence = np.array(
            [len(text) / (len(text) + _HALF_CONFIDENCE_BYTES) for text in texts]
        )
        return np.column_stack(
            [
                (ratios[1] - ratios[0]) * confidence,
                mean_ratio * confidence,
                confidence,
                1 - confidence,
            ]
        )

    def probability(self, text: Column | str) -> Column:
        """Return the probability that a text is good, or 0 if it is null, empty or only whitespace."""

        def score_batch(texts: pa.StringArray) -> pa.Array:
            raw_texts = texts.cast(pa.binary()).to_pylist()
            log_odds = (self.measure(raw_texts) * self.curve).sum(axis=1)
            return pa.array(
                np.exp(-np.logaddexp(0, -log_odds))
                * [bool(raw_text.strip()) for raw_text in raw_texts]
            )

        return apply_text_kernel(score_batch, text, "double")

    def classify(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= min_score``) per row, using only its text."""
        scored = docs.select("doc_id", self.probability("text").alias("score"))
        return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to the rows that ``classify`` accepts, preserving all columns, duplicates and null ids."""
        return docs.where(self.probability("text") >= min_score)


def save_classifier(
    spark: SparkSession, classifier: CompressionClassifier, path: str
) -> None:
    """Save a classifier as JSON so that later corpora are scored identically."""
    write_json(
        spark,
        path,
        {
            "good": classifier.good.hex(),
            "bad": classifier.bad.hex(),
            "curve": classifier.curve,
        },
    )


def load_classifier(spark: SparkSession, path: str) -> CompressionClassifier:
    """Load a classifier written by ``save_classifier``."""
    stored = read_json(spark, path)
    return CompressionClassifier(
        bytes.fromhex(stored["good"]),
        bytes.fromhex(stored["bad"]),
        tuple(stored["curve"]),
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample texts and labels. Ids are sampled first and broadcast, so other texts are dropped in the scan stage."""
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            expr("min(quality) = 1 AS good"),
            expr("min(quality) = max(quality) AS agreed"),
        )
        .where("agreed")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(sanitize_text("text").cast("binary").alias("text"), "good")
        .where(length("text") <= max_bytes)
        .distinct()
        .orderBy(xxhash64("text"), "good")
        .limit(max_rows)
        .toArrow()
    )
    return np.array(sample["text"].to_pylist(), object), np.array(
        sample["good"].to_pylist(), bool
    )


def _split_blocks(text: bytes) -> list[bytes]:
    num_blocks = -(-len(text) // _BLOCK_BYTES)
    bounds = [len(text) * i // max(num_blocks, 1) for i in range(num_blocks + 1)]
    return [text[start:end] for start, end in pairwise(bounds)]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    blocks = [block for text in texts for block in _split_blocks(text)]
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=6, level=_COMPRESSION_LEVEL, dict_id=1
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to the raw text as the dictionary.
        return b"".join(blocks)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dict_data, write_content_size=False, write_dict_id=False
    )


def _fit_platt_scaling(features: np.ndarray, is_good: np.ndarray) -> tuple[float, ...]:
    """Fit logistic coefficients by Newton's method, using Platt's smoothed targets to keep them finite."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )

    def log_loss(candidate: np.ndarray) -> float:
        return float(
            np.sum(
                np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
            )
        )

    coefs = np.zeros(features.shape[1])
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        hessian = features.T * (probs * (1 - probs)) @ features + 1e-9 * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=log_loss)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(coefs.tolist())
