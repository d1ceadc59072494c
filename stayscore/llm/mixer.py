"""Vectorized NumPy primitives for context mixing.

A *window* packs a byte and its preceding bytes into one integer, with the most recent byte least significant. Each
byte is predicted as eight binary decisions, most significant bit first. A predictor has one *context* per nibble: the
preceding bytes it conditions on plus, for the low nibble, the high nibble. A context has a slot for each of the 15
nodes in its nibble's decision tree. Its *key* encodes it losslessly in 64 bits, so contexts never share counts.
Decision arrays have shape (8, windows).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NIBBLE_VALUES = 16

# Additive smoothing for both counts of a decision, so that a context seen once is not treated as certain.
_PRIOR = np.float32(0.4)
# The adaptive probability map (APM) has a knot at every integer log-odds in [-_MAX_LOG_ODDS, _MAX_LOG_ODDS].
_MAX_LOG_ODDS = 8
_KNOTS = 2 * _MAX_LOG_ODDS + 2
_WINDOWS_PER_STEP = 512
_MIXING_RATE, _REFINING_RATE = 0.04, 0.03

_BYTES = np.arange(256)
_BITS = np.array([(_BYTES >> (7 - depth)) & 1 for depth in range(8)], np.float32)
# The preceding bits, prefixed with a sentinel 1: within the byte, and within the current nibble.
_BIT_PREFIXES = np.array([(256 + _BYTES) >> (8 - depth) for depth in range(8)])
_NODES = np.array(
    [
        (16 + nibble) >> (4 - depth)
        for nibble in (_BYTES >> 4, _BYTES & 15)
        for depth in range(4)
    ]
)


@dataclass(frozen=True)
class Contexts:
    """The predictors' context orders. An order-n predictor conditions on the previous n bytes."""

    orders: tuple[int, ...] = (1, 2, 3, 4, 5)

    def __post_init__(self) -> None:
        if not self.orders or len(set(self.orders) & set(range(8))) < len(self.orders):
            raise ValueError("Orders must differ and lie between 0 and 7")

    def windows(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the window for every byte, zero-padded before the start of its text."""
        padded = np.concatenate([np.zeros(7, np.uint8), data])
        windows = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
        windows &= _low_bytes_mask(max(self.orders) + 1)
        for offset in range(max(self.orders)):
            windows[bounds[:-1][np.diff(bounds) > offset] + offset] &= _low_bytes_mask(
                offset + 1
            )
        return windows

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the windows' context keys, with shape (predictors, 2, windows)."""
        nibble_tags = (
            np.stack([np.zeros_like(windows), NIBBLE_VALUES + ((windows >> 4) & 15)])
            << 56
        )
        keys = [
            np.uint64(order << 61)
            | nibble_tags
            | (windows >> 8) & _low_bytes_mask(order)
            for order in self.orders
        ]
        return np.stack(keys).view(np.int64)


class Counts(NamedTuple):
    """Sorted context ``keys`` with the 0 and 1 counts for each of their decisions."""

    keys: np.ndarray
    decisions: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, nibble_counts: np.ndarray) -> Counts:
        """Build decision counts from per-context nibble counts."""
        return cls(keys, decision_counts(nibble_counts))

    def outcomes(self, contexts: Contexts, windows: np.ndarray) -> np.ndarray:
        """Look up each decision's 0 and 1 counts, with shape (2, predictors, 8, windows). Missing contexts get 0."""
        if not len(self.keys):
            return np.zeros((2, len(contexts.orders), 8, len(windows)), np.float32)
        rows, found = (
            np.repeat(values, 4, axis=1)
            for values in search_sorted(self.keys, contexts.keys(windows))
        )
        return (
            self.decisions.take(
                rows * NIBBLE_VALUES + _lookup_by_last_byte(_NODES, windows), axis=1
            )
            * found
        )


def search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning an index for each value and a mask of exact matches."""
    if not len(sorted_keys):
        return np.zeros(values.shape, np.intp), np.zeros(values.shape, bool)
    indices = sorted_keys[:-1].searchsorted(values)
    return indices, sorted_keys.take(indices) == values


def split_nibbles(windows: np.ndarray) -> np.ndarray:
    """Return the high and low nibbles of each window's last byte."""
    return np.stack([(windows >> 4) & 15, windows & 15]).astype(np.int64)


def decision_counts(nibble_counts: np.ndarray) -> np.ndarray:
    """Convert nibble counts to per-decision counts of 0 (first row) and 1 (second row)."""
    level = nibble_counts.reshape(-1, NIBBLE_VALUES)
    counts = np.zeros((2, *level.shape), np.float32)
    for first_node in (8, 4, 2, 1):
        counts[:, :, first_node : 2 * first_node] = level[:, 0::2], level[:, 1::2]
        level = level[:, 0::2] + level[:, 1::2]
    return counts.reshape(2, -1)


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the smoothed log-odds that the next bit is 1, which is 0 for an unseen context."""
    return np.log((ones + _PRIOR) / (zeros + _PRIOR))


def leave_one_out_log_odds(
    zeros: np.ndarray, ones: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return ``log_odds`` for training windows, excluding each window's own occurrence from the counts."""
    targets = _lookup_by_last_byte(_BITS, windows)
    return log_odds(zeros - (1 - targets), ones - targets)


@dataclass(frozen=True)
class Mixer:
    """Weights that combine the predictors' log-odds, and an adaptive probability map (APM) that refines the result.

    A gate selects a weight set by bit position and the number of predictors with nonzero log-odds. The APM adds a
    correction that is indexed by the byte's preceding bits and interpolated over the mixed log-odds.
    """

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls, num_predictors: int) -> Mixer:
        """Create a mixer with uniform weights and zero corrections."""
        weights = np.full(
            (num_predictors, 8 * (num_predictors + 1)), 1 / num_predictors, np.float32
        )
        return cls(weights, np.zeros(256 * _KNOTS, np.float32))

    def parameters(self) -> np.ndarray:
        """Return all trainable parameters as a flat vector."""
        return np.concatenate([self.weights.ravel(), self.corrections])

    def with_parameters(self, values: np.ndarray) -> Mixer:
        """Build a mixer from a flat vector; the inverse of ``parameters``."""
        weights, corrections = np.split(values.astype(np.float32), [self.weights.size])
        return Mixer(weights.reshape(self.weights.shape), corrections)

    def bits(self, logits: Sequence[np.ndarray], windows: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each window's last byte."""
        refined = self._refine(self._mix(logits)[0], windows)[0]
        negative_margin = refined * (1 - 2 * _lookup_by_last_byte(_BITS, windows))
        return sum(np.log2(1 + np.exp(np.minimum(negative_margin, 80))))

    def learn(
        self,
        loo_logits: np.ndarray,
        windows: np.ndarray,
        sample_weights: np.ndarray,
        order: np.ndarray,
    ) -> None:
        """Train the weights and APM in place with mini-batch AdaGrad, visiting the windows in ``order``.

        ``loo_logits`` holds their ``leave_one_out_log_odds``, so the mixer trains on the predictors as they behave on
        unseen text. ``sample_weights`` holds one weight per window.
        """
        weight_grad_sq = np.ones_like(self.weights)
        apm_grad_sq = np.ones_like(self.corrections)
        for start in range(0, len(order), _WINDOWS_PER_STEP):
            indices = order[start : start + _WINDOWS_PER_STEP]
            batch = windows[indices]
            batch_weights = sample_weights[indices]
            logits = loo_logits.take(indices, axis=2)
            targets = _lookup_by_last_byte(_BITS, batch)
            mixed, gates = self._mix(logits)
            refined, knots, fraction = self._refine(mixed, batch)
            error = (targets - _sigmoid(mixed)) * batch_weights
            for weights, grad_sq, logit in zip(self.weights, weight_grad_sq, logits):
                _adagrad_step(weights, grad_sq, gates, error * logit, _MIXING_RATE)
            apm_grads = (
                (targets - _sigmoid(refined))
                * batch_weights
                * np.stack([1 - fraction, fraction])
            )
            _adagrad_step(
                self.corrections,
                apm_grad_sq,
                np.stack([knots, knots + 1]),
                apm_grads,
                _REFINING_RATE,
            )

    def _mix(self, logits: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        num_active = sum((logit != 0).view(np.uint8) for logit in logits)
        gates = 8 * num_active + np.arange(8)[:, None]
        return (
            sum(
                weights.take(gates) * logit
                for weights, logit in zip(self.weights, logits)
            ),
            gates,
        )

    def _refine(
        self, mixed: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pos = np.clip(mixed, -_MAX_LOG_ODDS, _MAX_LOG_ODDS) + _MAX_LOG_ODDS
        knots = _lookup_by_last_byte(_BIT_PREFIXES * _KNOTS, windows) + pos.astype(
            np.intp
        )
        fraction = pos - np.floor(pos)
        lower = self.corrections.take(knots)
        upper = self.corrections[1:].take(knots)
        return mixed + lower + (upper - lower) * fraction, knots, fraction


def _adagrad_step(
    params: np.ndarray,
    grad_sq: np.ndarray,
    indices: np.ndarray,
    grads: np.ndarray,
    lr: float,
) -> None:
    gradient = np.bincount(indices.ravel(), grads.ravel(), len(params))
    grad_sq += gradient**2
    params += lr * gradient / np.sqrt(grad_sq)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _lookup_by_last_byte(table: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return table.take(windows.astype(np.uint8), axis=1)


def _low_bytes_mask(num_bytes: int) -> np.uint64:
    return np.uint64(256**num_bytes - 1)
