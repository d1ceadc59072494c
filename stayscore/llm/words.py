"""Vectorised word segmentation and shingle hashing for batches of texts."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayscore.llm.batches import owners, to_utf8_buffer

_HASH_BASE = 0x9E3779B97F4A7C15
# Kana and Han characters, which are written without spaces. Each counts as a word.
_CJK_RANGE = (0x3040, 0x9FFF)


def _fold_case(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


# Maps each letter, mark and digit in the Basic Multilingual Plane to its lowercase form, and everything else to 0.
_CASE_FOLD_TABLE = np.array(
    [_fold_case(code_point) for code_point in range(2**16)], np.uint16
)


def normalise_texts(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, trim and collapse ASCII whitespace, and append a newline to each text.

    Returns the concatenated bytes and the offsets of each text.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    return to_utf8_buffer(
        pc.binary_join_element_wise(pc.binary_join(words, " "), "", "\n")
    )


@dataclass(frozen=True)
class Words:
    """The alphanumeric words in a batch of texts, with case-insensitive hashes.

    ``points`` holds the code points of all texts, each text followed by a newline, and ``origins`` the text offsets.
    ``starts`` and ``ends`` are word offsets into ``points``. ``bounds`` gives each text's range of word indices.
    """

    points: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Words:
        """Split texts into words. Each character outside the Basic Multilingual Plane (e.g. an emoji) is one word."""
        lines = pc.binary_join_element_wise(texts, "", "\n")
        points = np.frombuffer(
            str(to_utf8_buffer(lines)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        offsets = np.append(0, np.cumsum(pc.utf8_length(lines).to_numpy()))
        folded = np.where(
            points < len(_CASE_FOLD_TABLE),
            _CASE_FOLD_TABLE.take(points, mode="clip"),
            points,
        )
        in_word = folded > 0
        can_join = (
            in_word
            & (folded < len(_CASE_FOLD_TABLE))
            & ((folded < _CJK_RANGE[0]) | (folded > _CJK_RANGE[1]))
        )
        continues_word = np.concatenate(
            [[False], can_join[:-1] & can_join[1:], [False]]
        )
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            points,
            offsets,
            starts,
            ends,
            range_hashes(folded, starts, ends),
            np.searchsorted(starts, offsets),
        )


def shingle_ranges(
    bounds: np.ndarray, length: int, keep_short: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of every ``length``-word shingle within each text.

    With ``keep_short``, a shorter text produces a single shingle containing all its words.
    """
    starts = np.arange(bounds[-1])
    text_end = bounds[1:][owners(bounds)]
    is_valid = starts + length <= text_end
    if keep_short:
        is_valid[bounds[:-1][np.diff(bounds) > 0]] = True
    return starts[is_valid], np.minimum(starts + length, text_end)[is_valid]


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each range of values in O(1) using differences of polynomial prefix hashes (Karp-Rabin)."""
    powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    prefix_hashes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_hashes[1:])
    # Shift each range to the end of the array and then back to the start, making its hash position-independent.
    inverse_power = np.uint64(pow(_HASH_BASE, -len(values), 2**64))
    return splitmix64_mix(
        (prefix_hashes[ends] - prefix_hashes[starts])
        * powers[len(values) - starts]
        * inverse_power
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
