"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_HASH_MODULUS = 2**61 - 1
_HASH_BASE = 1_000_003


class Tile(NamedTuple):
    """A contiguous token sequence shared by the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens until no match of at least ``min_match`` tokens remains.

    Tiles do not overlap in either sequence but may appear in any order. Ties are broken by earliest position in the
    pattern, then in the text. ``None`` in the text never matches.
    """
    # A token is marked by setting it to None.
    pattern, text = list(pattern), list(text)
    tiles: list[Tile] = []
    num_unmarked = len(pattern)
    search_length = min(len(pattern), len(text))
    while min(search_length, num_unmarked) >= min_match:
        heap = sorted(_find_maximal_matches(pattern, text, search_length))
        while heap and num_unmarked >= search_length:
            neg_length, i, j = heapq.heappop(heap)
            length = -neg_length
            unmarked = [
                a is not None and b is not None
                for a, b in zip(pattern[i : i + length], text[j : j + length])
            ]
            if all(unmarked):
                pattern[i : i + length] = text[j : j + length] = [None] * length
                tiles.append(Tile(i, j, length))
                num_unmarked -= length
                continue
            for is_unmarked, run in groupby(unmarked):
                run_length = len(list(run))
                if is_unmarked and run_length >= search_length:
                    heapq.heappush(heap, (-run_length, i, j))
                i, j = i + run_length, j + run_length
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _find_maximal_matches(
    pattern: list, text: list, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_start, text_start)`` for unmarked matches of at least ``search_length`` tokens."""

    def tokens_match(i: int, j: int) -> bool:
        return (
            0 <= i < len(pattern)
            and 0 <= j < len(text)
            and pattern[i] is not None
            and pattern[i] == text[j]
        )

    starts_by_hash = defaultdict(list)
    for pattern_start, window_hash in _rolling_hashes(pattern, search_length):
        starts_by_hash[window_hash].append(pattern_start)
    for text_start, window_hash in _rolling_hashes(text, search_length):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if not tokens_match(pattern_start - 1, text_start - 1):
                length = 0
                while tokens_match(pattern_start + length, text_start + length):
                    length += 1
                if length >= search_length:
                    yield -length, pattern_start, text_start


def _rolling_hashes(tokens: list, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of ``length`` unmarked tokens."""
    base_power = pow(_HASH_BASE, length, _HASH_MODULUS)
    value = run = 0
    for i, token in enumerate(tokens):
        if token is None:
            value = run = 0
            continue
        run += 1
        value = (
            value * _HASH_BASE
            + token
            - (tokens[i - length] * base_power if run > length else 0)
        ) % _HASH_MODULUS
        if run >= length:
            yield i - length + 1, value
