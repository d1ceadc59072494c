"""Deterministic pseudo-random sampling based on a hash of the row key.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from itertools import accumulate

from stayscore.functions import sql


def uniform(key_col: str, salt: str, seed: int) -> str:
    """Return SQL for a uniform sample in [0, 1). Different salts or seeds give independent samples."""
    hash_expr = (
        f"xxhash64({sql.ident(key_col)}, {zlib.crc32(f'{salt}:{seed}'.encode())}L)"
    )
    return f"(shiftrightunsigned({hash_expr}, 11) * {sql.double(2**-53)})"


def choice(
    key_col: str, salt: str, seed: int, probabilities: Mapping[sql.Scalar, float]
) -> str:
    """Return SQL that samples a value from the categorical distribution given by ``probabilities``."""
    uniform_expr = uniform(key_col, salt, seed)
    *values, last_value = probabilities
    branches = " ".join(
        f"WHEN {uniform_expr} < {sql.double(threshold)} THEN {sql.literal(value)}"
        for value, threshold in zip(values, accumulate(probabilities.values()))
    )
    return f"CASE {branches} ELSE {sql.literal(last_value)} END"
