"""Detect credentials in a corpus and classify them by how many owners and repositories share them.

Patterns alone cannot distinguish a leaked key from a documentation example, but corpus frequency can: an example is
copied by many unrelated owners, while a real key belongs to one, however many of their repositories contain it.
Candidates are therefore counted across the corpus by the SHA-256 of their value. Extracted values are never shuffled
or stored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from stayscore.llm.batches import LARGE_SLICE_BYTES, apply_text_kernel
from stayscore.llm.documents import Range, document_key, rewrite_documents
from stayscore.operators.lookup import Lookup
from stayscore.session import store

REDACTED = "[REDACTED]"

# Always reported. Maps each kind to a regex whose last group captures the value, and the value's minimum length.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Lower-confidence patterns, reported only when classified as live: key prefixes of well-known services, passwords
# embedded in URLs, and long high-entropy strings.
WEAK_PATTERNS = {
    "service": (
        r"\b((?:AIza|gh[oprsu]_|github_pat_|glpat-|[rs]k_live_|xox[abprs]-)[A-Za-z0-9_-]{16,})",
        20,
    ),
    "url": (r"://[^\s:/@]+:([^\s:/@\[]+)@", 6),
    "random": (r"([A-Za-z0-9+/_-]{20,}={0,2})", 20),
}
PATTERNS = BASE_PATTERNS | WEAK_PATTERNS

# Matches obvious placeholder values.
_PLACEHOLDER = re.compile(
    r"example|change_?me|placeholder|redacted|^your[_-]|x{6}|^(.)\1*$", re.IGNORECASE
)
_MIN_ENTROPY_BITS = 3.5
_MIN_RANDOM_DIGIT_RUNS = 3
_MAX_RANDOM_RUN_LENGTH = 2.4
_FINDING_FIELDS = {
    "kind": "string",
    "start": "int",
    "end": "int",
    "value_start": "int",
    "value_end": "int",
}


@dataclass(frozen=True)
class OwnershipConfig:
    """The repository and owner column names, and the minimum count of each for a value to be an example.

    Null counts as a single repository or owner, so missing metadata never makes a value look widely copied.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings sorted by start, then kind in ``PATTERNS`` order.

    A finding has its ``kind``, the code point offsets of the match (``start``, ``end``) and of its value, the number of
    ``owners`` and ``repositories`` with that value, and a ``verdict``: ``example`` if widely copied, else
    ``placeholder`` if clearly not a credential, else ``live``. Null and empty texts have no findings. Duplicate rows
    and rows with null ids are kept, but duplicates do not inflate the counts. Other columns are dropped.
    """
    rows = _find_candidates(docs, ownership)
    rank = array_position(lit(list(PATTERNS)), col("kind")).alias("rank")
    finding = struct(*_FINDING_FIELDS, "owners", "repositories", "verdict").alias(
        "finding"
    )
    findings = sort_array(collect_set(struct("start", rank, finding)))["finding"]
    lookup = Lookup.of(
        _classify_candidates(rows, ownership)
        .groupBy("document")
        .agg(findings.alias("findings")),
        "document",
    )
    return lookup.attach(rows.select("document")).selectExpr(
        "document.doc_id", "nvl(findings, array()) AS findings"
    )


def redact_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Replace every live value with ``REDACTED``, preserving all rows and columns.

    Examples and placeholders are not redacted. Null texts and texts with no live values are unchanged.
    """
    live = _classify_candidates(_find_candidates(docs, ownership), ownership).where(
        "verdict = 'live'"
    )
    return rewrite_documents(
        docs,
        live.selectExpr("document", "value_start AS start", "value_end AS end"),
        _redact,
    )


def _find_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in _FINDING_FIELDS.items())
    schema = f"array<struct<{fields}, value_hash: binary, placeholder: boolean>>"
    candidates = apply_text_kernel(_scan_texts, "text", schema, LARGE_SLICE_BYTES)
    ownership_cols = col(ownership.owner).alias("owner"), col(
        ownership.repository
    ).alias("repository")
    return store(
        docs.select(document_key(), *ownership_cols, candidates.alias("found")),
        "secret-candidates",
    )


def _classify_candidates(rows: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Assign verdicts from ownership counts. Each count aggregates map-side, so common values do not cause skew."""
    candidates = rows.select("document", "owner", "repository", inline("found"))
    value_counts = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    is_example = f"owners >= {ownership.example_owners} AND repositories >= {ownership.example_repositories}"
    verdict = f"CASE WHEN {is_example} THEN 'example' WHEN placeholder THEN 'placeholder' ELSE 'live' END"
    classified = (
        Lookup.of(value_counts, "value_hash")
        .attach(candidates)
        .withColumn("verdict", expr(verdict))
    )
    return classified.where(
        col("kind").isin(*BASE_PATTERNS) | (col("verdict") == "live")
    )


def _scan_texts(texts: pa.StringArray) -> pa.ListArray:
    """Prefilter with one combined linear-time regex, then scan only the few matching texts in Python."""
    has_match = pc.match_substring_regex(
        texts, "|".join(pattern for pattern, _ in PATTERNS.values())
    )
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(has_match).to_pylist():
        matches[row] = list(_find_matches(texts[row].as_py()))
    fields = [
        (name, pa.string() if dtype == "string" else pa.int32())
        for name, dtype in _FINDING_FIELDS.items()
    ]
    return pa.array(
        matches,
        pa.list_(
            pa.struct(
                [*fields, ("value_hash", pa.binary()), ("placeholder", pa.bool_())]
            )
        ),
    )


def _find_matches(text: str) -> Iterator[tuple]:
    """Yield each kind's leftmost non-overlapping matches, skipping weak matches that overlap a value already found."""
    covered = np.zeros(len(text), bool)
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            value = match[1]
            value_span = slice(*match.span(1))
            if (
                len(value) < min_length
                or kind in WEAK_PATTERNS
                and covered[value_span].any()
            ):
                continue
            if kind != "random" or _looks_random(value):
                covered[value_span] = True
                digest = hashlib.sha256(value.encode()).digest()
                yield kind, *match.span(), *match.span(1), digest, bool(
                    _PLACEHOLDER.search(value)
                )


def _looks_random(value: str) -> bool:
    """Distinguish keys from long identifiers and paths by high entropy plus frequent digits or case changes."""
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    has_digit_runs = len(re.findall("[A-Za-z][0-9]", value)) >= _MIN_RANDOM_DIGIT_RUNS
    has_short_runs = len(value) <= _MAX_RANDOM_RUN_LENGTH * len(
        re.findall("[a-z]+|[A-Z]+|[0-9]+", value)
    )
    return entropy >= _MIN_ENTROPY_BITS and (has_digit_runs or has_short_runs)


def _redact(text: str, ranges: list[Range]) -> str:
    starts, ends = zip(*ranges)
    return REDACTED.join(
        text[start:end] for start, end in zip((0, *ends), (*starts, len(text)))
    )
