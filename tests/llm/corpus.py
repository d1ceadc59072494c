"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from stayscore.session import create_local_df

SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """document _document _decision decision fingerprint score start end hash ids count first row found spans
              _salt _piece piece pool length offset sequence_id host wrapper owner good quality""".split()


def prose(seed: int, words: int) -> str:
    """Generate sentences of six to twelve synthetic words; texts with different seeds share no word sequence."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo ch é ß ón".split()
    sentences = []
    while words > 0:
        size = min(rng.randint(6, 12), words)
        sentence = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(size)
        )
        sentences.append(f"T{sentence}.")
        words -= size
    return " ".join(sentences)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text that any quality classifier should reject."""
    return " ".join(f"{word.upper()}!!! $$$" for word in prose(seed, words).split())


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  two\n\nwords ",
    "!!! ???",
    "İstanbul ΟΔΟΣ ǅ ſ K   no-break  　 wide\x85\n é",
    "汉字没有空格。第二句话！😀 emoji 👩‍👩‍👧",
    "nul\x00inside and \x1f control \x1c characters",
    "it's we'll  <|endoftext|> x<|startoftext|>y a  <|endoftext|>. 12,345.67",
    "x" * 30_000,
    "again " * 70_000,
    prose(99, 90_000),
]
# The edge-case texts, plus a duplicate row, two texts with the same ID, and rows with a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=-2),
    *[(100, prose(100, 60))] * 2,
    (101, prose(101, 60)),
    (101, prose(102, 60)),
    (None, prose(103, 60)),
    (None, None),
]


def create_df(spark, rows, schema: str = SCHEMA, partitions: int = 3):
    """Create a DataFrame from the rows with the given number of partitions."""
    return create_local_df(spark, rows, schema).repartition(partitions)


def with_conflicting_columns(df):
    """Add columns that collide with the operators' internal column names, and one whose name needs quoting."""
    return df.selectExpr(
        "*",
        *(
            f"'kept' AS `{name}`"
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        ),
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def count_row_occurrences(df, *columns) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def split_ascii_words(text: str | None) -> list[str]:
    """Lowercase A-Z and split on ASCII whitespace."""
    return re.findall("[^ \t-\r]+", (text or "").encode().lower().decode())


def reference_bit_counts(
    train_counts: Counter, windows: np.ndarray, orders
) -> np.ndarray:
    """For each predicted bit of ``windows``, count the 0s and 1s that follow its context in ``train_counts``."""
    train_windows = np.array(list(train_counts), np.uint64)
    weights = np.array(list(train_counts.values()))
    bit_counts = np.zeros((2, len(orders), 8, len(windows)), np.float32)
    for predictor, depth in np.ndindex(len(orders), 8):
        query_keys, train_keys = (
            (x & np.uint64(256 ** (orders[predictor] + 1) - 1)) >> (7 - depth)
            for x in (windows, train_windows)
        )
        sort_idx = train_keys.argsort()
        prefix_sums = np.concatenate([[0], weights[sort_idx].cumsum()])
        for bit in (0, 1):
            start, end = (
                train_keys[sort_idx].searchsorted(query_keys >> 1 << 1 | bit, side)
                for side in ("left", "right")
            )
            bit_counts[bit, predictor, depth] = prefix_sums[end] - prefix_sums[start]
    return bit_counts
