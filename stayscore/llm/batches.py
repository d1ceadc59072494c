"""Helpers for running vectorized kernels over a text column in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Kernels are fastest when a slice fits in the CPU cache. Those that deduplicate values benefit from larger slices.
SLICE_BYTES = 2**19
LARGE_SLICE_BYTES = 5 * 2**20
# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
_ROW_BYTES = 64

Kernel = Callable[[pa.StringArray], pa.Array]


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def apply_text_kernel(
    kernel: Kernel,
    column: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF. The kernel receives null-free slices of each batch."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in iter_slices(texts, slice_bytes)]
        )

    return arrow_udf(apply, return_type)(sanitize_text(column))


def count_values(
    docs: DataFrame, kernel: Kernel, value_col: str, value_type: str, slice_bytes: int
) -> DataFrame:
    """Count values across all documents by aggregating the (value, count) structs ``kernel`` returns per slice."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_slices(batch.column(0), slice_bytes):
                yield pa.record_batch(
                    kernel(text_slice).flatten(), [value_col, "count"]
                )

    partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        compute_partial_counts, f"{value_col} {value_type}, count bigint"
    )
    return partial_counts.groupBy(value_col).agg(F.sum("count").alias("count"))


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.StringArray]:
    """Split a batch at row boundaries into slices of approximately ``slice_bytes``."""
    texts = texts.cast(pa.string())
    start_offsets = to_utf8_buffer(texts)[1][:-1] + _ROW_BYTES * np.arange(len(texts))
    split_indices = np.flatnonzero(np.diff(start_offsets // slice_bytes)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:end]


def to_utf8_buffer(
    texts: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the offsets that delimit each text."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Wrap a byte buffer as an Arrow string or binary array; the inverse of ``to_utf8_buffer``."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values between consecutive offsets, which must end at ``len(values)``. Empty segments sum to 0."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class BoundedCache(dict):
    """A string-keyed memoization cache that clears itself when its estimated size exceeds ``max_bytes``."""

    def __init__(self, function: Callable[[str], Any], max_bytes: int = 2**26) -> None:
        self.function = function
        self.max_bytes = max_bytes
        self.held = 0

    def __missing__(self, key: str) -> Any:
        if self.held > self.max_bytes:
            self.clear()
            self.held = 0
        self.held += 120 + 4 * len(key)
        value = self[key] = self.function(key)
        return value
