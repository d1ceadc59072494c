"""SimHash near-duplicate detection using exact, tiled comparison of fingerprints.

If two fingerprints are within Hamming distance r, their popcounts differ by at most r. The same bound holds for the
sum of the differences when the 64 bits are split into parts. A tile holds a bounded number of fingerprints with equal
popcounts, and only tiles whose popcounts are within the radius are compared, using XOR and bit count. The number of
parts grows with the input: each tile is compared with about 13 others at 250,000 fingerprints and 157 at 30 billion,
so the work scales almost linearly. The number of parts does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    min_by,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from stayscore.functions import sql
from stayscore.llm.batches import apply_text_kernel, segment_sums
from stayscore.llm.components import connected_components, to_star_edges
from stayscore.llm.documents import document_key, join_decisions
from stayscore.llm.words import shingle_ranges, normalise_texts
from stayscore.operators.lookup import Lookup
from stayscore.session import store, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
TILE_ROWS = 1024

_SEED = 42
_MAX_PARTS = 16
_MAX_NEIGHBOURS = 300
# Number of tile rows compared at a time, so that the XOR results fit in the CPU cache.
_STRIP_ROWS = 64


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and every occurrence of a shingle counts. A text with too
    few words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return apply_text_kernel(
        partial(_compute_fingerprints, shingle_words), text, "bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` (smallest connected id) and ``group_size``.

    Fingerprints within ``max_distance`` bits are connected, so all null and empty texts form one group. Duplicate
    rows are preserved. ``component_id`` is null only if every id in the group is null. Other columns are dropped.
    """
    return _group_documents(docs, shingle_words, max_distance).select(
        "document.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Ties are broken by text hash, then by the remaining columns.
    """
    decisions, metrics = materialize_with_metrics(
        _group_documents(docs, shingle_words, max_distance)
        .where("group_size > 1")
        .groupBy(
            "document", expr("IF(document = first, 'keep one', 'drop') AS decision")
        )
        .count()
        .where("decision = 'drop' OR count > 1"),
        "duplicates",
        repeated="count_if(decision = 'keep one')",
    )
    joined, decision = join_decisions(docs, decisions)
    unique_docs = sql.select(joined.where(decision.isNull()), docs.columns)
    if not metrics["repeated"]:
        return unique_docs
    tied_rows = joined.where(decision == "keep one").select(
        document_key(), struct(*map(sql.ident, docs.columns))
    )
    deduped = (
        tied_rows.toDF("document", "row")
        .groupBy("document")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return unique_docs.union(deduped.select("row.*"))


def find_hamming_edges(
    fingerprints: DataFrame, count: int, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be distinct, and ``count`` is their approximate number. A cell contains all fingerprints with
    the same popcounts. Oversized cells are split into several tiles, which are distributed across tasks.
    """
    num_parts = _choose_num_parts(count, max_distance, tile_rows)
    radix = math.ceil(64 / num_parts) + max_distance + 1
    cell_expr = " + ".join(
        f"bit_count(shiftleft(shiftrightunsigned(fingerprint, {low}), {64 - high + low})) * {radix**part}L"
        for part, (low, high) in enumerate(
            pairwise(64 * i // num_parts for i in range(num_parts + 1))
        )
    )
    offsets = (
        sum(d * radix**part for part, d in enumerate(deltas))
        for deltas in _popcount_deltas(num_parts, max_distance)
    )
    forward_offsets = sql.array(sorted(offset for offset in offsets if offset >= 0))

    with_cells = fingerprints.selectExpr("fingerprint", f"{cell_expr} AS cell")
    tile_counts = with_cells.groupBy("cell").agg(
        expr(f"ceil(count(*) / {tile_rows}) AS tiles")
    )
    oversized_cells = Lookup.of(tile_counts.where("tiles > 1"), "cell")
    tiles = store(
        oversized_cells.attach(with_cells)
        .groupBy(
            "cell", expr("pmod(xxhash64(fingerprint), coalesce(tiles, 1)) AS tile")
        )
        .agg(collect_list("fingerprint").alias("members")),
        "tiles",
    )
    probes = tiles.selectExpr(
        "struct(cell, tile) AS origin",
        "members AS visitors",
        f"explode({forward_offsets}) AS move",
    )
    tile_pairs = (
        oversized_cells.attach(
            probes.selectExpr("origin", "visitors", "origin.cell + move AS cell")
        )
        .selectExpr(
            "origin",
            "visitors",
            "cell",
            "explode(sequence(0, coalesce(tiles, 1) - 1)) AS tile",
        )
        .where("origin <= struct(cell, tile)")
        .join(tiles.hint("merge"), ["cell", "tile"])
    )
    return tile_pairs.select("visitors", "members").mapInArrow(
        partial(_compare_tiles, max_distance), "a bigint, b bigint"
    )


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint``, the ``first`` document of its group, and ``group_size``.

    Fingerprints are deduplicated before comparison.
    """
    hashed_docs = store(
        docs.select(
            document_key(), simhash("text", shingle_words).alias("fingerprint")
        ),
        "simhash",
    )
    distinct, metrics = materialize_with_metrics(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.count("*").alias("group_size")
        ),
        "distinct",
    )
    components = connected_components(
        find_hamming_edges(distinct, metrics["rows"], max_distance)
    )
    labelled = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    connected = labelled.where("component IS NOT NULL")
    totals = connected.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("group_size").alias("group_size")
    )
    near_duplicates = Lookup.of(totals, "component").attach(
        connected.select("fingerprint", "component")
    )
    groups = near_duplicates.unionByName(
        labelled.where("component IS NULL AND group_size > 1")
    ).drop("component")
    singleton_defaults = {
        "first": coalesce("first", "document"),
        "group_size": coalesce("group_size", lit(1)),
    }
    return (
        Lookup.of(groups, "fingerprint")
        .attach(hashed_docs)
        .withColumns(singleton_defaults)
    )


def _choose_num_parts(count: int, radius: int, tile_rows: int) -> int:
    """Choose the smallest number of parts for which a cell of random fingerprints fits in one tile."""
    for num_parts in range(1, _MAX_PARTS):
        collision_prob = (math.pi * 64 / num_parts) ** (-num_parts / 2)
        if (
            count * collision_prob <= tile_rows
            or len(_popcount_deltas(num_parts + 1, radius)) > 2 * _MAX_NEIGHBOURS
        ):
            return num_parts
    return _MAX_PARTS


def _popcount_deltas(num_parts: int, radius: int) -> list[tuple[int, ...]]:
    """Enumerate the per-part popcount changes that can result from flipping up to ``radius`` bits."""
    if not num_parts:
        return [()]
    return [
        (d, *rest)
        for d in range(-radius, radius + 1)
        for rest in _popcount_deltas(num_parts - 1, radius - abs(d))
    ]


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _find_tile_edges(a.values.to_numpy(), b.values.to_numpy(), radius)
            for a, b in zip(*batch.columns)
        ]
        if edges:
            yield from pa.Table.from_batches(edges).combine_chunks().to_batches()


def _find_tile_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> pa.RecordBatch:
    within_radius = np.empty((len(left), len(right)), bool)
    for start in range(0, len(left), _STRIP_ROWS):
        strip = slice(start, start + _STRIP_ROWS)
        within_radius[strip] = (
            np.bitwise_count((left[strip, None] ^ right).view(np.uint64)) <= radius
        )
    rows, columns = np.divmod(np.flatnonzero(within_radius), len(right))
    is_distinct = left[rows] != right[columns]
    return to_star_edges(left[rows[is_distinct]], right[columns[is_distinct]])


def _compute_fingerprints(shingle_words: int, texts: pa.StringArray) -> pa.Array:
    data, text_offsets = normalise_texts(texts)
    ends = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    starts = np.append(0, ends + 1)[:-1]
    starts, ends = starts[starts < ends], ends[starts < ends]
    bounds = np.searchsorted(starts, text_offsets)
    first, last = shingle_ranges(bounds, shingle_words)
    raw = data.tobytes()
    shingles = zip(starts[first].tolist(), ends[last - 1].tolist())
    hashes = np.fromiter(
        (xxh64_intdigest(raw[start:end], _SEED) for start, end in shingles),
        np.uint64,
        len(first),
    )
    return pa.array(_majority_bits(hashes, np.searchsorted(first, bounds)))


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute each segment's bitwise majority in eight byte lanes, summing blocks of at most 255 to avoid overflow."""
    block_bounds = np.union1d(bounds, np.arange(0, len(hashes), 255))
    lanes = [
        segment_sums(
            (hashes >> bit) & np.uint64(0x0101010101010101), block_bounds, np.uint64
        )
        for bit in range(8)
    ]
    block_counts = np.stack([lane.view(np.uint8) for lane in lanes], axis=1).reshape(
        -1, 64
    )
    bit_counts = segment_sums(block_counts, np.searchsorted(block_bounds, bounds))
    return (
        np.packbits(
            2 * bit_counts > np.diff(bounds)[:, None], axis=1, bitorder="little"
        )
        .view(np.int64)
        .ravel()
    )
