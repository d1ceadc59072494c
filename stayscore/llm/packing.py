"""Pack examples into training sequences under token, segment and loss-token limits, using vector bin packing.

An *example* is a row with ``ids`` (little-endian uint32 token ids) and ``loss_mask`` (a 0 or 1 per token, or null if
all tokens contribute to the loss). ``cut`` splits examples into pieces, ``place`` assigns each piece a sequence and
offset, and ``assemble_sequences`` builds the sequences. ``place`` needs only the sizes, so ``plan_packing`` can compute
the layout without shuffling any tokens.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from stayscore.functions import sql
from stayscore.llm.batches import to_list_array, to_utf8_buffer
from stayscore.llm.vocabulary import ID_TYPE, token_ids
from stayscore.operators.lookup import Lookup
from stayscore.session import materialize_with_metrics

MAX_POOL_PIECES = 4096

_MAX_EQUAL_IN_POOL = 16


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1")


def build_document_examples(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Build one example per row: ``doc_id`` and its tokens followed by ``end_id``, all contributing to the loss.

    A null or empty text yields only ``end_id``. Duplicate rows and rows with null ids are kept.
    """
    ids = _token_ids_with_eos(vocabulary, end_id)
    return docs.select(
        "doc_id", ids.alias("ids"), lit(None).cast("string").alias("loss_mask")
    )


def build_conversation_examples(
    turns: DataFrame,
    vocabulary: str,
    end_id: int,
    loss_role: str = "assistant",
    max_turns: int = 256,
) -> DataFrame:
    """Concatenate each conversation's turns (``conv_id, turn, role, text``), with loss only on ``loss_role`` tokens.

    Rows are deduplicated and every turn ends with ``end_id``. To bound example size, a new ``part`` starts every
    ``max_turns`` turn numbers. A turn with a null ``conv_id`` or ``turn`` becomes its own example.
    """
    orphan_key = (
        "IF(conv_id IS NULL OR turn IS NULL, xxhash64(turn, role, text), 0) AS alone"
    )
    mask = f"repeat(IF(role = {sql.literal(loss_role)}, '1', '0'), int(length(ids) / {ID_TYPE.itemsize})) AS mask"
    return (
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .withColumn("ids", _token_ids_with_eos(vocabulary, end_id))
        .groupBy("conv_id", expr(f"turn div {max_turns} AS part"), expr(orphan_key))
        .agg(expr(f"sort_array(collect_list(struct(turn, ids, {mask}))) AS turns"))
        .selectExpr(
            "conv_id",
            "part",
            "aggregate(turns.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "array_join(turns.mask, '') AS loss_mask",
        )
    )


def cut(examples: DataFrame, limits: SequenceLimits = SequenceLimits()) -> DataFrame:
    """Split examples that exceed the limits into pieces. Those that fit yield one piece, and empty ones are dropped.

    Each piece has its own ``ids`` and ``loss_mask``, its ``start`` in the example, ``length``, ``loss_tokens`` and
    ``example_tokens``. These overwrite existing columns of the same name; all other columns pass through.
    """
    width = ID_TYPE.itemsize
    size_col = sql.unique_column_name("_piece", examples)
    loss_count_sql = "bigint(coalesce(length(replace(loss_mask, '0', '')), {}))".format
    max_length = f"IF({loss_count_sql('example_tokens')} > {limits.loss_tokens}, {limits.loss_tokens}, {limits.tokens})"
    with_counts = examples.withColumn(
        "example_tokens", expr(f"length(ids) div {width}")
    )
    starts = expr(
        f"explode(IF(example_tokens > 0, sequence(0, example_tokens - 1, {size_col}), NULL))"
    )
    return (
        with_counts.withColumn(size_col, expr(f"least({max_length}, {limits.tokens})"))
        .withColumn("start", starts)
        .withColumn("length", expr(f"least({size_col}, example_tokens - start)"))
        .withColumn(
            "ids",
            expr(f"substring(ids, int({width} * start + 1), int({width} * length))"),
        )
        .withColumn(
            "loss_mask", expr("substring(loss_mask, int(start + 1), int(length))")
        )
        .withColumn("loss_tokens", expr(loss_count_sql("length")))
        .drop(size_col)
    )


def place(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = MAX_POOL_PIECES,
) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on rows that have ``length`` and ``loss_tokens``.

    Pieces are hash-partitioned on their columns into pools of about ``pool_pieces``, each a representative sample of
    sizes, and each pool is packed independently. Duplicate texts are spread by their ids, and heavily duplicated rows
    are salted by row position to avoid skew. Sequence ids are unique but not consecutive; offsets start at 0 and leave
    no gaps.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashable_cols = [
        sql.ident(name) for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    hashed = pieces.select(
        struct("*").alias("piece"), xxhash64(*hashable_cols).alias("draw")
    )
    rows, metrics = materialize_with_metrics(
        hashed.withColumn("row", monotonically_increasing_id()), "pieces"
    )
    hot_keys = Lookup.of_few(
        rows.groupBy("draw").count().where(f"count > {_MAX_EQUAL_IN_POOL}"), "draw"
    )
    num_pools = max(1, math.ceil(metrics["rows"] / pool_pieces))
    pooled = hot_keys.attach(rows).withColumn(
        "pool", expr(f"pmod(IF(count IS NULL, draw, xxhash64(row)), {num_pools})")
    )
    schema = rows.selectExpr("piece", "draw AS sequence_id", "draw AS offset").schema

    def pack_pool(pool: pa.Table) -> pa.Table:
        piece = pool.sort_by("draw")["piece"].combine_chunks()
        sequences, offsets = pack_pieces(
            piece.field("length").to_numpy(),
            piece.field("loss_tokens").to_numpy(),
            limits,
        )
        return pa.table(
            {
                "piece": piece,
                "sequence_id": (pool["pool"][0].as_py() << 32) + sequences,
                "offset": offsets,
            }
        )

    return (
        pooled.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def plan_packing(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Run ``cut`` and ``place`` without shuffling tokens: each piece carries only their checksum, ``ids_crc32``."""
    return place(
        cut(examples, limits)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids", "loss_mask"),
        limits,
    )


def assemble_sequences(
    placed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with ``input_ids``, ``loss_mask`` and ``segment_lengths`` (attention boundaries).

    A sequence is padded to ``limits.tokens`` unless its length is a power of two. Padding is masked out of the loss.
    """
    mask = "coalesce(loss_mask, repeat('1', int(length))) AS mask"
    parts = f"sort_array(collect_list(struct(offset, length, ids, {mask})))"
    sequences = (
        placed.groupBy("sequence_id")
        .agg(expr(f"{parts} AS parts"), F.sum("length").alias("used"))
        .withColumn(
            "padding", expr(f"int(IF(bit_count(used) = 1, 0, {limits.tokens} - used))")
        )
    )
    ids = arrow_udf(_unpack_token_ids, "array<int>")(
        expr("aggregate(parts.ids, X'', (all, ids) -> concat(all, ids))")
    )
    return sequences.select(
        "sequence_id",
        concat(ids, array_repeat(lit(pad_id), "padding")).alias("input_ids"),
        expr("concat(array_join(parts.mask, ''), repeat('0', padding)) AS loss_mask"),
        col("parts.length").alias("segment_lengths"),
    )


def pack_pieces(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence and an offset using the dot-product heuristic (Panigrahy et al., 2011).

    Sequences are filled one at a time. Among the pieces that fit, pick the one whose demand has the largest dot product
    with the remaining capacity, both normalized by the limits. Ties go to the shortest piece, then the first. Pieces
    that would leave a gap no pending piece can fill rank below all others.
    """
    if (
        lengths.max(initial=0) > limits.tokens
        or loss_tokens.max(initial=0) > limits.loss_tokens
    ):
        raise ValueError(
            "A piece does not fit into an empty sequence; cut the examples first"
        )
    # Group pieces with identical demands. Groups are sorted by length, so those short enough to fit form a prefix.
    groups, piece_groups = np.unique(
        np.stack([lengths, loss_tokens]).astype(np.int64), axis=1, return_inverse=True
    )
    length, loss = np.ascontiguousarray(groups)
    queues: list[list[int]] = [[] for _ in length]
    for piece, group in reversed(list(enumerate(piece_groups.ravel().tolist()))):
        queues[group].append(piece)
    pending = np.ones(len(length), bool)
    length_counts = np.bincount(lengths, minlength=limits.tokens + 1)
    length_weight = length / limits.tokens**2
    loss_weight = loss / limits.loss_tokens**2

    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    sequence = 0
    remaining = limits
    longest = len(length) - 1
    while longest >= 0:
        prefix = slice(length.searchsorted(remaining.tokens, "right"))
        candidates = np.flatnonzero(
            pending[prefix] & (loss[prefix] <= remaining.loss_tokens)
        )
        if not (len(candidates) and remaining.segments):
            sequence, remaining = sequence + 1, limits
            continue
        gaps = remaining.tokens - length[candidates]
        fillable = (
            (gaps == 0)
            | (gaps > length[longest])
            | (length_counts[gaps] > (2 * gaps == remaining.tokens))
        )
        # Every piece uses one segment, so that term of the dot product is constant and can be omitted.
        scores = (
            remaining.tokens * length_weight[candidates]
            + remaining.loss_tokens * loss_weight[candidates]
        )
        best = candidates[np.argmax(scores + 3 * fillable)]
        piece = queues[best].pop()
        sequences[piece], offsets[piece] = sequence, limits.tokens - remaining.tokens
        remaining = _RemainingCapacity(
            remaining.tokens - int(length[best]),
            remaining.segments - 1,
            remaining.loss_tokens - int(loss[best]),
        )
        pending[best] = bool(queues[best])
        length_counts[length[best]] -= 1
        while longest >= 0 and not pending[longest]:
            longest -= 1
    return sequences, offsets


class _RemainingCapacity(NamedTuple):
    tokens: int
    segments: int
    loss_tokens: int


def _token_ids_with_eos(vocabulary: str, end_id: int) -> Column:
    return concat(
        token_ids("text", vocabulary), lit(np.array([end_id], ID_TYPE).tobytes())
    )


def _unpack_token_ids(ids: pa.Array) -> pa.Array:
    data, bounds = to_utf8_buffer(ids.cast(pa.binary()))
    return to_list_array(
        data.view(ID_TYPE).astype(np.int32), bounds // ID_TYPE.itemsize
    )
