"""Detect documents containing verbatim, edited or reordered benchmark items using greedy string tiling.

A *seed* is an n-gram of ``min_match`` words, and every tile consists of seeds that both sides share. A single scan
therefore reduces each document to its *excerpt*: the words covered by seeds that pass a Bloom filter of the benchmark.
Most documents have none. Excerpts are deduplicated, so a widely copied passage is processed once. They are then joined
to the items on seed, and tiled against each item that shares enough seeds to reach the threshold.

No text is shuffled, and the benchmark can be any size because only the filter must be broadcast. Remaining skew is
handled by salting: seeds or items that occur in many distinct excerpts, and excerpts that contain many items.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from stayscore.functions import sql
from stayscore.llm.batches import (
    to_list_array,
    owners,
    apply_text_kernel,
    to_struct_array,
)
from stayscore.llm.documents import document_key, join_decisions
from stayscore.llm.tiling import Tile, greedy_string_tiling
from stayscore.llm.words import Words, range_hashes, shingle_ranges
from stayscore.operators.hot_keys import HotKeys
from stayscore.operators.lookup import Lookup
from stayscore.session import spread, store, materialize_with_metrics

MIN_MATCH = 4
MIN_COVERAGE = 0.5

_FILTER_BITS_PER_SEED = 512
# 32 MiB. A saturated filter has more false positives, which costs time but does not affect results.
_MAX_FILTER_BITS = 2**28
# A seed shared by more than this many items is a stock phrase, such as "which of the following".
_STOCK_PHRASE_ITEMS = 8
_EQUAL_SEEDS_PER_TASK = 100_000
_TILINGS_PER_TASK = 5_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Flag each row where tiles of at least ``min_match`` words cover ``min_coverage`` of a benchmark item's words.

    ``benchmark`` has ``item_id`` and ``text``. Words are case-insensitive runs of letters and digits. The result has
    ``doc_id``, ``contaminated``, the number of matched items ``n_items`` and, for the item with the highest coverage
    (ties broken by smallest id), ``item_id``, ``coverage`` and the ``tiles`` as code point ranges in the document.

    Clean documents, including null and empty texts, have coverage 0 and no tiles. Items that are null or shorter than
    ``min_match`` match nothing, and items with the same words are deduplicated. There is one output row per input row,
    including duplicates and null ids; other columns are dropped.
    """
    return _compute_contamination(docs, benchmark, min_match, min_coverage).selectExpr(
        "document.doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        """sort_array(transform(coalesce(best.tiles, array()), tile -> named_struct(
            'start', starts[tile.text_start], 'end', ends[tile.text_start + tile.length - 1]))) AS tiles""",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    flagged = _compute_contamination(docs, benchmark, min_match, min_coverage).where(
        "best IS NOT NULL"
    )
    joined, contaminated = join_decisions(
        docs, flagged.selectExpr("document", "true AS decision").distinct()
    )
    return sql.select(joined.where(contaminated.isNull()), docs.columns)


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    schema = "words array<bigint>, seeds array<bigint>"
    items, metrics = materialize_with_metrics(
        benchmark.select(
            "item_id",
            apply_text_kernel(
                partial(_tokenize_items, min_match), "text", schema
            ).alias("parsed"),
        )
        .groupBy("parsed")
        .agg(F.min("item_id").alias("item_id"))
        .selectExpr(
            "xxhash64(parsed.words) AS item",
            "item_id",
            "parsed.words AS pattern",
            "parsed.seeds",
        ),
        "benchmark-items",
        seeds="sum(size(seeds))",
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, metrics["seeds"])
    )
    excerpt = apply_text_kernel(
        partial(_extract_excerpts, min_match, bloom),
        "text",
        f"{schema}, starts array<int>, ends array<int>",
    )
    doc_excerpts = store(
        docs.select(document_key(), excerpt.alias("found")).selectExpr(
            "document", "found.*", "unhex(md5(to_json(found.words))) AS excerpt"
        ),
        "excerpts",
    )
    deduplicated = (
        doc_excerpts.where("size(seeds) > 0")
        .select("excerpt", "words", "seeds")
        .dropDuplicates(["excerpt"])
    )
    excerpts = Lookup.of(deduplicated, "excerpt")
    patterns = Lookup.of(items.drop("seeds"), "item")
    candidates = spread(
        store(
            _find_candidate_pairs(excerpts.table, items, min_match, min_coverage),
            "candidates",
        )
    )
    pairs = excerpts.attach(
        patterns.attach(candidates, _TILINGS_PER_TASK), _TILINGS_PER_TASK
    )
    meets_threshold = f"coverage >= {sql.double(min_coverage)}"
    matches = (
        pairs.withColumn("tiles", _match_tiles("pattern", "words", min_match))
        .withColumn(
            "coverage",
            expr(
                "aggregate(tiles.length, 0, (sum, length) -> sum + length) / size(pattern)"
            ),
        )
        .groupBy("excerpt")
        .agg(
            expr(f"count_if({meets_threshold}) AS n_items"),
            expr(
                "min_by(struct(item_id, coverage, tiles), (-coverage, item_id IS NULL, item_id, item)) AS best"
            ),
        )
        .where("n_items > 0")
    )
    word_spans = doc_excerpts.select("document", "excerpt", "starts", "ends")
    candidate_docs = Lookup.of(matches, "excerpt").attach(
        word_spans.where("size(starts) > 0")
    )
    return candidate_docs.unionByName(
        word_spans.where("size(starts) = 0"), allowMissingColumns=True
    )


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the excerpt-item pairs whose shared seeds could reach ``min_coverage``, with no false negatives.

    Stock phrases would cause a many-to-many join explosion. Unless they can reach the threshold on their own, they
    are excluded from the join and assumed to match.
    """
    threshold = sql.double(min_coverage)
    seeds = items.selectExpr(
        "item", "size(pattern) AS length", "posexplode(seeds) AS (place, seed)"
    )
    stock_phrases = (
        seeds.groupBy("seed")
        .agg(expr(f"count(*) > {_STOCK_PHRASE_ITEMS} AS stock"))
        .where("stock")
    )
    stock_positions = f"flatten(collect_list(IF(stock, sequence(place, place + {min_match - 1}), NULL)))"
    item_seeds = (
        seeds.join(stock_phrases, "seed", "left")
        .groupBy("item", "length")
        .agg(
            expr(f"size(array_distinct({stock_positions})) AS assumed"),
            expr("collect_list(IF(stock, NULL, seed)) AS own"),
            expr("collect_list(seed) AS every"),
        )
        .selectExpr(
            "item",
            "length",
            "assumed",
            f"explode(IF(assumed / length < {threshold}, own, every)) AS seed",
        )
    )
    excerpt_seeds = excerpts.selectExpr(
        "excerpt", "explode(array_distinct(seeds)) AS seed"
    )
    hot_keys = HotKeys.of(excerpt_seeds, "seed", _EQUAL_SEEDS_PER_TASK)
    return (
        hot_keys.deal(excerpt_seeds, "salt")
        .join(hot_keys.repeat(item_seeds, "salt"), ["seed", "salt"])
        .groupBy("excerpt", "item", "length", "assumed")
        .count()
        .where(f"(assumed + {min_match} * count) / length >= {threshold}")
        .select("excerpt", "item")
    )


def _build_bloom_filter(items: DataFrame, seeds: int) -> np.ndarray:
    """Build a Bloom filter in which each 32-bit half of a seed's hash sets one bit."""
    num_bits = min(
        1 << ((seeds + 1) * _FILTER_BITS_PER_SEED).bit_length(), _MAX_FILTER_BITS
    )
    bitmasks = (
        items.selectExpr("explode(seeds) AS seed")
        .selectExpr(
            f"explode(array(seed & {num_bits - 1}, shiftright(seed, 32) & {num_bits - 1})) AS bit"
        )
        .groupBy(expr("int(shiftright(bit, 6)) AS place"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS value"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[bitmasks["place"].to_numpy()] = bitmasks["value"].to_numpy()
    return bloom


def _hash_seeds(words: Words, min_match: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = shingle_ranges(words.bounds, min_match, keep_short=False)
    return starts, range_hashes(words.hashes, starts, ends).view(np.int64)


def _tokenize_items(min_match: int, texts: pa.StringArray) -> pa.StructArray:
    words = Words.of(texts)
    seed_starts, seeds = _hash_seeds(words, min_match)
    return to_struct_array(
        words=to_list_array(words.hashes.view(np.int64), words.bounds),
        seeds=to_list_array(seeds, np.searchsorted(seed_starts, words.bounds)),
    )


def _extract_excerpts(
    min_match: int, bloom: Broadcast, texts: pa.StringArray
) -> pa.StructArray:
    """Keep the words covered by seeds that pass the Bloom filter, marking each gap after them with a single null."""
    words = Words.of(texts)
    seed_starts, seeds = _hash_seeds(words, min_match)
    for shift in (0, 32):
        bit = (seeds >> shift) & (64 * len(bloom.value) - 1)
        hits = np.flatnonzero((bloom.value[bit >> 6] >> (bit & 63)) & 1)
        seed_starts = seed_starts[hits]
        seeds = seeds[hits]
    in_seed = np.zeros(len(words.hashes) + 1, bool)
    for step in range(min_match):
        in_seed[seed_starts + step] = True
    prev_in_seed = np.roll(in_seed, 1)
    prev_in_seed[words.bounds] = False
    indices = np.flatnonzero(in_seed | prev_in_seed)
    offsets = np.searchsorted(indices, words.bounds)
    doc_starts = words.origins[owners(offsets)]
    return to_struct_array(
        words=to_list_array(
            pa.array(words.hashes[indices].view(np.int64), mask=~in_seed[indices]),
            offsets,
        ),
        seeds=to_list_array(seeds, np.searchsorted(seed_starts, words.bounds)),
        starts=to_list_array(
            (words.starts[indices] - doc_starts).astype(np.int32), offsets
        ),
        ends=to_list_array(
            (words.ends[indices] - doc_starts).astype(np.int32), offsets
        ),
    )


def _match_tiles(pattern: str, text: str, min_match: int) -> Column:
    def compute_tiles(patterns: pa.Array, texts: pa.Array) -> pa.Array:
        tiles = [
            greedy_string_tiling(item.as_py(), doc.as_py(), min_match)
            for item, doc in zip(patterns, texts)
        ]
        return pa.array(
            tiles, pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
        )

    return arrow_udf(
        compute_tiles,
        f"array<struct<{', '.join(f'{name}: int' for name in Tile._fields)}>>",
    )(pattern, text)
