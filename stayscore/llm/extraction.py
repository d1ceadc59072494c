"""Main-text extraction from web pages, using wrappers inferred for each host from all of its pages.

Each task first pre-aggregates its pages by host and shape. A host's shapes are then hashed into ``SHARES`` buckets,
each bucket is aligned into a wrapper, and those wrappers are merged. Wrapper inference therefore shuffles no raw pages,
and even a host with a third of all pages causes no task skew. Alignment order is independent of partitioning.

When a wrapper reaches its size limit, a new one is started. The shapes merged into one wrapper form a *cluster*,
identified by its first shape, and each page is extracted with the wrapper of its shape's cluster.

Every block is also counted across all clusters of its host. It is template text if it occurs at the same address on at
least ``WITNESSES`` distinct pages, and on more than half of the pages with text there. Duplicate pages count once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    max_by,
    nullif,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stayscore.llm.article import extract_article_text
from stayscore.llm.batches import sanitize_text
from stayscore.llm.wrappers import WITNESSES, Term, parse_page
from stayscore.operators.lookup import Lookup
from stayscore.session import store

SHARES = 16
# Cap a wrapper's term count and pattern length, because it is joined to every page in its cluster.
MAX_TERMS = 2_000
_LONGEST_PATTERN = 2**16

_HELD_TERMS = 100_000
_PARTS = "host string, shape bigint, wrapper string, page bigint, address bigint, blocks array<bigint>"
_CLUSTERS = "host string, shape bigint, cluster bigint, wrapper string, full boolean"
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "array<bigint>": pa.list_(pa.int64()),
}


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return nullif(lower(host), lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Assign a ``cluster`` to each ``host`` and ``shape`` in ``pages``, which must have ``url`` and ``html``.

    The row for a cluster's first shape holds its ``wrapper`` (see ``Term.to_json``) and ``template``: a JSON list of
    the host's template blocks at the wrapper's addresses, or null.
    """
    host_pages = pages.select(
        extract_host("url").alias("host"), sanitize_text("html").alias("html")
    ).where("host IS NOT NULL")
    parsed = store(host_pages.mapInArrow(_parse_pages, _PARTS), "page-parts")
    finalise_udf = arrow_udf(
        _finalise_wrappers, "wrapper string, addresses array<bigint>"
    )
    clusters = _cluster_shapes(parsed.where("shape IS NOT NULL")).withColumn(
        "settled", finalise_udf("wrapper")
    )
    shapes = store(
        clusters.select("host", "shape", "cluster", "settled.*"), "settled-wrappers"
    )
    slots = shapes.select("host", "shape", explode("addresses").alias("address"))
    templates = (
        Lookup.of(_find_template_blocks(parsed.where("shape IS NULL")), "slot")
        .attach(slots.withColumn("slot", xxhash64("host", "address")))
        .selectExpr("host", "shape", "address", "explode(blocks) AS block")
        .groupBy("host", "shape")
        .agg(
            expr("to_json(sort_array(collect_list(array(address, block)))) AS template")
        )
    )
    return shapes.drop("addresses").join(templates, ["host", "shape"], "left")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text``, one block per line, for every row.

    ``wrappers`` may be the output of ``infer_wrappers`` for an earlier crawl; by default they are inferred from
    ``pages``. Unseen shapes fall back to the host's wrapper with the most shapes. Null or empty pages give empty text.
    A page with no host or wrapper is used as its own wrapper, as in effect are duplicates of a single page. There is
    one output row per input row, including duplicates and null ids; other columns are dropped.
    """
    shapes = store(infer_wrappers(pages) if wrappers is None else wrappers, "wrappers")
    cluster_sizes = shapes.groupBy("host", "cluster").count()
    largest = cluster_sizes.groupBy("host").agg(
        max_by("cluster", struct("count", "cluster")).alias("largest")
    )
    shapes = (
        Lookup.of(largest, "host")
        .attach(shapes)
        .withColumn("cluster", nullif("cluster", "largest"))
    )
    clustered = _with_cluster(
        pages.select("page_id", "url", "html", extract_host("url").alias("host")),
        shapes,
    )
    key = struct("host", "cluster").alias("key")
    lookup = Lookup.of(
        shapes.where("wrapper IS NOT NULL").select(key, "wrapper", "template"), "key"
    )
    text = arrow_udf(_extract_articles, "string")(
        sanitize_text("html"), "wrapper", "template"
    )
    return lookup.attach(clustered.select("page_id", "url", "html", key)).select(
        "page_id", "url", text.alias("text")
    )


def _with_cluster(pages: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add ``cluster``, null for a host's largest. Shapes are only computed for hosts with multiple clusters."""
    secondary = shapes.where("cluster IS NOT NULL")
    if secondary.isEmpty():
        return pages.withColumn("cluster", lit(None).cast("bigint"))
    multi_cluster_hosts = Lookup.of(
        secondary.select("host", lit(True).alias("varied")).distinct(), "host"
    )
    shape = arrow_udf(_hash_page_shapes, "bigint")(
        when(col("varied"), sanitize_text("html"))
    )
    keyed = multi_cluster_hosts.attach(pages).withColumn(
        "key", struct("host", shape.alias("shape"))
    )
    return Lookup.of(
        secondary.select(struct("host", "shape").alias("key"), "cluster"), "key"
    ).attach(keyed)


def _cluster_shapes(partial_wrappers: DataFrame) -> DataFrame:
    """Align the shapes within each bucket, then merge the wrappers below the size limit (at most one per bucket)."""

    def align_buckets(rows: DataFrame, num_buckets: int) -> DataFrame:
        bucketed = rows.select(
            "host", "shape", "wrapper", pmod("shape", lit(num_buckets)).alias("share")
        )
        ordered = bucketed.repartition("host", "share").sortWithinPartitions(
            "host", "share", "shape"
        )
        return ordered.mapInArrow(partial(_align_shapes, MAX_TERMS), _CLUSTERS)

    shapes = store(align_buckets(partial_wrappers, SHARES), "shape-clusters")
    merged = align_buckets(shapes.where(~col("full")), 1).selectExpr(
        "struct(host, shape AS cluster) AS key", "struct(cluster, wrapper) AS merged"
    )
    joined = Lookup.of(merged, "key").attach(
        shapes.withColumn("key", struct("host", "cluster"))
    )
    final = coalesce("merged", struct("cluster", "wrapper"))
    wrapper_expr = "IF(shape = final.cluster, final.wrapper, NULL) AS wrapper"
    return joined.withColumn("final", final).selectExpr(
        "host", "shape", "final.cluster", wrapper_expr
    )


def _find_template_blocks(filled: DataFrame) -> DataFrame:
    """Count distinct pages per block and return the template ``blocks`` per ``slot``, a hash of host and address."""
    filled = filled.select(xxhash64("host", "address").alias("slot"), "page", "blocks")
    totals = filled.groupBy("slot").agg(count_distinct("page").alias("total"))
    repeated = (
        filled.select("slot", "page", explode("blocks").alias("block"))
        .groupBy("slot", "block")
        .agg(count_distinct("page").alias("pages"))
        .where(col("pages") >= WITNESSES)
    )
    template_blocks = (
        Lookup.of(totals, "slot")
        .attach(store(repeated, "repeated-blocks"))
        .where("2 * pages > total")
    )
    return template_blocks.groupBy("slot").agg(collect_list("block").alias("blocks"))


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each page once and emit two row types: pages merged by host and shape, and block hashes per slot."""

    def build_shape_batch() -> pa.RecordBatch:
        return _to_record_batch(
            [(*key, term.to_json(), None, None, None) for key, term in merged.items()],
            _PARTS,
        )

    merged: dict[tuple[str, int], Term] = {}
    buffered_terms = 0
    for batch in batches:
        slot_rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page, blocks = parse_page(html.as_py())
            for address, slot in page.slots():
                slot_rows.append(
                    (
                        host,
                        None,
                        None,
                        slot.evidence.witnesses[0],
                        address,
                        slot.evidence.common,
                    )
                )
            existing = merged.setdefault((host, _hash_shape(page)), page)
            if existing is page:
                buffered_terms += len(page.walk()) + len(blocks)
            else:
                existing.absorb(page)
            if buffered_terms > _HELD_TERMS:
                yield build_shape_batch()
                merged, buffered_terms = {}, 0
        if slot_rows:
            yield _to_record_batch(slot_rows, _PARTS)
    if merged:
        yield build_shape_batch()


def _align_shapes(
    max_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buckets = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("host", "share"),
    )
    rows = (
        (host, *row)
        for (host, _), bucket_rows in buckets
        for row in _generalise(bucket_rows, max_terms)
    )
    while chunk := list(islice(rows, 100)):
        yield _to_record_batch(chunk, _CLUSTERS)


def _generalise(
    bucket_rows: Iterator[dict], max_terms: int
) -> Iterator[tuple[int, int, str | None, bool | None]]:
    """Yield ``(shape, cluster, wrapper, full)`` per shape; the last two are only set for a cluster's first shape."""

    def is_full(term: Term) -> bool:
        return len(term.walk()) >= max_terms or len(term.pattern()) > _LONGEST_PATTERN

    cluster = wrapper = None
    for shape, shape_rows in groupby(bucket_rows, itemgetter("shape")):
        terms = (Term.from_json(row["wrapper"]) for row in shape_rows)
        shape_wrapper = next(terms)
        for term in terms:
            shape_wrapper.absorb(term)
        if is_full(shape_wrapper):
            yield shape, shape, shape_wrapper.to_json(), True
        elif wrapper is None:
            cluster, wrapper = shape, shape_wrapper
        else:
            wrapper.absorb(shape_wrapper)
            yield shape, cluster, None, None
            if is_full(wrapper):
                yield cluster, cluster, wrapper.to_json(), True
                wrapper = None
    if wrapper:
        yield cluster, cluster, wrapper.to_json(), False


def _to_record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, dtypes = zip(*(field.split() for field in schema.split(", ")))
    return pa.record_batch(
        [
            pa.array(column, _ARROW_TYPES[dtype])
            for column, dtype in zip(zip(*rows), dtypes)
        ],
        names,
    )


def _hash_shape(page: Term) -> int:
    return xxh64_intdigest(page.pattern()) >> 1


def _hash_page_shapes(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            _hash_shape(parse_page(page.as_py())[0]) if page.is_valid else None
            for page in pages
        ],
        pa.int64(),
    )


def _finalise_wrappers(wrappers: pa.Array) -> pa.Array:
    """Prune block hashes supported by too few pages from each wrapper, and return it with its slot addresses."""

    def finalise(wrapper: Term) -> tuple[str, list[int]]:
        slots = list(wrapper.slots())
        for _, slot in slots:
            slot.evidence = slot.evidence._replace(
                common=sorted(slot.evidence.constants)
            )
        return wrapper.to_json(), sorted({address for address, _ in slots})

    dtype = pa.struct([("wrapper", pa.string()), ("addresses", pa.list_(pa.int64()))])
    return pa.array(
        [
            finalise(Term.from_json(raw)) if raw else (None, None)
            for raw in wrappers.to_pylist()
        ],
        dtype,
    )


def _extract_articles(
    pages: pa.Array, wrappers: pa.Array, templates: pa.Array
) -> pa.Array:
    @lru_cache(256)
    def decode(
        wrapper: str | None, template: str | None
    ) -> tuple[Term | None, set[tuple[int, int]]]:
        return wrapper and Term.from_json(wrapper), set(
            map(tuple, json.loads(template or "[]"))
        )

    decoded = (
        decode(wrapper.as_py(), template.as_py())
        for wrapper, template in zip(wrappers, templates)
    )
    return pa.array(
        [
            extract_article_text(page.as_py(), *rules)
            for page, rules in zip(pages, decoded)
        ],
        pa.string(),
    )
