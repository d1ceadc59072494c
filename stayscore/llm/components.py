"""Distributed connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64

from stayscore.operators.lookup import Lookup
from stayscore.session import materialize_with_metrics

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list ``a, b`` (bigint) with a ``component`` id unique to its component.

    Each iteration first compresses paths within each partition. Every node is then contracted into its smallest
    neighbour and relabelled with a hash that is bijective on 64-bit integers. This reorders the nodes, so a constant
    fraction is eliminated per iteration regardless of topology. Each iteration is materialized in the shared directory.
    """
    mappings: list[Lookup] = []
    edges, metrics = materialize_with_metrics(
        edges.select("a", "b").where("a != b"), "links"
    )
    while metrics["rows"]:
        coalesced_edges = edges.coalesce(math.ceil(metrics["rows"] / edges_per_task))
        star_edges = coalesced_edges.mapInArrow(
            partial(_compress_paths, edges_per_task), "a bigint, b bigint"
        )
        endpoints = star_edges.selectExpr(
            "explode(array(a, b)) AS node", "least(a, b) AS smaller"
        )
        mappings.append(
            Lookup.of(
                endpoints.groupBy("node").agg(
                    xxhash64(F.min("smaller")).alias("leader")
                ),
                "node",
            )
        )
        src_relabelled = (
            mappings[-1]
            .attach(edges.selectExpr("a AS node", "b"))
            .selectExpr("leader AS a", "b AS node")
        )
        contracted_edges = (
            mappings[-1]
            .attach(src_relabelled)
            .selectExpr("greatest(a, leader) AS a", "least(a, leader) AS b")
        )
        edges, metrics = materialize_with_metrics(
            contracted_edges.where("a != b").distinct(), "links"
        )

    if not mappings:
        return edges.selectExpr("a AS node", "b AS component")
    labels = mappings.pop().table.withColumnRenamed("leader", "component")
    rehashed_leader = col("leader")
    for mapping in reversed(mappings):
        # Rehash components that converged early to the label that later iterations would have assigned.
        rehashed_leader = xxhash64(rehashed_leader)
        component_lookup = Lookup.of(
            labels.withColumnRenamed("node", "leader"), "leader"
        )
        labels = component_lookup.attach(mapping.table).select(
            "node", coalesce("component", rehashed_leader).alias("component")
        )
    return labels


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    is_non_root = nodes[parent] != nodes
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[parent[is_non_root]]})


def _compress_paths(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        edge_count += len(batch)
        if edge_count >= at_once:
            yield to_star_edges(*np.hstack(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield to_star_edges(*np.hstack(buffer))
