"""Tests for connected components against a reference union-find implementation."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from stayscore.llm.components import connected_components
from tests.llm.corpus import create_df


def find_connected_components(edges) -> set[frozenset]:
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {component for component in components.values() if len(component) > 1}


@pytest.mark.parametrize("links_per_task", [40, 100_000])
def test_matches_union_find_on_chain_star_and_random_edges(spark, links_per_task):
    rng = random.Random(1)
    chain_edges = list(pairwise(range(-40, 0)))
    star_edges = [(2**63 - 1, node) for node in range(1_000, 1_200)]
    random_edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(100)]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges, (5_000, 5_000)]
    actual = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, edges, "a bigint, b bigint"), links_per_task
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == find_connected_components(edges)


def test_edges_with_null_endpoints_yield_no_nodes(spark):
    assert (
        connected_components(
            create_df(spark, [(1, None), (None, None)], "a bigint, b bigint")
        ).count()
        == 0
    )
