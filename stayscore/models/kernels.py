"""Executor-side kernels that apply a model to one batch of rows. This module imports nothing else from the package.

A batch is a matrix of shape ``(n_features, n_rows)``. Categorical levels are ordinal encoded; NaN means missing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Nodes(NamedTuple):
    """The nodes of all trees as parallel arrays, ordered by tree. A leaf has ``feature`` -1.

    A row takes the ``yes`` child if ``low <= value < high``, which covers both threshold and categorical splits.
    """

    tree: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    missing_is_yes: np.ndarray
    yes: np.ndarray
    no: np.ndarray
    gain: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    def roots(self) -> np.ndarray:
        """Return the index of each tree's root node."""
        return np.flatnonzero(np.diff(self.tree, prepend=-1))

    def goes_yes(self, node: np.ndarray | int, values: np.ndarray) -> np.ndarray:
        """Return a mask of the values that take the ``yes`` branch, given a single node or one node per value."""
        return (values >= self.low[node]) & (values < self.high[node]) | np.isnan(
            values
        ) & self.missing_is_yes[node]


def to_feature_batch(rows: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length feature arrays to a batch."""
    values = rows.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(rows), -1).T)


def to_binary(codes: np.ndarray) -> pa.BinaryArray:
    """Pack each column of a matrix of small integers into a byte string."""
    offsets = np.arange(codes.shape[1] + 1, dtype=np.int32) * (
        len(codes) * codes.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes.T.tobytes())]
    return pa.Array.from_buffers(pa.binary(), codes.shape[1], buffers)


def from_binary(rows: pa.BinaryArray, dtype: np.dtype) -> np.ndarray:
    """Unpack the output of ``to_binary`` into a matrix. Requires at least one row."""
    codes = np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype)
    return np.ascontiguousarray(codes.reshape(len(rows), -1).T)


def leaf_sums(nodes: Nodes, batch: np.ndarray) -> np.ndarray:
    """Return the sum of each row's leaf values across all trees."""
    n_rows = batch.shape[1]
    flat_batch = batch.ravel()
    rows = np.arange(n_rows)
    sums = np.zeros(n_rows)
    # Leaves point to themselves, so all rows can take the same number of steps.
    is_split = nodes.feature >= 0
    children = np.where(
        is_split, [nodes.no, nodes.yes], np.arange(len(is_split))
    ).T.ravel()
    offsets = np.where(is_split, nodes.feature, 0) * n_rows
    only_thresholds = np.isinf(nodes.low).all() and not np.isnan(flat_batch).any()
    # All indices are in bounds, and "wrap" mode has the cheapest bounds check.
    take = partial(np.ndarray.take, mode="wrap")
    for root in nodes.roots():
        node, frontier = root, np.array([root])
        while len(frontier := frontier[is_split[frontier]]):
            values = (
                batch[nodes.feature[root]]
                if node is root
                else take(flat_batch, take(offsets, node) + rows)
            )
            yes_mask = (
                values < take(nodes.high, node)
                if only_thresholds
                else nodes.goes_yes(node, values)
            )
            node = take(children, node + node + yes_mask)
            frontier = np.concatenate([nodes.yes[frontier], nodes.no[frontier]])
        sums += take(nodes.value, node)
    return sums


def shapley_values(nodes: Nodes, batch: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values per feature and row. Absent features follow both children, weighted by cover.

    A leaf contributes its value times a product with one factor per feature on its path: an indicator that the
    row matches the path if the feature is present, or the cover fraction if it is absent. The Shapley values of such
    a product are integrals of polynomials (Owen 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    contributions = np.zeros(batch.shape)
    quadratures = {}
    for leaf_value, path in _iter_leaf_paths(nodes, batch):
        if not path:
            continue
        size = len(path)
        matches = np.array([mask for mask, _ in path.values()])
        cover_fractions = np.array([[fraction] for _, fraction in path.values()])
        # With few features on the path, a lookup table of all match patterns is cheaper than evaluating each row.
        use_lookup = 2**size <= batch.shape[1]
        patterns = (
            np.arange(2**size) >> np.arange(size)[:, None] & 1
            if use_lookup
            else matches
        )
        if size not in quadratures:
            quadratures[size] = np.polynomial.legendre.leggauss((size + 1) // 2)
        slopes, integral = patterns - cover_fractions, 0.0
        for point, weight in zip(*quadratures[size]):
            factors = cover_fractions + slopes * (point + 1) / 2
            integral = integral + weight / 2 * factors.prod(axis=0) / factors
        if use_lookup:
            zeros = np.zeros(batch.shape[1], np.min_scalar_type(2**size - 1))
            pattern_ids = reduce(
                lambda acc, bit: acc + acc + bit, matches.view(np.uint8)[::-1], zeros
            ).astype(int)
        for feature, effects in zip(path, leaf_value * slopes * integral):
            contributions[feature] += (
                effects.take(pattern_ids, mode="wrap") if use_lookup else effects
            )
    return contributions


def value_classes(nodes: Nodes, n_features: int) -> list[np.ndarray]:
    """Return each feature's lower bin edges. Values in a bin are equivalent for every tree; the last bin is NaN."""
    split_masks = (nodes.feature == feature for feature in range(n_features))
    return [
        np.unique(
            np.concatenate([[-np.inf, np.nan], nodes.low[mask], nodes.high[mask]])
        )
        for mask in split_masks
    ]


def value_class_indices(bin_edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's bin index, given the feature's bin edges from ``value_classes``."""
    return np.searchsorted(bin_edges[1:], values, side="right")


def permuted_leaf_sums(
    nodes: Nodes,
    batch: np.ndarray,
    sums: np.ndarray,
    replacements: Iterable[np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield, per feature, the ``leaf_sums`` of each repeat with that feature set to ``replacements[feature][repeat]``.

    The splits divide a feature's values into only a few bins. A single traversal computes each row's sum for
    one probe value per bin, so any number of permutations can then be evaluated by lookup.
    """
    probes, feature_bins = [], []
    for bin_edges, original, permuted in zip(
        value_classes(nodes, len(batch)), batch, replacements
    ):
        bin_indices = value_class_indices(bin_edges, np.vstack([original, permuted]))
        is_used = np.zeros(len(bin_edges), bool)
        is_used[bin_indices] = True
        probes.append(bin_edges[is_used])
        feature_bins.append(
            (np.cumsum(is_used) - is_used)
            .astype(np.min_scalar_type(len(bin_edges)))
            .take(bin_indices)
        )

    # Difference array: each feature has one entry per probe, plus padding, for the change from the previous probe.
    offsets = np.cumsum([0, *(len(values) + 1 for values in probes)])
    rows = np.arange(len(sums))
    deltas = np.zeros((offsets[-1], len(sums)))
    for row, leaf, feature, start, stop in _iter_alternate_leaves(nodes, batch, probes):
        np.add.at(
            deltas.ravel(),
            (offsets[feature] + start) * len(sums) + row,
            nodes.value[leaf],
        )
        np.subtract.at(
            deltas.ravel(),
            (offsets[feature] + stop) * len(sums) + row,
            nodes.value[leaf],
        )
    for offset, next_offset, row_bins in zip(offsets, offsets[1:], feature_bins):
        totals = deltas[offset : next_offset - 1].cumsum(axis=0)
        yield (totals - totals[row_bins[0], rows] + sums).take(
            row_bins[1:].astype(int) * len(sums) + rows
        )


def _iter_alternate_leaves(
    nodes: Nodes, batch: np.ndarray, probes: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield (row, leaf, feature, start, stop) arrays: each row reaches its leaf for ``probes[feature][start:stop]``.

    Only features on a row's decision path can change its leaf, so the cost scales with tree depth, not leaf count.
    """
    # A split partitions the sorted probes into four groups: below its range, within it, above it, and missing.
    bounds = np.zeros((5, len(nodes.feature)), int)
    for feature, values in enumerate(probes):
        splits = np.flatnonzero(nodes.feature == feature)
        bounds[1:3, splits] = np.searchsorted(
            values, [nodes.low[splits], np.fmax(nodes.low[splits], nodes.high[splits])]
        )
        bounds[3:, splits] = [[np.searchsorted(values, np.nan)], [len(values)]]
    children = np.array(
        [
            nodes.no,
            nodes.yes,
            nodes.no,
            np.where(nodes.missing_is_yes, nodes.yes, nodes.no),
        ]
    )

    def get_next_node(row: np.ndarray, node: np.ndarray) -> np.ndarray:
        yes_mask = nodes.goes_yes(
            node, batch.take(nodes.feature[node] * batch.shape[1] + row)
        )
        return children.take(node + yes_mask * children.shape[1])

    for root in nodes.roots():
        # Track the row, node and features seen so far. An alternate path starts at a row's first split on each feature.
        paths = np.array([np.arange(batch.shape[1]), np.full(batch.shape[1], root)])
        alt_paths = np.empty((5, 0), int)
        while paths.size or alt_paths.size:
            row, node, *_ = paths = paths.compress(nodes.feature[paths[1]] >= 0, axis=1)
            feature = nodes.feature[node]
            new_paths = np.array([row, node, feature, bounds[0][node], bounds[4][node]])
            new_paths = new_paths.compress((paths[2:] != feature).all(axis=0), axis=1)
            paths = np.vstack([row, get_next_node(row, node), feature, paths[2:]])

            split_feature = nodes.feature[alt_paths[1]]
            yield alt_paths.compress(split_feature < 0, axis=1)
            branching_paths = np.hstack(
                [new_paths, alt_paths.compress(split_feature == alt_paths[2], axis=1)]
            )
            next_paths = [
                alt_paths.compress(
                    (split_feature >= 0) & (split_feature != alt_paths[2]), axis=1
                )
            ]
            next_paths[0][1] = get_next_node(*next_paths[0][:2])
            limits = bounds.take(branching_paths[1], axis=1).clip(
                branching_paths[3], branching_paths[4]
            )
            for child, start, stop in zip(children, limits, limits[1:]):
                non_empty = np.flatnonzero(start < stop)
                row, node, feature = branching_paths[:3].take(non_empty, axis=1)
                next_paths.append(
                    np.array(
                        [row, child[node], feature, start[non_empty], stop[non_empty]]
                    )
                )
            alt_paths = np.hstack(next_paths)


def _iter_leaf_paths(
    nodes: Nodes, batch: np.ndarray
) -> Iterator[tuple[float, dict[int, tuple[np.ndarray, float]]]]:
    """Yield each leaf's value and, per feature on its path, the mask of matching rows and the cover fraction."""
    stack = [(root, {}) for root in nodes.roots()]
    while stack:
        node, path = stack.pop()
        feature = int(nodes.feature[node])
        if feature < 0:
            yield nodes.value[node], path
            continue
        yes_mask = nodes.goes_yes(node, batch[feature])
        matches, fraction = path.get(feature, (True, 1.0))
        for child, mask in ((nodes.yes[node], yes_mask), (nodes.no[node], ~yes_mask)):
            stack.append(
                (
                    child,
                    path
                    | {
                        feature: (
                            matches & mask,
                            fraction * nodes.cover[child] / nodes.cover[node],
                        )
                    },
                )
            )
