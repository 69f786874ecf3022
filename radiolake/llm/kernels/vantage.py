"""Vantage-point trees for Hamming distance search over 64-bit fingerprints."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

ALL_BITS = 2**64 - 1

_LEAF_SIZE = 256
_NUM_VANTAGE_CANDIDATES = 3
_COMPARISON_BATCH_SIZE = 2**16


class HammingBound(NamedTuple):
    """A distance bound: matching pairs differ in at most ``reach`` of the bits in ``mask``."""

    mask: int
    reach: int


class Split(NamedTuple):
    """An internal node. Points within ``cut`` of ``vantage`` go to ``near``; leaves are int ids."""

    vantage: np.uint64
    bound: HammingBound
    cut: int
    near: "Split | int"
    far: "Split | int"


def build_tree(
    points: np.ndarray, bounds: Sequence[HammingBound], leaf_size: int
) -> Split | int:
    """Build a tree by recursively bisecting distinct points into leaves of up to ``leaf_size``."""
    rng, leaf_ids = np.random.default_rng(0), count()

    def build_subtree(node_points: np.ndarray) -> Split | int:
        if len(node_points) <= leaf_size:
            return next(leaf_ids)
        candidates = [
            (
                *_find_balanced_split(
                    _hamming_distances(node_points, vantage, bound), bound.reach
                ),
                vantage,
                bound,
            )
            for vantage in rng.choice(node_points, _NUM_VANTAGE_CANDIDATES)
            for bound in bounds
        ]
        cost, threshold, vantage, bound = min(candidates)
        if cost == np.inf:
            return next(leaf_ids)
        is_near = _hamming_distances(node_points, vantage, bound) <= threshold
        return Split(
            vantage,
            bound,
            threshold,
            build_subtree(node_points[is_near]),
            build_subtree(node_points[~is_near]),
        )

    return build_subtree(np.sort(points))


def route_to_leaves(
    tree: Split | int, points: np.ndarray, resident: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each leaf id, the indices of the points routed to it and a mask of those stored there.

    ``resident`` is true for points stored in the tree and false for external query points. By the
    triangle inequality, the distances of two matching points from a vantage point differ by at most
    ``bound.reach``, so a point is routed to both children only if it is that close to the split
    threshold. For two stored points, routing the far one to the near side is sufficient.
    """
    stack = [(tree, np.arange(len(points)), np.full(len(points), resident))]
    while stack:
        node, indices, is_stored = stack.pop()
        if not len(indices):
            continue
        if isinstance(node, int):
            yield node, indices, is_stored
            continue
        margin = (
            _hamming_distances(points[indices], node.vantage, node.bound) - node.cut
        )
        near_mask = margin <= node.bound.reach
        far_mask = margin > np.where(is_stored, 0, -node.bound.reach)
        stack.append(
            (node.near, indices[near_mask], (is_stored & (margin <= 0))[near_mask])
        )
        stack.append((node.far, indices[far_mask], is_stored[far_mask]))


class ShardIndex:
    """A vantage-point tree index over the fingerprints assigned to one task."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, bound: HammingBound, radius: int
    ) -> None:
        self._ids = ids
        self._points = points
        self._radius = radius
        self._tree = build_tree(
            points, [bound, HammingBound(ALL_BITS, radius)], _LEAF_SIZE
        )
        leaves = route_to_leaves(self._tree, points, resident=True)
        self._residents = {
            leaf: indices[is_stored] for leaf, indices, is_stored in leaves
        }

    def links_within(self) -> tuple[np.ndarray, np.ndarray]:
        """Return id pairs with the same connectivity as all matches among the indexed points."""
        return _find_spanning_edges(
            self._ids, self._close_pairs(self._points, resident=True)
        )

    def links_to(
        self, ids: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return id pairs with the same connectivity as all matches of ``points`` in the index."""
        pairs = self._close_pairs(points, resident=False)
        offset_pairs = (
            (query_idx + len(self._ids), stored_idx) for query_idx, stored_idx in pairs
        )
        return _find_spanning_edges(np.concatenate([self._ids, ids]), offset_pairs)

    def _close_pairs(self, points: np.ndarray, resident: bool) -> Iterator[tuple]:
        for leaf, indices, _ in route_to_leaves(self._tree, points, resident):
            stored_idx = self._residents[leaf]
            batch_size = max(1, _COMPARISON_BATCH_SIZE // len(stored_idx))
            for start in range(0, len(indices), batch_size):
                query_idx = indices[start : start + batch_size]
                distances = np.bitwise_count(
                    points[query_idx, None] ^ self._points[stored_idx]
                )
                rows, columns = np.divmod(
                    np.flatnonzero(distances <= self._radius), len(stored_idx)
                )
                yield query_idx[rows], stored_idx[columns]


def _hamming_distances(
    points: np.ndarray, vantage: np.uint64, bound: HammingBound
) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & np.uint64(bound.mask)).view(np.int8)


def _find_balanced_split(distances: np.ndarray, radius: int) -> tuple[float, int]:
    """Return the cost and the distance threshold of the most balanced split.

    The cost increases with imbalance and with the number of points near the threshold.
    """
    size = len(distances)
    cum_counts = np.cumsum(np.bincount(distances)).astype(float)
    threshold = int(np.argmin(np.abs(2 * cum_counts - size)))
    n_near = cum_counts[threshold]
    n_far = size - cum_counts[threshold]
    routed_near = cum_counts[min(threshold + radius, len(cum_counts) - 1)]
    routed_far = size - (cum_counts[threshold - radius] if threshold >= radius else 0)
    return (
        n_near**2 * routed_near + n_far**2 * routed_far if n_near and n_far else np.inf
    ), threshold


def _find_spanning_edges(
    ids: np.ndarray, pairs: Iterable[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each non-root id with the smallest id in its component, given edges as index pairs.

    Edges are merged incrementally, so a dense cluster's full edge list is never held in memory.
    """
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    pending_edges = []
    pending_size = 0
    for pair in pairs:
        edges = roots[nodes[np.stack(pair)]]
        pending_edges.append(edges[:, edges[0] != edges[1]])
        pending_size += pending_edges[-1].shape[1] + 1
        if pending_size > len(unique_ids):
            roots = _union_pairs(roots, pending_edges)
            pending_edges = []
            pending_size = 0
    roots = _union_pairs(roots, pending_edges)
    is_non_root = roots != np.arange(len(unique_ids))
    return unique_ids[is_non_root], unique_ids[roots[is_non_root]]


def _union_pairs(roots: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
    """Run union-find with path compression until each pair shares a root, keeping the smallest."""
    edges = np.concatenate([np.empty((2, 0), roots.dtype), *pairs], axis=1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
