"""Vantage-point trees (Yianilos, 1993) that partition similar 64-bit fingerprints into shared leaves.

A node splits its points by their Hamming distance to a vantage point. By the triangle inequality,
two points within r of each other are at distances that differ by at most r. Extending the inner
branch r beyond the cut therefore keeps both points of every close pair in at least one branch, so
no cross-branch comparisons are needed.

Distances between fingerprints concentrate around their mean, so a large r puts most points in both
branches. A forest avoids that: each tree measures distance on a disjoint subset of the bits. A close
pair is within r // n_trees on at least one subset, and the corresponding tree finds it.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 256
_N_VANTAGE_CANDIDATES = 8
_SPLIT_SAMPLE_SIZE = 512
# A split must leave at most this fraction of a node's pairwise comparisons.
_MAX_SPLIT_COST_RATIO = 0.97
_PAIR_BATCH_SIZE = 2**20


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in `mask`, with `radius` as the maximum distance of a match."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask))


class Split(NamedTuple):
    metric: HammingMetric
    vantage: np.uint64
    cut: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inner and outer points; those up to `radius` beyond the cut are in both."""
        distances = self.metric.distances(points, self.vantage)
        return (
            points[distances <= self.cut + self.metric.radius],
            points[distances > self.cut],
        )


# Maps node paths to splits. The root is ""; an inner branch appends "i" and an outer branch "o".
Tree = dict[str, Split]


def forest_metrics(
    max_distance: int, n_trees: int
) -> list[tuple[HammingMetric, HammingMetric]]:
    """Return a (bit-subset metric, full 64-bit metric) pair for each tree."""
    full_metric = HammingMetric(2**64 - 1, max_distance)
    masks = [
        sum(1 << bit for bit in range(tree, 64, n_trees)) for tree in range(n_trees)
    ]
    return [
        (HammingMetric(mask, max_distance // n_trees), full_metric) for mask in masks
    ]


def build_tree(
    sample: np.ndarray, metrics: Iterable[HammingMetric], leaf_size: float
) -> Tree:
    return {
        path: split
        for path, split, _ in _iter_nodes(sample, metrics, leaf_size)
        if split
    }


def route(tree: Tree, points: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    """Route points through the tree and yield (path, points) for each non-empty leaf."""
    stack = [("", points)]
    while stack:
        path, points = stack.pop()
        if len(points) and path in tree:
            stack.extend(zip((path + "i", path + "o"), tree[path].branches(points)))
        elif len(points):
            yield path, points


def find_close_pairs(
    points: np.ndarray, metrics: tuple[HammingMetric, HammingMetric]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs within the full metric's radius, including all within both radii."""
    full_metric = metrics[-1]
    for _, split, leaf in _iter_nodes(points, metrics, _LEAF_SIZE):
        batch_rows = max(_PAIR_BATCH_SIZE // len(leaf), 1)
        for start in range(0, 0 if split else len(leaf), batch_rows):
            left = leaf[start : start + batch_rows]
            right = leaf[start:]
            matches = np.flatnonzero(
                np.bitwise_count(left[:, None] ^ right) <= full_metric.radius
            )
            left_idx, right_idx = np.divmod(matches, len(right))
            if (upper_triangle := left_idx < right_idx).any():
                yield left[left_idx[upper_triangle]], right[right_idx[upper_triangle]]


def find_spanning_edges(
    points: np.ndarray, metrics: tuple[HammingMetric, HammingMetric]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a forest with the same connected components as `find_close_pairs`."""
    points = np.unique(points)
    parents = np.arange(len(points))
    for batch in find_close_pairs(points, metrics):
        _union_sets(parents, np.searchsorted(points, np.array(batch)))
    non_roots = np.flatnonzero(parents != np.arange(len(points)))
    return points[non_roots], points[_find_roots(parents, non_roots)]


def _iter_nodes(
    points: np.ndarray, metrics: Iterable[HammingMetric], leaf_size: float
) -> Iterator[tuple[str, Split | None, np.ndarray]]:
    """Yield (path, split, points) for each node, using the first metric that can split it."""
    stack = [("", points)] if len(points) else []
    while stack:
        path, points = stack.pop()
        splits = (
            _find_best_split(points, metric)
            for metric in metrics
            if len(points) > leaf_size
        )
        split = next(filter(None, splits), None)
        yield path, split, points
        if split:
            stack.extend(zip((path + "i", path + "o"), split.branches(points)))


def _find_best_split(points: np.ndarray, metric: HammingMetric) -> Split | None:
    """Find the vantage point and cut that minimise pairwise comparisons, estimated on a sample."""
    sample = points[:: -(-len(points) // _SPLIT_SAMPLE_SIZE)]
    vantages = sample[:: -(-len(sample) // _N_VANTAGE_CANDIDATES)]
    n_bins = 65 + metric.radius
    bins = (
        metric.distances(sample, vantages[:, None])
        + n_bins * np.arange(len(vantages))[:, None]
    )
    counts = np.bincount(bins.ravel(), minlength=n_bins * len(vantages)).reshape(
        -1, n_bins
    )
    cdf = counts.cumsum(axis=1) / len(sample)
    cost_ratios = cdf[:, metric.radius :] ** 2 + (1 - cdf[:, :65]) ** 2
    best, cut = divmod(int(cost_ratios.argmin()), 65)
    return (
        Split(metric, vantages[best], cut)
        if cost_ratios[best, cut] <= _MAX_SPLIT_COST_RATIO
        else None
    )


def _find_roots(parents: np.ndarray, members: np.ndarray) -> np.ndarray:
    roots = parents[members]
    while ((ancestors := parents[roots]) != roots).any():
        roots = parents[members] = ancestors
    return roots


def _union_sets(parents: np.ndarray, edges: np.ndarray) -> None:
    """Merge the sets containing each edge's endpoints. `edges` has shape (2, n_edges)."""
    while edges.size:
        edges = _find_roots(parents, edges)
        edges = edges[:, edges[0] != edges[1]]
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
