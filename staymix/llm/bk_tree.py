"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, with construction and search vectorized in numpy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from staymix.llm.batches import ranges

# Edges are encoded as ``parent * _NUM_DISTANCES + distance`` so that they sort by parent, then by distance.
_NUM_DISTANCES = 65
_VISITS_PER_STEP = 2**16


class Forest(NamedTuple):
    """One BK-tree per bucket. Nodes are sorted by bucket, and each bucket's first node is its root."""

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray


def build_forest(buckets: np.ndarray, fingerprints: np.ndarray) -> Forest:
    """Build all trees level by level. The first node on each edge becomes the child, and the rest go in its subtree."""
    order = np.lexsort([fingerprints, buckets])
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    parents = np.searchsorted(buckets, buckets)
    pending = np.flatnonzero(parents != np.arange(len(parents)))
    children = pending
    edge_to = np.zeros(len(parents), np.int64)
    while len(pending):
        parent_ids = parents[pending]
        edge_to[pending] = parent_ids * _NUM_DISTANCES + hamming_distance(
            fingerprints[pending], fingerprints[parent_ids]
        )
        _, first_indices, edge_indices = np.unique(
            edge_to[pending], return_index=True, return_inverse=True
        )
        parents[pending] = pending[first_indices][edge_indices]
        pending = np.delete(pending, first_indices)
    children = children[np.argsort(edge_to[children])]
    return Forest(buckets, fingerprints, edge_to[children], children)


def search(
    forest: Forest, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe indices, node indices) for matches within ``radius`` in the same bucket.

    By the triangle inequality, a probe at distance d from a node only needs to follow edges in [d - radius, d + radius].
    """
    roots = np.searchsorted(forest.buckets, buckets).clip(max=len(forest.buckets) - 1)
    probes_with_tree = np.flatnonzero(forest.buckets[roots] == buckets)
    stack = [(probes_with_tree, roots[probes_with_tree])]
    while stack:
        probes, nodes = stack.pop()
        if len(probes) > _VISITS_PER_STEP:
            stack.append((probes[_VISITS_PER_STEP:], nodes[_VISITS_PER_STEP:]))
            probes = probes[:_VISITS_PER_STEP]
            nodes = nodes[:_VISITS_PER_STEP]
        distances = hamming_distance(fingerprints[probes], forest.fingerprints[nodes])
        yield probes[distances <= radius], nodes[distances <= radius]
        min_dist = np.maximum(distances - radius, 0)
        max_dist = np.minimum(distances + radius, _NUM_DISTANCES - 1)
        edge_starts = np.searchsorted(forest.edges, nodes * _NUM_DISTANCES + min_dist)
        edge_counts = (
            np.searchsorted(forest.edges, nodes * _NUM_DISTANCES + max_dist, "right")
            - edge_starts
        )
        if edge_counts.any():
            stack.append(
                (
                    np.repeat(probes, edge_counts),
                    forest.children[ranges(edge_starts, edge_counts)],
                )
            )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
