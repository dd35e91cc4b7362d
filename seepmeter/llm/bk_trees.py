"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), vectorised across trees.

A node has at most one child per Hamming distance. A tree is stored as its fingerprints, root
first, and one edge per node: ``parent * NUM_DISTANCES + distance to the parent``.
"""

from __future__ import annotations

import numpy as np

from seepmeter.llm.batches import lengths_to_offsets, concat_ranges

NUM_DISTANCES = 65
NO_EDGE = -1


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the edges for trees of the given sizes, whose nodes are concatenated in ``nodes``.

    All nodes are inserted together, one level at a time. The first node to reach a free edge
    becomes the child there, and other nodes with the same edge continue into its subtree.
    """
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    edges = np.full(len(nodes), NO_EDGE, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    parents = roots[pending]
    while len(pending):
        edge_keys = parents * NUM_DISTANCES + hamming(nodes[pending], nodes[parents])
        unique_keys, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        edges[children] = unique_keys - roots[children] * NUM_DISTANCES
        still_pending = pending != children[inverse]
        pending = pending[still_pending]
        parents = children[inverse][still_pending]
    return edges


def search(
    nodes: np.ndarray,
    edges: np.ndarray,
    sizes: np.ndarray,
    probes: np.ndarray,
    probes_per_tree: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each probe with the nodes of its tree within Hamming distance ``radius``.

    By the triangle inequality, a probe at distance d from a node only needs to follow the edges
    from d - radius to d + radius.
    """
    roots = lengths_to_offsets(sizes)[:-1]
    keys = np.where(
        edges == NO_EDGE, NO_EDGE, edges + np.repeat(roots, sizes) * NUM_DISTANCES
    )
    children = np.argsort(keys)
    keys = keys[children]
    frontier = np.repeat(roots, probes_per_tree)
    matched_probes = [probes[:0]]
    matched_nodes = [nodes[:0]]
    while len(frontier):
        distance = hamming(probes, nodes[frontier])
        is_match = distance <= radius
        matched_probes.append(probes[is_match])
        matched_nodes.append(nodes[frontier[is_match]])
        start_keys = frontier * NUM_DISTANCES + np.maximum(distance - radius, 0)
        stop_keys = frontier * NUM_DISTANCES + np.minimum(
            distance + radius + 1, NUM_DISTANCES
        )
        starts = np.searchsorted(keys, start_keys)
        child_counts = np.searchsorted(keys, stop_keys) - starts
        probes = np.repeat(probes, child_counts)
        frontier = children[concat_ranges(starts, child_counts)]
    return np.concatenate(matched_probes), np.concatenate(matched_nodes)
