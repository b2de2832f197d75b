"""A Burkhard-Keller tree of 64-bit fingerprints, stored in two flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from signalmine.llm.vectors import concatenated_ranges

_NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """A BK-tree in breadth-first order; each node has at most one child per Hamming distance.

    ``edges[i]`` leads to node ``i + 1`` and is encoded as ``65 * parent + distance``. The array is
    sorted ascending, so the children within a range of distances are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build the tree level by level from one or more distinct unsigned fingerprints."""
        nodes = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = _NUM_DISTANCES * parents + np.bitwise_count(
                pending ^ nodes[parents]
            )
            level_edges, inserted_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + edge_idx, inserted_idx)
            nodes = np.append(nodes, pending[inserted_idx])
            edges = np.append(edges, level_edges)
            pending = np.delete(pending, inserted_idx)
        return cls(nodes, edges)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the indexes of query-node pairs within Hamming distance ``radius``.

        By the triangle inequality, a subtree can contain a match only if its edge distance is
        within ``radius`` of the query's distance to the parent.
        """
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        while len(query_idx):
            distance = np.bitwise_count(
                queries[query_idx] ^ self.nodes[node_idx]
            ).astype(np.int64)
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            start_key = _NUM_DISTANCES * node_idx + np.maximum(distance - radius, 0)
            stop_key = _NUM_DISTANCES * node_idx + np.minimum(
                distance + radius + 1, _NUM_DISTANCES
            )
            first_edge = np.searchsorted(self.edges, start_key)
            n_children = np.searchsorted(self.edges, stop_key) - first_edge
            query_idx = np.repeat(query_idx, n_children)
            node_idx = concatenated_ranges(first_edge + 1, n_children)
