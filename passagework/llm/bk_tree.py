"""A BK-tree of 64-bit fingerprints under Hamming distance (Burkhard and Keller, 1973)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from passagework.llm.batches import concat_ranges

# Hamming distances range from 0 to 64 inclusive.
NUM_DISTANCES = 65


class BkTree(NamedTuple):
    """A BK-tree stored as two flat arrays, with nodes in breadth-first order.

    Node 0 is the root. `edges[i]` leads to node `i + 1` and is encoded as
    `parent_index * NUM_DISTANCES + distance_to_parent`, so the edges are sorted.
    """

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> tuple[BkTree, np.ndarray]:
        """Build a tree from a non-empty array, and return it with each node's input index."""
        order = np.zeros(1, np.int64)
        edges = np.zeros(0, np.int64)
        pending = np.arange(1, len(fingerprints))
        parents = np.zeros(len(pending), np.int64)
        while pending.size:
            distances = _hamming_distances(
                fingerprints[pending], fingerprints[order[parents]]
            )
            new_edges, children, inverse = np.unique(
                parents * NUM_DISTANCES + distances, True, True
            )
            parents = np.delete(len(order) + inverse, children)
            order = np.append(order, pending[children])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, children)
        return cls(fingerprints[order], edges), order

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query and node indices for all pairs within `radius`.

        By the triangle inequality, a subtree can contain a match only if its edge label is within
        `radius` of the query's distance to the parent.
        """
        query_ids, nodes = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        matches = [np.zeros((2, 0), np.int64)]
        while query_ids.size:
            distances = _hamming_distances(queries[query_ids], self.fingerprints[nodes])
            is_match = distances <= radius
            matches.append(np.stack([query_ids[is_match], nodes[is_match]]))
            start, end = (
                np.searchsorted(
                    self.edges, nodes * NUM_DISTANCES + label.clip(0, NUM_DISTANCES)
                )
                for label in (distances - radius, distances + radius + 1)
            )
            query_ids, nodes = np.repeat(query_ids, end - start), concat_ranges(
                start + 1, end - start
            )
        matched_queries, matched_nodes = np.concatenate(matches, axis=1)
        return matched_queries, matched_nodes


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
