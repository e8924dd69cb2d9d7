"""A hierarchical navigable small-world graph over unit vectors (Malkov and Yashunin, 2018).

Vectors arrive in random order, so the first `1 / DEGREE` of each layer can form the layer above.
Insertions and searches are vectorized, processing a whole block of vectors at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of links created for a new node. Later insertions can grow this to twice as many.
DEGREE = 12
BUILD_BEAM_WIDTH = 32
BLOCK_ROWS = 512
PAIRS_PER_BATCH = 1 << 12
# Vectors are gathered in chunks of this many bytes so that multiplication stays in the CPU cache.
CACHE_BLOCK_BYTES = 1 << 18
NO_NODE = -1
# A beam slot packs distance, node id and an "expanded" bit into one integer that sorts by distance.
EMPTY_BEAM_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Hnsw:
    """An HNSW index: float32 unit vectors and one adjacency array per layer, top layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray) -> Hnsw:
        """Build the index from one or more vectors."""
        layer_sizes = [len(vectors)]
        while layer_sizes[0] >= 4 * DEGREE:
            layer_sizes.insert(0, layer_sizes[0] // DEGREE)
        graph = cls(vectors, [])
        layer = np.full((1, 2 * DEGREE), NO_NODE, np.int32)
        for size in layer_sizes:
            n_inserted = len(layer)
            layer = np.pad(
                layer, ((0, size - n_inserted), (0, 0)), constant_values=NO_NODE
            )
            graph.layers.append(layer)
            while n_inserted < size:
                block = np.arange(
                    n_inserted,
                    min(n_inserted + min(n_inserted // 2 + 1, BLOCK_ROWS), size),
                )
                graph._insert(block)
                n_inserted += len(block)
        graph.layers[-1] = np.hstack([layer, graph._family_links()])
        return graph

    def nearest(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the best `beam` nodes found per query, nearest first and padded with NO_NODE."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)[:, 0]
        return self._search_layer(self.layers[-1], queries, entry_points, beam)

    def within(
        self, queries: np.ndarray, least: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of pairs found with cosine similarity >= `least`.

        The search expands breadth-first from the matches in the beam until it finds no new ones,
        so the beam width does not limit the number of matches.
        """
        nearest = self.nearest(queries, beam)
        n_nodes = len(self.vectors)
        query_ids, cols = np.nonzero(self._cosines(queries, nearest) >= least)
        matches = [query_ids * n_nodes + nearest[query_ids, cols]]
        visited = np.zeros(len(queries) * n_nodes, bool)
        visited[matches[0]] = True
        for frontier in matches:
            for start in range(0, len(frontier), PAIRS_PER_BATCH):
                query_ids, nodes = np.divmod(
                    frontier[start : start + PAIRS_PER_BATCH], n_nodes
                )
                neighbours = self.layers[-1][nodes]
                pairs = (query_ids[:, None] * n_nodes + neighbours)[
                    neighbours != NO_NODE
                ]
                pairs = np.unique(pairs[~visited[pairs]])
                visited[pairs] = True
                query_ids, nodes = np.divmod(pairs, n_nodes)
                matches.append(
                    pairs[
                        paired_dot_products(queries, query_ids, self.vectors, nodes)
                        >= least
                    ]
                )
        return np.divmod(np.concatenate(matches), n_nodes)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Beam-search one layer, expanding each query's nearest unexpanded node until none remain."""
        rows = np.arange(len(queries))
        next_slot = np.zeros(len(queries), np.int64)
        beams = np.full((len(queries), beam_width), EMPTY_BEAM_SLOT)
        beams[:, :1] = self._places(queries, entry_points[:, None])
        while rows.size:
            beams[rows, next_slot] |= 1
            beam = beams.take(rows, axis=0)
            neighbours = layer.take(_nodes(beams[rows, next_slot]), axis=0)
            candidates = self._places(queries.take(rows, axis=0), neighbours)
            candidates[neighbours == NO_NODE] = EMPTY_BEAM_SLOT
            beams[rows] = beam = _merge_candidates(beam, candidates)
            next_slot = (beam & 1).argmin(axis=1)
            is_active = beams[rows, next_slot] & 1 == 0
            rows = rows[is_active]
            next_slot = next_slot[is_active]
        return _nodes(beams)

    def _insert(self, block: np.ndarray) -> None:
        """Insert a block of nodes into the current bottom layer with bidirectional links."""
        layer = self.layers[-1]
        vectors = self.vectors[block]
        # Nodes in the same block are not in the graph yet, so compare them by brute force.
        block_cosines = np.where(
            np.tri(len(block), k=-1, dtype=bool), vectors @ vectors.T, -np.inf
        )
        block_neighbours = block[np.argsort(-block_cosines)[:, :DEGREE]]
        block_neighbours[block_neighbours >= block[:, None]] = NO_NODE
        selected = self._diverse(
            block,
            np.hstack([self.nearest(vectors, BUILD_BEAM_WIDTH), block_neighbours]),
            DEGREE,
        )
        layer[block, :DEGREE] = selected

        rows, cols = np.nonzero(selected != NO_NODE)
        order = np.lexsort(
            (-self._cosines(vectors, selected)[rows, cols], selected[rows, cols])
        )
        targets, group_starts, target_idx = np.unique(
            selected[rows, cols][order], True, True
        )
        rank = np.arange(len(order)) - group_starts[target_idx]
        backlinks = np.full((len(targets), DEGREE), NO_NODE)
        backlinks[target_idx[rank < DEGREE], rank[rank < DEGREE]] = block[rows[order]][
            rank < DEGREE
        ]
        links = -np.sort(-np.hstack([layer[targets], backlinks]))
        links = links[:, : max(2 * DEGREE, (links != NO_NODE).sum(axis=1).max())]
        needs_pruning = (links[:, 2 * DEGREE :] != NO_NODE).any(axis=1)
        layer[targets] = links[:, : 2 * DEGREE]
        for chunk in np.array_split(
            np.flatnonzero(needs_pruning), needs_pruning.sum() // BLOCK_ROWS + 1
        ):
            layer[targets[chunk]] = self._diverse(
                targets[chunk], links[chunk], 2 * DEGREE
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_links: int
    ) -> np.ndarray:
        """Select neighbours, preferring candidates nearer to the node than to any selected one."""
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines)
        candidates, cosines = (
            np.take_along_axis(x, order, 1) for x in (candidates, cosines)
        )
        occludes = np.empty((*candidates.shape, candidates.shape[1]), bool)
        for chunk, vectors in self._gathered(candidates):
            occludes[chunk] = (
                vectors @ vectors.transpose(0, 2, 1) > cosines[chunk, None, :]
            )
        is_pruned = candidates == NO_NODE
        for col in range(candidates.shape[1] - 1):
            is_selected = ~is_pruned[:, col, None]
            is_pruned[:, col + 1 :] |= occludes[:, col, col + 1 :] & is_selected
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, stable=True)[:, :max_links], 1
        )

    def _family_links(self) -> np.ndarray:
        """Return two extra links per node that keep every node reachable after pruning.

        The links encode a spanning tree in which a node's parent is its nearest earlier-inserted
        neighbour. Each node links to its first child and its next sibling.
        """
        layer = self.layers[-1]
        nodes = np.arange(len(self.vectors))
        parents = np.zeros(len(nodes), np.int64)
        for block in np.array_split(nodes, len(nodes) // BLOCK_ROWS + 1):
            earlier_neighbours = np.where(
                layer[block] < block[:, None], layer[block], NO_NODE
            )
            nearest_col = self._cosines(self.vectors[block], earlier_neighbours).argmax(
                axis=1
            )
            parents[block] = earlier_neighbours[
                np.arange(len(block)), nearest_col
            ].clip(0)
        children = 1 + np.argsort(parents[1:], stable=True)
        is_first_child = np.diff(parents[children], prepend=NO_NODE) != 0
        links = np.full((len(nodes), 2), NO_NODE, np.int32)
        links[parents[children[is_first_child]], 0] = children[is_first_child]
        links[children[:-1][~is_first_child[1:]], 1] = children[~is_first_child]
        links[(links[:, :, None] == layer[:, None, :]).any(axis=2)] = NO_NODE
        return links

    def _gathered(self, nodes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices of `nodes` with their vectors, about `CACHE_BLOCK_BYTES` at a time."""
        chunk_rows = max(
            CACHE_BLOCK_BYTES // (nodes.shape[1] * self.vectors[0].nbytes), 1
        )
        for start in range(0, len(nodes), chunk_rows):
            chunk = slice(start, start + chunk_rows)
            yield chunk, self.vectors.take(nodes[chunk], axis=0)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = np.empty(nodes.shape, np.float32)
        for chunk, vectors in self._gathered(nodes):
            np.matmul(vectors, queries[chunk, :, None], out=cosines[chunk, :, None])
        cosines[nodes == NO_NODE] = -np.inf
        return cosines

    def _places(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        # Positive floats keep their sort order when their bits are reinterpreted as integers.
        distances = (2 - self._cosines(queries, nodes)).view(np.int32).astype(np.int64)
        return distances << 32 | nodes << 1


def _nodes(slots: np.ndarray) -> np.ndarray:
    """Unpack the node id from each beam slot, returning NO_NODE for empty slots."""
    return slots.astype(np.int32) >> 1


def _merge_candidates(beams: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Merge into each beam the `candidates` that beat its worst slot and are not already in it.

    A previously visited node is either still in the beam or too distant to re-enter it, so no
    visited set is needed. Modifies `candidates` in place.
    """
    beam_width = beams.shape[1]
    closer_idx = np.flatnonzero(candidates < beams[:, -1:])
    beam_nodes = _nodes(beams).take(closer_idx // candidates.shape[1], axis=0)
    duplicates = (
        np.flatnonzero(beam_nodes == _nodes(candidates.take(closer_idx))[:, None])
        // beam_width
    )
    candidates.put(closer_idx[duplicates], EMPTY_BEAM_SLOT)
    merged = np.hstack([beams, candidates])
    merged.sort()
    return merged[:, :beam_width]


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, in batches to limit memory use."""
    products = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(products), PAIRS_PER_BATCH):
        batch = slice(start, start + PAIRS_PER_BATCH)
        products[batch] = np.vecdot(left[left_rows[batch]], right[right_rows[batch]])
    return products
