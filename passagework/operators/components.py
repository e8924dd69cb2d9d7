"""Connected components using large-star (Kiveris et al., 2014) and per-partition contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.operators.relational import salted_lookup_join
from passagework.sources.workspace import materialize_as_parquet

EDGE_SCHEMA = "node bigint, parent bigint"
# Each task buffers about this many edges (16 MB) before contracting them.
MAX_BUFFERED_EDGES = 1_000_000


class UnionFind:
    """Union-find over the ids in a single task. Each tree is rooted at its smallest id."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids = np.unique(ids).astype(np.int64)
        self._root = np.arange(len(self._ids))

    def positions(self, ids: pa.ChunkedArray | np.ndarray) -> np.ndarray:
        """Map ids to the array indices that `link` expects."""
        return np.searchsorted(self._ids, ids)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing each pair of indices."""
        while (is_disjoint := self._root[left] != self._root[right]).any():
            left = self._root[left[is_disjoint]]
            right = self._root[right[is_disjoint]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def links(self) -> pa.Table:
        """Return an edge from each non-root id (`node`) to its root (`parent`)."""
        roots = self._ids[self._root]
        is_child = roots != self._ids
        return pa.table({"node": self._ids[is_child], "parent": roots[is_child]})


def connected_components(
    edges: DataFrame, links_at_once: int = MAX_BUFFERED_EDGES
) -> DataFrame:
    """Map each node to the smallest id in its component, given edges with `node` > `parent`.

    The smallest id itself has no output row. The number of iterations is logarithmic in the
    longest path, and no step collects a whole component or a node's children into one task.
    """
    edges = _contract_edges(edges, links_at_once)
    while not _is_star_forest(edges):
        edges = _contract_edges(_large_star(edges), links_at_once)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    joined = salted_lookup_join(edges, min_parents, "parent", ["node"])
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _contract_edges(edges: DataFrame, links_at_once: int) -> DataFrame:
    """Repartition edges by node and contract each partition into star graphs."""
    sorted_edges = edges.repartition("node").sortWithinPartitions("node", "parent")
    return materialize_as_parquet(
        sorted_edges.mapInArrow(
            partial(_contract_partition, links_at_once=links_at_once), EDGE_SCHEMA
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    child_vertices = edges.select(
        F.col("node").alias("id"), F.lit(True).alias("has_parent")
    )
    endpoints = child_vertices.union(edges.select("parent", F.lit(False)))
    vertex_status = endpoints.groupBy("id").agg(
        (F.max("has_parent") & (F.count("*") > 1)).alias("unsettled")
    )
    return vertex_status.where("unsettled").count() == 0


def _contract_partition(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.stack(batch.columns))
        if sum(edge_array.shape[1] for edge_array in buffer) >= links_at_once:
            star_edges = _build_star_edges(buffer)
            # The last node may have more parents in the next batch, so keep its edge buffered.
            is_last_node = star_edges["node"].to_numpy() == buffer[-1][0, -1]
            buffer = [np.stack(star_edges.columns)[:, is_last_node]]
            yield from star_edges.filter(~is_last_node).to_batches()
    if buffer:
        yield from _build_star_edges(buffer).to_batches()


def _build_star_edges(edge_arrays: list[np.ndarray]) -> pa.Table:
    endpoints = np.concatenate(edge_arrays, axis=1)
    union_find = UnionFind(endpoints)
    union_find.link(*union_find.positions(endpoints))
    return union_find.links()
