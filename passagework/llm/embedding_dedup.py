"""Cluster near-duplicate embeddings using one HNSW graph per shard.

Exact duplicates are collapsed first. Distinct vectors are hash-partitioned into shards, so dense
clusters are spread evenly, and each shard's graph is built once and materialized. Every vector then
queries every shard: each task takes a pair of shards and searches in both directions, increasing
the beam width until a recall audit against brute force passes. Matches are verified in double
precision. Tasks emit only per-vector link counts and a spanning forest, never the matching pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.llm.corpus import deduplicate_by_id
from passagework.llm.hnsw import BLOCK_ROWS, Hnsw, paired_dot_products
from passagework.operators.components import UnionFind, connected_components
from passagework.operators.relational import salted_lookup_join
from passagework.sources.workspace import materialize_as_parquet

# The graphs use single precision, so candidates within this margin of the threshold are kept.
ROUNDING_MARGIN = 1e-4
# The recall audit uses every AUDIT_STEP-th query, plus AUDIT_PROBES synthetic ones at the threshold.
AUDIT_STEP = 20
AUDIT_PROBES = 256
REPORT_SCHEMA = "node bigint, links bigint, parent bigint"


@dataclass(frozen=True)
class EmbeddingDedup:
    """Finds near-duplicate vectors by cosine similarity, with configurable search effort.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        min_recall: Minimum mean recall of the audited queries. Each link is searched for from both
            endpoints, so the recall of the final result is higher.
        first_beam, max_beam: Initial and maximum beam width. The width doubles until the audit
            passes. A shard that still fails at `max_beam` falls back to brute-force search.
        shard_rows: Approximate maximum number of vectors per shard. Each task holds two shards.
        min_shards: Minimum number of shards, so that small tables still use several cores.
    """

    threshold: float = 0.9
    min_recall: float = 0.95
    first_beam: int = 16
    max_beam: int = 512
    shard_rows: int = 32_768
    min_shards: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.first_beam, self.shard_rows) < 1:
            raise ValueError(
                f"threshold must be in (0, 1] and sizes positive, got {self}"
            )

    def groups(
        self, rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
    ) -> DataFrame:
        """Return one row per vector with its integer id, `n_links`, `component_id` and `kept`.

        `n_links` counts directly linked vectors, including exact duplicates. `component_id` is the
        smallest id in the connected component, and `kept` marks the vector with that id. Vectors
        that are null, empty or all zeros, or contain a null or non-finite value, are never linked,
        and vectors of different dimensions are never linked to each other. Rows with a null id are
        dropped, and the greatest vector is kept for a duplicate id. Other columns are ignored, and
        empty input returns no rows.
        """
        vectors_df = rows.select(F.col(id_col).cast("bigint"), vector_col).toDF(
            "id", "vector"
        )
        vectors_df = deduplicate_by_id(vectors_df, "id", "vector")
        vectors_df = vectors_df.withColumn(
            "vector", _nullify_invalid_vector(F.col("vector"))
        )
        grouped = vectors_df.dropna().groupBy("vector")
        distinct_df = materialize_as_parquet(
            grouped.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        )
        reports_df = materialize_as_parquet(self._search(distinct_df))

        link_counts_df = reports_df.groupBy("node").agg(F.sum("links").alias("links"))
        components_df = connected_components(
            reports_df.where("parent < node").select("node", "parent")
        )
        lookup_df = distinct_df.join(link_counts_df, "node", "left").join(
            components_df, "node", "left"
        )
        component_id = F.coalesce("parent", "node", "id")
        return _join_by_vector(vectors_df, lookup_df).select(
            F.col("id").alias(id_col),
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            (component_id == F.col("id")).alias("kept"),
        )

    def audited_beam(self, graph: Hnsw, queries: np.ndarray) -> int | None:
        """Return the smallest tested beam width that reaches `min_recall`, or None if none does."""
        min_similarity = self.threshold - ROUNDING_MARGIN
        audit_queries = np.vstack([queries[::AUDIT_STEP], self._probes(graph.vectors)])
        blocks = np.array_split(audit_queries, ceil(len(audit_queries) / BLOCK_ROWS))
        true_counts = np.concatenate(
            [
                (block @ graph.vectors.T >= min_similarity).sum(axis=1)
                for block in blocks
            ]
        )
        beam_width = self.first_beam
        while beam_width <= self.max_beam:
            found_counts = [
                np.bincount(
                    graph.within(b, min_similarity, beam_width)[0], minlength=len(b)
                )
                for b in blocks
            ]
            recalls = (
                np.concatenate(found_counts)[true_counts > 0]
                / true_counts[true_counts > 0]
            )
            if recalls.sum() >= self.min_recall * len(recalls):
                return beam_width
            beam_width *= 2
        return None

    def _search(self, distinct_df: DataFrame) -> DataFrame:
        """Search every shard pair, returning each linked `node`'s `links` and `parent` per pair."""
        num_shards = max(
            ceil(distinct_df.count() / self.shard_rows), self.min_shards, 1
        )
        shard_id = F.pmod(F.hash("node"), F.lit(num_shards))
        sharded_df = distinct_df.withColumns(
            {"width": F.size("vector"), "shard": shard_id}
        )
        graphs_df = materialize_as_parquet(
            sharded_df.withColumn("order", F.xxhash64("node"))
            .repartitionById(num_shards, "shard")
            .groupBy("shard", "width")
            .applyInArrow(_build_shard_graph, _graph_schema(sharded_df))
        )
        paired_df = graphs_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        )
        low = F.least("shard", "other")
        high = F.greatest("shard", "other").cast("bigint")
        pair_id = F.shiftright(high * (high + 1), 1) + low
        num_tasks = min(num_shards * (num_shards + 1) // 2, 16 * num_shards)
        return (
            paired_df.withColumns(
                {"pair": pair_id, "task": F.pmod(pair_id, F.lit(num_tasks)).cast("int")}
            )
            .repartitionById(num_tasks, "task")
            .groupBy("task", "pair", "width")
            .applyInArrow(lambda rows: _link_shards(self, rows), REPORT_SCHEMA)
        )

    def _probes(self, vectors: np.ndarray) -> np.ndarray:
        """Generate worst-case queries by rotating sampled vectors to the similarity threshold."""
        rng = np.random.default_rng(0)
        samples = vectors[rng.integers(len(vectors), size=AUDIT_PROBES)]
        orthogonal = rng.standard_normal(samples.shape, np.float32)
        orthogonal -= np.vecdot(orthogonal, samples)[:, None] * samples
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-6)
        return self.threshold * samples + sqrt(1 - self.threshold**2) * orthogonal


class Shard:
    """The rows of one shard, sorted in HNSW node order."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("order", "ascending"), ("node", "ascending")])
        self.nodes, self.copies = (
            self.rows["node"].to_numpy(),
            self.rows["copies"].to_numpy(),
        )
        values = pc.list_flatten(self.rows["vector"]).to_numpy().reshape(len(rows), -1)
        # Scaling by a power of two is exact and prevents the squared norms from overflowing.
        exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        self.exact = np.ldexp(values.astype(np.float64), -exponents)
        self.squares = np.vecdot(self.exact, self.exact)
        self.units = (self.exact / np.sqrt(self.squares)[:, None]).astype(np.float32)

    def graph(self) -> Hnsw:
        """Load the stored graph. Each row lists its node's neighbors per layer, bottom first."""
        links = self.rows["links"].combine_chunks()
        layers = []
        layer_counts = pc.list_value_length(links).to_numpy()
        for level in range(layer_counts[0]):
            neighbors = pc.list_element(
                links[: np.count_nonzero(layer_counts > level)], level
            )
            layers.insert(0, neighbors.flatten().to_numpy().reshape(len(neighbors), -1))
        return Hnsw(self.units, layers)


def _nullify_invalid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _join_by_vector(vectors_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join the columns of `lookup_df`, which has one row per non-null `vector`.

    Joining on float arrays normalizes both arrays in every sort comparison. To avoid that, the join
    key is a hash, and the vectors are compared once afterwards to drop hash collisions.
    """
    vector_hash = F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))
    lookup_df = lookup_df.withColumn("digest", vector_hash).withColumnRenamed(
        "vector", "match"
    )
    joined_df = salted_lookup_join(
        vectors_df.withColumn("digest", vector_hash), lookup_df, "digest", ["id"]
    )
    return joined_df.where(F.col("vector").eqNullSafe(F.col("match")))


def _graph_schema(sharded_df: DataFrame) -> str:
    columns = ", ".join(f"{name} {dtype}" for name, dtype in sharded_df.dtypes)
    return f"{columns}, order bigint, links array<array<int>>"


def _build_shard_graph(rows: pa.Table) -> pa.Table:
    shard = Shard(rows)
    layers = Hnsw.of(shard.units).layers[::-1]
    links = [
        [layer[node] for layer in layers if node < len(layer)]
        for node in range(len(rows))
    ]
    return shard.rows.append_column(
        "links", pa.array(links, pa.list_(pa.list_(pa.int32())))
    )


def _link_shards(rules: EmbeddingDedup, rows: pa.Table) -> pa.Table:
    """Find links by querying two shards against each other, or one shard against itself."""
    shard_ids = sorted({rows["shard"][0].as_py(), rows["other"][0].as_py()})
    tables = [rows.filter(pc.field("shard") == shard_id) for shard_id in shard_ids]
    if not all(map(len, tables)):
        return pa.table(
            dict.fromkeys(["node", "links", "parent"], pa.array([], pa.int64()))
        )
    shards = [Shard(table) for table in tables]
    counter = LinkCounter(shards[0], shards[-1])
    for query_shard, index_shard in zip(shards, reversed(shards)):
        graph = index_shard.graph()
        min_similarity = rules.threshold - ROUNDING_MARGIN
        beam_width = rules.audited_beam(graph, query_shard.units)
        for start in range(0, len(query_shard.nodes), BLOCK_ROWS):
            queries = query_shard.units[start : start + BLOCK_ROWS]
            if beam_width:
                query_rows, match_rows = graph.within(
                    queries, min_similarity, beam_width
                )
            else:
                query_rows, match_rows = np.nonzero(
                    queries @ index_shard.units.T >= min_similarity
                )
            endpoints = (
                (start + query_rows, match_rows)
                if query_shard is shards[0]
                else (match_rows, start + query_rows)
            )
            counter.add(*endpoints, rules.threshold)
    return counter.report()


class LinkCounter:
    """Counts verified links between two shards, deduplicating pairs found more than once."""

    def __init__(self, left: Shard, right: Shard) -> None:
        self._left, self._right = left, right
        self._nodes = np.union1d(left.nodes, right.nodes)
        self._forest = UnionFind(self._nodes)
        self._links = np.zeros(len(self._nodes), np.int64)
        # Bitmap with one bit per pair. Memory pages with no candidate pairs are never touched.
        self._seen = np.zeros(len(left.nodes) * len(right.nodes) // 8 + 1, np.uint8)

    def add(
        self, left_rows: np.ndarray, right_rows: np.ndarray, threshold: float
    ) -> None:
        """Verify a batch of distinct candidate pairs and count the matches not seen before."""
        left, right = self._left, self._right
        pair_ids = left_rows * len(right.nodes) + right_rows
        if left is right:
            swapped_ids = right_rows * len(right.nodes) + left_rows
            pair_ids = np.unique(
                np.minimum(pair_ids, swapped_ids)[left_rows != right_rows]
            )
        bit_masks = (1 << (pair_ids & 7)).astype(np.uint8)
        is_new = self._seen[pair_ids >> 3] & bit_masks == 0
        np.add.at(self._seen, pair_ids[is_new] >> 3, bit_masks[is_new])
        left_rows, right_rows = np.divmod(pair_ids[is_new], len(right.nodes))

        dot_products = paired_dot_products(
            left.exact, left_rows, right.exact, right_rows
        )
        is_match = (
            dot_products / np.sqrt(left.squares[left_rows] * right.squares[right_rows])
            >= threshold
        )
        left_rows = left_rows[is_match]
        right_rows = right_rows[is_match]
        left_positions = self._forest.positions(left.nodes[left_rows])
        right_positions = self._forest.positions(right.nodes[right_rows])
        np.add.at(self._links, left_positions, right.copies[right_rows])
        np.add.at(self._links, right_positions, left.copies[left_rows])
        self._forest.link(left_positions, right_positions)

    def report(self) -> pa.Table:
        """Return each linked `node` with its `links` count and local union-find root as `parent`."""
        root_edges = self._forest.links()
        parents = self._nodes.copy()
        parents[self._forest.positions(root_edges["node"])] = root_edges["parent"]
        report = pa.table(
            {"node": self._nodes, "links": self._links, "parent": parents}
        )
        return report.filter(self._links > 0)
