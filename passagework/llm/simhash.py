"""Group near-duplicate documents using SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints within Hamming distance `d` match exactly in at least one of `d + 1` bit blocks. Each
distinct fingerprint is therefore assigned to one shard per block and only queries the trees of
those shards. Trees are built on the executors and joined to batches of queries, using a broadcast
join if their measured size allows and a shuffle join otherwise. Each search emits a spanning
forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.llm.bk_tree import BkTree
from passagework.llm.corpus import SkewedKeys, split_lowercase_words, deduplicate_by_id
from passagework.operators.components import (
    EDGE_SCHEMA,
    UnionFind,
    connected_components,
)
from passagework.operators.relational import broadcast_if_small, salted_lookup_join
from passagework.session import get_shuffle_partitions
from passagework.sources.workspace import materialize_as_parquet

WHITESPACE = " \t\n\v\f\r"
# Each 64-bit sum packs the counters for two bit positions into its lower and upper halves.
LANE_BITS = 32
TREE_SCHEMA = "shard bigint, part int, nodes array<bigint>, fingerprints array<bigint>, edges array<bigint>"


@dataclass(frozen=True)
class SimHash:
    """Detects near-duplicate documents by the Hamming distance between their fingerprints.

    Attributes:
        shingle_words: number of words per shingle. A shorter text forms a single shingle.
        max_distance: maximum Hamming distance (inclusive) at which two fingerprints are linked.
        tree_size: target number of fingerprints per tree. A larger shard is split into trees of
            about this size, and all of the shard's fingerprints are compared across them.
    """

    shingle_words: int = 3
    max_distance: int = 2
    tree_size: int = 1024

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tree_size < 1
            or not 0 <= self.max_distance < 64
        ):
            raise ValueError(
                f"sizes must be positive and max_distance 0 to 63, got {self}"
            )

    def groups(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each document's integer id, `fingerprint` (signed) and `component_id`.

        `component_id` is the smallest id in the document's connected component. Texts are never
        truncated. A null text or one without words has fingerprint 0 and is linked like any
        other, and tied bit votes resolve to 0. Rows with a null id are dropped, and duplicate ids
        keep the lexicographically greatest text. Other columns are ignored, and empty input
        yields an empty result.
        """
        texts = docs.select(F.col(id_col).cast("bigint"), text_col).toDF("id", "text")
        fingerprints = materialize_as_parquet(
            self._fingerprints(deduplicate_by_id(texts, "id", "text"))
        )
        nodes = materialize_as_parquet(
            fingerprints.groupBy("fingerprint").agg(F.min("id").alias("node"))
        )
        parents = connected_components(
            self._links(materialize_as_parquet(self._trees(nodes)))
        )
        joined = salted_lookup_join(
            fingerprints, nodes.join(parents, "node", "left"), "fingerprint", ["id"]
        )
        component_id = F.coalesce("parent", "node").alias("component_id")
        return joined.select(F.col("id").alias(id_col), "fingerprint", component_id)

    def _fingerprints(self, texts: DataFrame) -> DataFrame:
        """Compute each text's fingerprint as the bitwise majority of its XXH64 shingle hashes."""
        tokenized = texts.select(
            "id", split_lowercase_words("text", WHITESPACE).alias("words")
        )
        words = tokenized.select(
            "id", "words", F.posexplode_outer("words").alias("at", "word")
        )
        pos = F.col("at")
        last_start = F.greatest(F.size("words") - self.shingle_words, F.lit(0))
        shingle = F.concat_ws(
            " ", *(F.get("words", pos + i) for i in range(self.shingle_words))
        )
        shingle_hash = (
            F.when(pos.isNotNull(), F.xxhash64(shingle)).otherwise(0).alias("hash")
        )
        hashes = words.where(pos.isNull() | (pos <= last_start)).select(
            "id", shingle_hash
        )

        lanes = [
            F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(1 << LANE_BITS | 1))
            for bit in range(LANE_BITS)
        ]
        bit_counts = hashes.groupBy("id").agg(
            F.count("*").alias("n"), F.array(*lanes).alias("lanes")
        )

        def append_bits(acc: Column, lane: Column) -> Column:
            low, high = lane.bitwiseAND((1 << LANE_BITS) - 1), F.shiftright(
                lane, LANE_BITS
            )
            low, high = (
                (2 * count > F.col("n")).cast("bigint") for count in (low, high)
            )
            return (
                F.shiftleft(acc, 1)
                .bitwiseOR(low)
                .bitwiseOR(F.shiftleft(high, LANE_BITS))
            )

        fingerprint = F.aggregate(
            F.reverse("lanes"), F.lit(0).cast("bigint"), append_bits
        )
        return bit_counts.select("id", fingerprint.alias("fingerprint"))

    def _trees(self, nodes: DataFrame) -> DataFrame:
        """Build one BK-tree row per (`shard`, `part`). Shards average half of `tree_size`."""
        num_blocks = self.max_distance + 1
        num_shards = max(ceil(2 * num_blocks * nodes.count() / self.tree_size), 1)

        def get_shard_id(block: int) -> Column:
            low = 64 * block // num_blocks
            high = 64 * (block + 1) // num_blocks
            bits = F.shiftrightunsigned(
                F.shiftleft("fingerprint", 64 - high), 64 - high + low
            )
            return F.pmod(F.xxhash64(F.lit(block), bits), F.lit(num_shards))

        shard_ids = F.array_distinct(F.array(*map(get_shard_id, range(num_blocks))))
        sharded = nodes.withColumn("shard", F.explode(shard_ids))
        sharded = SkewedKeys(sharded, "shard", self.tree_size).with_parts(sharded)
        salted = sharded.withColumn(
            "part", F.pmod(F.hash("fingerprint"), F.col("parts"))
        )
        members = F.collect_list(F.struct("node", "fingerprint")).alias("members")
        return (
            salted.groupBy("shard", "part")
            .agg(members)
            .mapInArrow(_build_trees, TREE_SCHEMA)
        )

    def _links(self, trees: DataFrame) -> DataFrame:
        """Find edges by querying each tree's members against it and earlier trees in its shard."""
        queries = trees.select(
            "shard",
            F.col("part").alias("own_part"),
            F.explode(F.sequence(F.lit(0), "part")).alias("part"),
            F.col("nodes").alias("query_nodes"),
            F.col("fingerprints").alias("queries"),
        ).repartition(
            get_shuffle_partitions(trees.sparkSession), "shard", "own_part", "part"
        )
        trees = broadcast_if_small(trees, 24 * F.size("nodes") + 128)
        return queries.join(trees, ["shard", "part"]).mapInArrow(
            self._search, EDGE_SCHEMA
        )

    def _search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = []
            projected = batch.select(
                ["query_nodes", "queries", "nodes", "fingerprints", "edges"]
            )
            for row in zip(*projected.columns):
                query_nodes, queries, nodes, *tree_arrays = (
                    cell.values.to_numpy() for cell in row
                )
                query_idx, match_idx = BkTree(*tree_arrays).within(
                    queries, self.max_distance
                )
                forest = UnionFind(np.concatenate([query_nodes, nodes]))
                forest.link(
                    forest.positions(query_nodes)[query_idx],
                    forest.positions(nodes)[match_idx],
                )
                forests.append(forest.links())
            yield from pa.concat_tables(forests).combine_chunks().to_batches()


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tree_rows = []
        for members in batch["members"]:
            nodes, fingerprints = (
                field.to_numpy() for field in members.values.flatten()
            )
            tree, order = BkTree.of(fingerprints)
            tree_rows.append((nodes[order], *tree))
        arrays = [pa.array(column, pa.list_(pa.int64())) for column in zip(*tree_rows)]
        names = ["shard", "part", "nodes", "fingerprints", "edges"]
        yield pa.record_batch([batch["shard"], batch["part"], *arrays], names)
