"""Group questions into connected components of the embedding similarity graph."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.vectors import SCORE_DECIMALS, is_nonzero_vector
from passagework.models.matrices import split_row_blocks
from passagework.operators.components import (
    EDGE_SCHEMA,
    UnionFind,
    connected_components,
)
from passagework.operators.relational import salted_lookup_join
from passagework.search.blocks import BlockJoinSpec
from passagework.search.scorers import dense_cosine
from passagework.search.top_k import split_by_filter
from passagework.sources.workspace import materialize


def group_similar(questions: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Return every `query_id` with its `group_id` (the group's smallest id) and `group_size`.

    Questions from the same model are linked if their cosine similarity is at least `threshold`.
    Vectors are deduplicated first, and each pair of blocks emits only a spanning forest of its
    edges, so a large group never expands into all of its pairs.
    """
    vector = F.when(is_nonzero_vector("embedding"), F.struct("model_id", "embedding"))
    vectors = questions.select("query_id", vector.alias("vector"))
    nodes = materialize(
        vectors.dropna().groupBy("vector").agg(F.min("query_id").alias("node"))
    )
    kernel = partial(_link_similar_pairs, threshold=threshold)
    edges = BlockJoinSpec(kernel, EDGE_SCHEMA, ["node"], ["node"]).within(
        nodes.select("node", "vector.*")
    )
    roots = nodes.join(connected_components(edges), "node", "left")
    group_id = F.coalesce("parent", "node", "query_id").alias("group_id")
    with_roots = salted_lookup_join(vectors, roots, "vector", ["query_id"])
    grouped = materialize(with_roots.select("query_id", group_id))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    with_sizes = salted_lookup_join(grouped, sizes, "group_id", ["query_id"])
    return with_sizes.select("query_id", "group_id", "group_size")


def _link_similar_pairs(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    forest = UnionFind(np.concatenate([left["node"], right["node"]]))
    for left_group, right_group in split_by_filter(left, right, ["model_id"]):
        scorer = dense_cosine(left_group["embedding"], right_group["embedding"])
        left_indices, right_indices = (
            forest.positions(side["node"]) for side in (left_group, right_group)
        )
        for block in split_row_blocks(left_group.num_rows, right_group.num_rows):
            approx_scores = scorer.rough(block)
            candidates = np.flatnonzero(
                approx_scores.max(axis=0) >= threshold - 2 * scorer.error[block].max()
            )
            cosines = np.round(scorer.refine(block, candidates), SCORE_DECIMALS)
            rows, columns = np.nonzero(cosines >= threshold)
            forest.link(left_indices[block][rows], right_indices[candidates][columns])
    return forest.links()
