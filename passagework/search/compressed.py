"""Search over vectors quantized to two bits per dimension, for 16x compression."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.vectors import is_nonzero_vector, l2_normalize
from passagework.models.matrices import (
    ArrowColumn,
    paired_cosines_at,
    to_matrix,
    unit_rows,
)
from passagework.operators.relational import prefilter_by_keys
from passagework.search.grid import ID_BYTES, GridJoin
from passagework.search.leaders import TopKAccumulator
from passagework.search.ranking import DEFAULT_K, RankingSpec
from passagework.search.scorers import DenseCosineScorer, Scorer
from passagework.sources.tables import Table
from passagework.sources.workspace import materialize_as_parquet

# Optimal four-level quantizer for a standard normal variable (Max, 1960).
GAUSSIAN_QUANTIZATION_LEVELS = (-1.510, -0.4528, 0.4528, 1.510)
MIN_CANDIDATES = 32

_BIT_OFFSETS = np.array([0, 2, 4, 6], np.uint8)


class QuantizedIndex:
    """A table of quantized vectors, with each dimension's four levels in the table properties."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._codes = Table(spark, path)

    def build(self, entries: DataFrame) -> QuantizedIndex:
        """Fit levels to each dimension's mean and standard deviation, then write the codes.

        Does nothing if the index already exists.
        """
        if self._codes.exists():
            return self
        valid_entries = entries.where(is_nonzero_vector("embedding"))
        levels = _fit_quantization_levels(valid_entries)
        codes = valid_entries.select(
            "chunk_id", "model_id", _encode("embedding", levels).alias("code")
        )
        self._codes.replace(codes, levels=levels.tolist())
        return self

    def codes(self) -> DataFrame:
        """Return the `chunk_id`, `model_id` and `code` of every entry."""
        return self._codes.read()

    def search(
        self,
        questions: DataFrame,
        entries: DataFrame,
        k: int = DEFAULT_K,
        candidates: int | None = None,
    ) -> DataFrame:
        """Retrieve `candidates` per question by code, then rerank with full-precision `entries`.

        By default the number of candidates grows with the fourth root of the index size.
        """
        levels = np.array(self._codes.properties["levels"], np.float32)
        num_entries = self.codes().count()
        spark = questions.sparkSession
        candidate_spec = RankingSpec(
            max(candidates or max(MIN_CANDIDATES, ceil(2 * num_entries**0.25)), k)
        )

        def create_scorer(query_vectors: ArrowColumn, codes: ArrowColumn) -> Scorer:
            return DenseCosineScorer(
                to_matrix(query_vectors), _dequantize(codes, levels)
            )

        queries = questions.where(is_nonzero_vector("embedding")).select(
            candidate_spec.question_columns
        )
        quantized = (
            self.codes()
            .withColumnRenamed("code", "embedding")
            .select(candidate_spec.entry_columns)
        )
        num_queries = queries.count()
        row_bytes = 4 * len(levels) + ID_BYTES
        # Include the candidate lists: each shard emits one per question, which outweighs the codes.
        query_bytes = num_queries * (row_bytes + candidate_spec.k * ID_BYTES)
        grid = GridJoin.of(
            spark, query_bytes, num_entries * (len(levels) // 4 + ID_BYTES)
        )
        join_spec = candidate_spec.comparison(queries, quantized, create_scorer)
        shard_hits = grid.meet(
            grid.in_every_shard(queries),
            quantized.withColumn("shard", grid.shard_of("chunk_id")),
            ["query_id"],
            join_spec.sweep,
            join_spec.schema,
        )
        candidate_pairs = materialize_as_parquet(
            candidate_spec.best(shard_hits).select("query_id", "chunk_id")
        )

        # Group by shard so each query vector is shuffled once per shard, not once per candidate.
        grid = GridJoin.of(spark, num_queries * row_bytes, num_entries * row_bytes)
        shard = grid.shard_of("chunk_id").alias("shard")
        candidate_lists = candidate_pairs.repartition("query_id").groupBy(
            "query_id", shard
        )
        candidate_lists = candidate_lists.agg(
            F.collect_list("chunk_id").alias("listed")
        )
        reranked = grid.meet(
            candidate_lists.join(queries.select("query_id", "embedding"), "query_id"),
            prefilter_by_keys(entries, candidate_pairs, "chunk_id").select(
                "chunk_id", "embedding", shard
            ),
            ["query_id"],
            partial(_rerank_candidates, rules=RankingSpec(k)),
            join_spec.schema,
        )
        return RankingSpec(k).best(reranked)


def _fit_quantization_levels(entries: DataFrame) -> np.ndarray:
    """Return one row of four ascending quantization levels per dimension."""
    if entries.isEmpty():
        return np.empty((0, len(GAUSSIAN_QUANTIZATION_LEVELS)))
    summary = Summarizer.metrics("mean", "std").summary(
        array_to_vector(l2_normalize("embedding"))
    )
    mean, std = entries.agg(summary).first()[0]
    return mean.toArray()[:, None] + np.outer(
        std.toArray(), GAUSSIAN_QUANTIZATION_LEVELS
    )


def _encode(embedding: str, levels: np.ndarray) -> Column:
    thresholds = (levels[:, 1:] + levels[:, :-1]) / 2

    @F.arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        bins = (unit_rows(to_matrix(vectors))[:, :, None] > thresholds).sum(
            axis=2, dtype=np.uint8
        )
        bins_by_byte = np.pad(bins, ((0, 0), (0, -len(thresholds) % 4))).reshape(
            len(bins), -1, 4
        )
        packed = (bins_by_byte << _BIT_OFFSETS).sum(axis=2, dtype=np.uint8)
        return pa.array(map(bytes, packed), pa.binary())

    return encode(embedding)


def _dequantize(codes: ArrowColumn, levels: np.ndarray) -> np.ndarray:
    packed = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
        len(codes), -1
    )
    bins = (packed[:, :, None] >> _BIT_OFFSETS & 3).reshape(len(codes), -1)
    return levels[np.arange(len(levels)), bins[:, : len(levels)]]


def _rerank_candidates(
    questions: pa.Table, blocks: Iterable[pa.Table], rules: RankingSpec
) -> Iterator[pa.Table]:
    """Return the top k of each question's `listed` candidates by exact cosine similarity."""
    top_k = TopKAccumulator(rules, questions.num_rows)
    query_vectors = to_matrix(questions["embedding"])
    candidate_lists = questions["listed"].combine_chunks()
    query_indices = np.asarray(candidate_lists.value_parent_indices())
    keys = candidate_lists.flatten().dictionary_encode()
    for block in blocks:
        columns = pc.index_in(keys.dictionary, block["chunk_id"]).take(keys.indices)
        rows = query_indices[np.asarray(columns.is_valid())]
        pool_indices = top_k.admit(block)["row"]
        matched, columns = np.unique(columns.drop_null(), return_inverse=True)
        scores = paired_cosines_at(
            query_vectors, rows, to_matrix(block["embedding"].take(matched)), columns
        )
        top_k.offer(rows, np.asarray(pool_indices)[matched][columns], scores)
    return top_k.hits(questions["query_id"].combine_chunks())
