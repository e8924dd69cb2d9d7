"""Diversified retrieval by maximal marginal relevance, or MMR (Carbonell and Goldstein, 1998)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.vectors import SCORE_DECIMALS
from passagework.models.matrices import (
    SCORES_PER_BLOCK,
    split_by_size,
    to_matrix,
    unit_rows,
)
from passagework.operators.passages import collect_passages, join_chunk_columns
from passagework.search.exact import nearest
from passagework.search.ranking import DEFAULT_K, RankingSpec
from passagework.session import limit_arrow_batch_size


def retrieve_diverse(
    questions: DataFrame, entries: DataFrame, k: int = DEFAULT_K, candidates: int = 20
) -> DataFrame:
    """Greedily select k of each question's nearest `candidates` using MMR.

    The nearest candidate is selected first. Each later step maximizes the candidate's score minus
    its highest cosine similarity to any already selected. `rank` is the selection order.
    """
    limit_arrow_batch_size(questions.sparkSession)
    mmr_udf = F.arrow_udf(
        lambda candidate_lists: _select_mmr_batch(candidate_lists, k), "array<int>"
    )
    hits = join_chunk_columns(
        nearest(questions, entries, RankingSpec(candidates)), entries, "embedding"
    )
    candidate_lists = collect_passages(hits, "score", "embedding", order="chunk_id")
    selected = F.col("passages")[F.col("place")]
    return candidate_lists.select(
        "*", F.posexplode(mmr_udf("passages")).alias("turn", "place")
    ).select(
        "query_id",
        (F.col("turn") + 1).alias("rank"),
        selected["chunk_id"].alias("chunk_id"),
        selected["score"].alias("score"),
    )


def _select_mmr_batch(candidate_lists: pa.Array, k: int) -> pa.Array:
    """Run MMR on each candidate list, copying only a few lists to float64 at a time."""
    candidates = candidate_lists.flatten()
    lengths = np.asarray(candidate_lists.value_lengths())
    scores = np.asarray(candidates.field("score"))
    vectors = to_matrix(candidates.field("embedding"))
    offsets = np.append(0, np.cumsum(lengths))
    selections = []
    for batch in split_by_size(lengths * vectors.shape[1], SCORES_PER_BLOCK // 4):
        rows = slice(offsets[batch.start], offsets[batch.stop])
        batch_scores = scores[rows]
        unit_vectors = unit_rows(vectors[rows])
        for start, end in pairwise(offsets[batch.start : batch.stop + 1] - rows.start):
            selections.append(
                _select_mmr(batch_scores[start:end], unit_vectors[start:end], k)
            )
    return pa.array(selections, pa.list_(pa.int32()))


def _select_mmr(scores: np.ndarray, unit_vectors: np.ndarray, k: int) -> list[int]:
    """Return the indices selected by MMR, breaking ties by lowest index."""
    similarities = np.round(unit_vectors @ unit_vectors.T, SCORE_DECIMALS)
    selected = [int(scores.argmax())]
    while len(selected) < min(k, len(scores)):
        mmr_scores = np.round(
            scores - similarities[selected].max(axis=0), SCORE_DECIMALS
        )
        mmr_scores[selected] = -np.inf
        selected.append(int(mmr_scores.argmax()))
    return selected
