"""Tests that sparse search prunes most pairs and still matches brute force."""

import numpy as np
import pyarrow as pa
import pytest

from passagework.models.matrices import sparse_column, unit_rows
from passagework.search import scorers
from passagework.search.ranking import RankingSpec
from passagework.search.top_k import BlockTopK


def vectors(rng, count, density, min_value):
    """Generate rows of varying sparsity with skewed term frequencies and values from `min_value` to 2."""
    probabilities = density * rng.random((count, 1)) / np.arange(1, 61)
    matrix = (rng.random((count, 60)) < probabilities) * rng.integers(
        min_value, 3, (count, 60)
    )
    matrix[np.arange(count), rng.integers(60, size=count)] = 2
    return matrix.astype(float)


@pytest.mark.parametrize("pair_cost", [0, 5, 10**6])
@pytest.mark.parametrize("lowest", [-2, 1, 2])
@pytest.mark.parametrize("cosine", [False, True])
def test_posting_pruning_matches_brute_force(monkeypatch, pair_cost, lowest, cosine):
    monkeypatch.setattr(scorers, "PAIR_COST", pair_cost)
    rng = np.random.default_rng(0)
    question_vectors = vectors(rng, 80, 2, lowest)
    entry_vectors = vectors(rng, 501, 8, lowest)
    questions = pa.table(
        {"query_id": range(80), "embedding": sparse_column(question_vectors)}
    )
    chunk_ids = rng.permutation(501)
    entries = pa.table(
        {
            "chunk_id": chunk_ids,
            "embedding": sparse_column(entry_vectors),
            "fingerprint": chunk_ids,
        }
    )
    scores = np.round(
        (
            unit_rows(question_vectors) @ unit_rows(entry_vectors).T
            if cosine
            else question_vectors @ entry_vectors.T
        ),
        9,
    )
    scorer = scorers.sparse_cosine if cosine else scorers.SparseDotProductScorer
    for k in (1, 4, 60):
        expected = [
            (query_id, chunk_id, -neg_score)
            for query_id, row in enumerate(scores)
            for neg_score, chunk_id in sorted(
                (-s, chunk_id) for s, chunk_id in zip(row, chunk_ids) if cosine or s
            )[:k]
        ]
        blocks = (entries.slice(start, 125) for start in range(0, 501, 125))
        hits = pa.concat_tables(
            BlockTopK(RankingSpec(k, same=()), scorer).sweep(questions, blocks)
        )
        assert list(zip(*hits.to_pydict().values())) == expected


def test_rare_term_prunes_common_term_postings():
    entry_vectors = np.zeros((5000, 2))
    entry_vectors[:, 0], entry_vectors[::1000, 1] = 1, 1
    scorer = scorers.SparseDotProductScorer(
        sparse_column(np.array([[0.1, 7]])), sparse_column(entry_vectors)
    )
    candidate_pairs, score_tiles = scorer.screen(scorer.assured(4))
    assert [columns.tolist() for _, columns in candidate_pairs] == [
        [0, 1000, 2000, 3000, 4000]
    ]
    assert not list(score_tiles)
