"""Tests that scoring hashed word vectors by set overlap returns the same hits as brute force."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from passagework.models.matrices import sparse_column, unit_rows
from passagework.search import scorers
from passagework.search.top_k import BlockTopK
from tests.test_block_search import RANKING_RULES, brute_force_search, random_block


@pytest.mark.parametrize(
    "name", [name for name, ranking in RANKING_RULES.items() if not ranking.among]
)
def test_set_overlap_scoring_matches_brute_force(name, monkeypatch):
    monkeypatch.setattr(scorers, "CACHED_SETS", 16)
    for seed in range(12):
        rng = np.random.default_rng(seed)
        ranking = replace(RANKING_RULES[name], k=seed % 5 + 1)
        # The high-dimensional vectors share enough hash buckets to overflow a one-byte counter.
        vector_pool = (
            rng.random((80, 600 if seed % 2 else 12)) < rng.random((80, 1)) ** 3
        )
        vector_pool[np.arange(80), rng.integers(12, size=80)] = True
        questions, question_vectors = random_block(rng, vector_pool.astype(float), 30)
        entries, entry_vectors = random_block(rng, vector_pool.astype(float), 200)
        questions = questions.append_column("query_id", [range(30)])
        entries = entries.append_column("chunk_id", [rng.permutation(200).astype(str)])

        similarities = unit_rows(question_vectors) @ unit_rows(entry_vectors).T
        expected = list(brute_force_search(questions, entries, similarities, ranking))
        embedded_entries = entries.append_column(
            "embedding", sparse_column(entry_vectors)
        )
        hit_batches = BlockTopK(ranking, scorers.sparse_cosine).sweep(
            questions.append_column("embedding", sparse_column(question_vectors)),
            [embedded_entries[:120], embedded_entries[120:]],
        )
        hits = pa.concat_tables(hit_batches).select(["query_id", "chunk_id", "score"])
        assert list(zip(*hits.to_pydict().values())) == expected


def test_memory_per_posting_is_bounded():
    rng = np.random.default_rng(0)
    entry_vectors = rng.random((4000, 1024)) < 0.15
    questions = sparse_column(rng.random((500, 1024)) < 0.03)
    entries = sparse_column(entry_vectors)
    tracemalloc.start()
    try:
        scorers.sparse_cosine(questions, entries)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 16 * entry_vectors.sum()


def test_prunes_entries_too_large_to_reach_score_threshold():
    entry_vectors = np.ones((5000, 100))
    entry_vectors[:10, 4:] = 0
    scorer = scorers.sparse_cosine(
        sparse_column(entry_vectors[:1]), sparse_column(entry_vectors)
    )
    _, score_tiles = scorer.screen(np.array([0.5]))
    [(_, offset, approx_scores)] = score_tiles
    assert offset == 0 and np.flatnonzero(approx_scores > 0.5).tolist() == list(
        range(10)
    )
