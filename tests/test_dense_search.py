"""Test that dense search skips computation that cannot affect the results."""

import numpy as np
import pyarrow as pa

from passagework.models.matrices import dense_column, to_matrix, unit_rows
from passagework.search import scorers
from passagework.search.ranking import RankingSpec
from passagework.search.top_k import BlockTopK


def table(seed, count, key):
    rng = np.random.default_rng(seed)
    ids = np.arange(count)
    vectors = dense_column(rng.normal(size=(count, 8)))
    times = pa.array(rng.integers(1000, size=count), mask=ids % 500 == 0)
    return pa.table({key: ids, "embedding": vectors, "time": times, "fingerprint": ids})


def compute_cosine_similarities(questions, entries):
    query_vectors, entry_vectors = (
        unit_rows(to_matrix(rows["embedding"])) for rows in (questions, entries)
    )
    return np.round(query_vectors @ entry_vectors.T, 9)


def get_top_four_indices(scores):
    return np.argsort(-scores, kind="stable")[:, :4].ravel().tolist()


def test_skips_scoring_entries_newer_than_question():
    questions = table(0, 1500, "query_id")
    entries = table(1, 3000, "chunk_id")
    pair_counts = []

    class CountingScorer(scorers.DenseCosineScorer):
        def screen(self, *bounds):
            pair_scorer, tiles = super().screen(*bounds)
            tiles = list(tiles)
            pair_counts.extend(tile[-1].size for tile in tiles)
            return pair_scorer, tiles

    kernel = BlockTopK(
        RankingSpec(same=(), up_to="time"),
        lambda *v: CountingScorer(*map(to_matrix, v)),
    )
    expected = compute_cosine_similarities(questions, entries)
    expected[np.asarray(questions["time"])[:, None] < np.asarray(entries["time"])] = (
        -np.inf
    )
    assert kernel(questions, entries)["chunk_id"].to_pylist() == get_top_four_indices(
        expected
    )
    assert sum(pair_counts) < 0.6 * expected.size


def test_question_vectors_are_normalized_once_per_block(monkeypatch):
    questions = table(0, 50, "query_id")
    entries = table(1, 41_000, "chunk_id")
    row_counts = []

    def spy_unit_rows(matrix, dtype):
        row_counts.append(len(matrix))
        return unit_rows(matrix, dtype)

    monkeypatch.setattr(scorers, "unit_rows", spy_unit_rows)
    blocks = entries[:1000], entries[1000:21_000], entries[21_000:]
    batches = BlockTopK(RankingSpec(same=()), scorers.dense_cosine).sweep(
        questions, blocks
    )
    actual = pa.concat_tables(batches)["chunk_id"].to_pylist()
    assert actual == get_top_four_indices(
        compute_cosine_similarities(questions, entries)
    )
    assert row_counts.count(50) == len(blocks)
