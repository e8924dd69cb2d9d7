"""Compare the top-k kernel with brute force on small blocks with many duplicates and ties."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from passagework.models.matrices import dense_column, sparse_column, unit_rows
from passagework.search import leaders
from passagework.search.ranking import RankingSpec
from passagework.search.scorers import dense_cosine, sparse_cosine
from passagework.search.top_k import BlockTopK

RANKING_RULES = {
    "plain": RankingSpec(),
    "two scopes": RankingSpec(same=("model_id", "source")),
    "different": RankingSpec(different="source"),
    "up to": RankingSpec(up_to="time"),
    "one per": RankingSpec(carry=("source",), one_per="source"),
    "among": RankingSpec(among="cell"),
    "among different": RankingSpec(among="cell", different="source"),
}


def random_block(rng, pool, count):
    """Return a table of random rows and a matrix of their vectors, sampled from a small pool."""
    pool_indices = rng.integers(len(pool), size=count) * rng.integers(2, size=count)
    columns = {name: rng.integers(3, size=count) ** 2 for name in ("model_id", "time")}
    columns |= {"source": rng.geometric(0.4, count), "fingerprint": pool_indices}
    return pa.table(columns), pool[pool_indices]


def brute_force_search(questions, entries, cosines, rules):
    for question, scores in zip(questions.to_pylist(), cosines):
        candidates = [
            (-round(score, 9), entry["chunk_id"], entry["source"])
            for entry, score in zip(entries.to_pylist(), scores)
            if all(entry[column] == question[column] for column in rules.same)
            and not (rules.among and entry["cell"] not in question["cell"])
            and not (rules.different and entry["source"] == question["source"])
            and not (rules.up_to and entry["time"] > question["time"])
        ]
        if rules.one_per:
            candidates = {
                hit[2]: hit for hit in sorted(candidates, reverse=True)
            }.values()
        for score, key, _ in sorted(candidates)[: rules.k]:
            yield question["query_id"], key, -score


@pytest.mark.parametrize("name", RANKING_RULES)
def test_kernel_matches_brute_force(name):
    for seed in range(40):
        rng, rules = np.random.default_rng(seed), replace(
            RANKING_RULES[name], k=seed % 5 + 1
        )
        pool = rng.integers(-2, 3, size=(12, 5)).astype(np.float32)
        pool[:, 0] = 1
        # Add near-duplicates whose scores are indistinguishable in single precision.
        pool[1:4] = pool[0] + rng.normal(size=(3, 5)) * 1e-7
        count = rng.choice([1, 5, 150])
        questions, query_vectors = random_block(rng, pool, 9)
        entries, entry_vectors = random_block(rng, pool, count)
        cells = [rng.permutation(4)[:size] for size in rng.integers(5, size=9)]
        questions = questions.append_column("query_id", [range(9)]).append_column(
            "cell", [cells]
        )
        entries = entries.append_column(
            "chunk_id", [rng.permutation(count).astype(str)]
        )
        entries = entries.append_column("cell", [rng.integers(4, size=count)])

        normalized = [
            m / np.linalg.norm(m.astype(float), axis=1, keepdims=True)
            for m in (query_vectors, entry_vectors)
        ]
        expected = list(
            brute_force_search(
                questions, entries, normalized[0] @ normalized[1].T, rules
            )
        )
        layouts = [(dense_column, dense_cosine), (sparse_column, sparse_cosine)]
        for to_column, scorer in layouts[: 1 if rules.among else 2]:
            hits = BlockTopK(rules, scorer)(
                questions.append_column("embedding", to_column(query_vectors)),
                entries.append_column("embedding", to_column(entry_vectors)),
            )
            actual = hits.select(["query_id", "chunk_id", "score"]).to_pydict().values()
            assert list(zip(*actual)) == expected


@pytest.mark.parametrize("name", RANKING_RULES)
def test_multi_block_sweep_matches_brute_force(name, monkeypatch):
    monkeypatch.setattr(leaders, "HITS_AT_ONCE", 16)
    for seed in range(15):
        rng, rules = np.random.default_rng(seed), replace(
            RANKING_RULES[name], k=seed % 5 + 1
        )
        pool = rng.integers(-2, 3, size=(40, 5)).astype(np.float32)
        pool[:, 0] = 1
        questions, query_vectors = random_block(rng, pool, 20)
        entries, entry_vectors = random_block(rng, pool, 200)
        cells = [rng.permutation(4)[:size] for size in rng.integers(5, size=20)]
        questions = questions.append_column("query_id", [range(20)]).append_column(
            "cell", [cells]
        )
        entries = entries.append_column("chunk_id", [rng.permutation(200).astype(str)])
        entries = entries.append_column("cell", [rng.integers(4, size=200)])

        cosines = unit_rows(query_vectors) @ unit_rows(entry_vectors).T
        expected = list(brute_force_search(questions, entries, cosines, rules))
        layouts = [(dense_column, dense_cosine), (sparse_column, sparse_cosine)]
        for to_column, scorer in layouts[: 1 if rules.among else 2]:
            embedded = entries.append_column("embedding", to_column(entry_vectors))
            batches = BlockTopK(rules, scorer).sweep(
                questions.append_column("embedding", to_column(query_vectors)),
                (embedded.slice(start, 23) for start in range(0, 200, 23)),
            )
            actual = pa.concat_tables(batches).select(["query_id", "chunk_id", "score"])
            assert list(zip(*actual.to_pydict().values())) == expected


def test_memory_per_hit_is_bounded_with_large_k_and_long_ids():
    rng = np.random.default_rng(0)
    rules = RankingSpec(50, same=())
    vectors = dense_column(rng.normal(size=(20_000, 8)))
    questions = pa.table({"query_id": np.arange(20_000), "embedding": vectors})
    keys = [f"{n:0200d}" for n in range(1200)]
    entries = pa.table(
        {"chunk_id": keys, "embedding": vectors[:1200], "fingerprint": range(1200)}
    )
    blocks = (entries.slice(start, 400) for start in range(0, 1200, 400))
    tracemalloc.start()
    try:
        batches = BlockTopK(rules, dense_cosine).sweep(questions, blocks)
        counts, sizes = zip(*((batch.num_rows, batch.nbytes) for batch in batches))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(counts) == 20_000 * 50
    assert peak + max(sizes) < 50 * sum(counts)
