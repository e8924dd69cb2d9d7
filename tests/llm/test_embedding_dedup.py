"""Tests for HNSW search and embedding deduplication against brute-force cosine similarity."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from passagework.llm.embedding_dedup import EmbeddingDedup
from passagework.llm.hnsw import NO_NODE, Hnsw
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import find_connected_components

SCHEMA = "vec_id bigint, embedding array<float>, node string, kept string"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_near_duplicate_vectors(count, width=64):
    """Generate random vectors, near-threshold neighbors for 20% of them, and one dense cluster."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(count, width))
    neighbors = base[: count // 5] + 0.45 * rng.normal(size=(count // 5, width))
    cluster = base[-1] + 0.1 * rng.normal(size=(count // 10, width))
    return rng.permutation(np.vstack([base, neighbors, cluster])).astype(np.float32)


def table(spark, rows):
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)


def brute_force_dedup(vectors):
    normalized = units(vectors.astype(np.float64))
    adjacency = normalized @ normalized.T >= 0.9
    roots = find_connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def reference_beam_search(graph, query, beam_width):
    """Run a standard single-query HNSW beam search using a visited set."""
    best = [0]
    for layer in graph.layers:
        width, visited, expanded = (
            beam_width if layer is graph.layers[-1] else 1,
            {NO_NODE, *best},
            set(),
        )
        while frontier := [node for node in best if node not in expanded]:
            expanded.add(frontier[0])
            unvisited = set(layer[frontier[0]]) - visited
            visited |= unvisited
            best = sorted(
                [*best, *unvisited], key=lambda n: (-graph.vectors[n] @ query, n)
            )[:width]
    return best + [NO_NODE] * (beam_width - len(best))


@pytest.mark.parametrize("count, beam", [(1, 4), (9, 16), (900, 1), (900, 16)])
def test_batched_search_matches_single_query_search(count, beam):
    # These vectors give cosine similarities with no rounding error and many ties.
    vectors = np.random.default_rng(0).choice(
        np.float32([-0.125, 0.125]), (count + 60, 64)
    )
    graph = Hnsw.of(vectors[:count])
    queries = vectors[-70:]
    assert graph.nearest(queries, beam).tolist() == [
        reference_beam_search(graph, q, beam) for q in queries
    ]


def test_search_peak_memory_is_under_one_byte_per_query_node_pair():
    vectors = units(generate_near_duplicate_vectors(4000))
    graph, queries = Hnsw.of(vectors), vectors[:512]
    tracemalloc.start()
    try:
        graph.nearest(queries, 16)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(queries) * len(vectors)


def test_range_search_reaches_all_nodes_regardless_of_beam_width():
    vectors = units(generate_near_duplicate_vectors(700, width=8))
    query_indices, match_indices = Hnsw.of(vectors).within(
        vectors[:1], least=-2, beam=1
    )
    assert sorted(match_indices) == list(range(len(vectors)))


def test_audit_widens_beam_to_meet_target_recall():
    vectors = units(generate_near_duplicate_vectors(3000))
    graph = Hnsw.of(vectors)
    assert [len(layer) for layer in graph.layers] == [27, 325, 3900]
    low_recall_beam, high_recall_beam, impossible_recall_beam = (
        EmbeddingDedup(min_recall=recall, first_beam=1, max_beam=64).audited_beam(
            graph, vectors
        )
        for recall in (0.5, 0.99, 1.01)
    )
    assert low_recall_beam < high_recall_beam and impossible_recall_beam is None


def test_dedup_has_high_recall_and_no_false_positives(spark):
    vectors = generate_near_duplicate_vectors(4000)
    groups = collect_sorted_rows(
        EmbeddingDedup().groups(table(spark, enumerate(vectors.tolist())))
    )
    actual, expected = (np.array(rows) for rows in (groups, brute_force_dedup(vectors)))
    assert (actual[:, 1] <= expected[:, 1]).all() and (
        expected[actual[:, 2], 2] == expected[:, 2]
    ).all()
    for mask in (expected[:, 1] == 1, expected[:, 1] > 1):
        assert actual[mask, 1].sum() >= 0.97 * expected[mask, 1].sum() > 0


@pytest.mark.parametrize("max_beam", [0, 512])
def test_exact_duplicates_count_as_edges_and_invalid_vectors_are_singletons(
    spark, as_if_huge, max_beam
):
    vectors = generate_near_duplicate_vectors(90, width=6)
    vectors = np.vstack(
        [vectors, vectors[[3] * 60], vectors[[4]] * 1e30, vectors[[4]] * 1e-30]
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [1.0] * 5 + [None],
        [np.nan] * 6,
        [np.inf] * 6,
    ] * 2 + [[1.0]]
    rows = [*enumerate(vectors.tolist()), *enumerate(invalid_vectors, 1000)]
    dedup = EmbeddingDedup(shard_rows=30, max_beam=max_beam)
    groups = dedup.groups(table(spark, [*rows, rows[0], (1, None), (None, rows[0][1])]))
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in range(1000, 1000 + len(invalid_vectors))
    ]
    assert collect_sorted_rows(groups) == brute_force_dedup(vectors) + singletons


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_exact_duplicates_are_grouped_without_sorting_by_vector(
    spark, as_if_huge, monkeypatch, capsys, hashes_collide
):
    if hashes_collide:
        xxhash64 = F.xxhash64
        monkeypatch.setattr(
            F, "xxhash64", lambda *columns: F.pmod(xxhash64(*columns), F.lit(2))
        )
    vectors = [
        [0.0, 1.0],
        [-0.0, 1.0],
        [1.0, -0.0],
        [-1.0, 0.0],
        None,
        None,
        [0.0, 0.0],
    ]
    groups = EmbeddingDedup().groups(table(spark, enumerate(vectors)))
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(2, 7)]
    assert collect_sorted_rows(groups) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *singletons,
    ]
    groups.explain()
    sort_operators = [
        line for line in capsys.readouterr().out.splitlines() if "Sort [" in line
    ]
    assert sort_operators and not any("vector" in line for line in sort_operators)


def test_empty_input_returns_no_rows(spark):
    assert EmbeddingDedup().groups(table(spark, [])).collect() == []
