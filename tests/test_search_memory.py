"""Tests for the per-task memory overhead of a search, excluding its input blocks."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from passagework.models.matrices import dense_column, unit_rows
from passagework.search import top_k
from passagework.search.blocks import BlockJoinSpec
from passagework.search.ranking import RankingSpec
from passagework.search.scorers import dense_cosine


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_scores_below_threshold_are_not_retained():
    kernel = top_k.BlockTopK(RankingSpec(16), dense_cosine)
    approx_scores = np.zeros((128, 2048), np.float32)
    score_tiles = ((np.arange(128), 0, approx_scores) for _ in range(500))
    candidates = kernel._screen(
        score_tiles, pa.table({}), [], np.ones(128), np.zeros(128)
    )
    assert (
        measure_peak_memory(lambda: list(top_k._coalesce_arrays(candidates)))
        < approx_scores.size / 4
    )


def test_nan_vector_does_not_displace_valid_hits():
    embeddings = dense_column(np.array([[np.nan, 1], *([1, n] for n in range(20))]))
    entries = pa.table(
        {"chunk_id": range(21), "embedding": embeddings, "fingerprint": range(21)}
    )
    questions = pa.table({"query_id": [0], "embedding": embeddings[1:2]})
    hits = top_k.BlockTopK(RankingSpec(2, same=()), dense_cosine)(questions, entries)
    assert hits["chunk_id"].to_pylist() == [1, 2]


def test_split_by_multiple_filter_columns_copies_questions_once():
    row_ids = np.arange(20_000)
    embeddings = dense_column(np.ones((len(row_ids), 64)))
    questions = pa.table(
        {"embedding": embeddings, "model_id": row_ids < 10, "folder": row_ids % 7}
    )
    baseline_bytes = pa.total_allocated_bytes()
    groups = []
    peak_bytes = 0
    for question_group, _ in top_k.split_by_filter(
        questions, questions[:20], ["model_id", "folder"]
    ):
        groups.append(question_group)
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
    assert len(groups) == 14 and sum(map(len, groups)) == len(row_ids)
    assert peak_bytes < 1.5 * questions.nbytes


def test_tasks_receive_block_as_single_arrow_chunk(spark):
    def count_arrow_chunks(left, right):
        return pa.table({"pieces": [left["id"].num_chunks], "rows": [left.num_rows]})

    join_spec = BlockJoinSpec(
        count_arrow_chunks, "pieces bigint, rows bigint", ["id"], ["id"]
    )
    join_inputs = spark.range(40, numPartitions=4), spark.range(1, numPartitions=1)
    assert join_spec.between(*join_inputs, F.lit(8)).collect() == [(1, 40)]


def test_float32_normalization_avoids_float64_copy():
    matrix = np.random.default_rng(0).normal(size=(20_000, 64)).astype(np.float32)
    assert (
        measure_peak_memory(lambda: unit_rows(matrix, np.float32)) < 1.5 * matrix.nbytes
    )
    assert np.array_equal(
        unit_rows(matrix, np.float32), unit_rows(matrix).astype(np.float32)
    )


def test_memory_per_cell_probe_is_bounded():
    cells = pa.array(range(100), pa.int32())
    probed_cells = pa.array([range(100)] * 5000, pa.list_(pa.int32()))
    assert (
        measure_peak_memory(
            lambda: sum(1 for _ in top_k._iter_matching_pairs(probed_cells, cells))
        )
        < 12 * 100 * 5000
    )
