"""Test that the per-question shuffle size of an IVF search does not grow with the index."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from passagework.models.matrices import dense_column
from passagework.search.cell_index import IVFIndex, _assign_to_cells
from passagework.search.exact import nearest
from passagework.search.grid import SHARD_BYTES, GridJoin
from passagework.search.ranking import RankingSpec
from passagework.session import get_task_slots
from tests.comparing import collect_sorted_rows


def test_question_replication_is_bounded_regardless_of_block_count(
    spark, configure, tmp_path
):
    vectors = dense_column(np.random.default_rng(0).normal(size=(3000, 8)))
    rows = pa.table({"chunk_id": np.arange(3000).astype(str), "embedding": vectors})
    entries = spark.createDataFrame(rows).selectExpr(
        "*", "chunk_id AS source", "'m' AS model_id"
    )
    questions = entries.where("chunk_id LIKE '%0'").withColumnRenamed(
        "chunk_id", "query_id"
    )
    exact = collect_sorted_rows(nearest(questions, entries, RankingSpec()))
    index = IVFIndex(spark, str(tmp_path), training_passes=1).build(entries)

    configure({"spark.passagework.blockRows": "32"})
    search = index.open(RankingSpec())
    routed = search.route(questions, F.lit(len(search.map.centres)))
    assert routed.agg(F.max(F.size("route"))).first()[0] <= max(
        get_task_slots(spark), 2
    )
    assert collect_sorted_rows(search.hits(routed)) == exact


def test_shard_count_grows_only_to_fit_memory_limit(spark):
    assert GridJoin.of(spark, 1000, 1000) == GridJoin.of(
        spark, SHARD_BYTES, SHARD_BYTES
    )
    assert GridJoin.of(spark, 1000, 500 * SHARD_BYTES).shards >= 500


def test_question_is_routed_once_for_all_probe_counts(spark, tmp_path):
    vectors = dense_column(np.random.default_rng(0).normal(size=(600, 8)))
    rows = pa.table({"chunk_id": np.arange(600).astype(str), "embedding": vectors})
    entries = spark.createDataFrame(rows).selectExpr(
        "*", "chunk_id AS source", "'m' AS model_id"
    )
    questions = entries.where("chunk_id LIKE '%0'").withColumnRenamed(
        "chunk_id", "query_id"
    )
    search = (
        IVFIndex(spark, str(tmp_path), training_passes=1)
        .build(entries)
        .open(RankingSpec())
    )

    routed = search.route_efforts(questions, [4, 20])
    assert routed.count() == 60
    scores = search.scores_by_effort(routed).collect()
    for effort, probes in enumerate([4, 20], 1):
        expected = search.hits(search.route(questions, F.lit(probes))).select(
            "query_id", "score"
        )
        actual = [(row.query_id, row.score) for row in scores if row.effort == effort]
        assert sorted(actual) == sorted(expected.collect())


def test_cell_assignments_are_staged_in_compressed_files(spark):
    entries = spark.range(5000, numPartitions=1).selectExpr(
        "concat(repeat('folder/', 30), id) AS chunk_id",
        "repeat('folder/', 30) AS source",
        "'m' AS model_id",
        "cast(array(1, id) AS array<float>) AS embedding",
    )
    files = _assign_to_cells(entries, np.eye(2)).inputFiles()
    assert (
        0
        < sum(Path(name.removeprefix("file:")).stat().st_size for name in files)
        < 5000 * 100
    )
