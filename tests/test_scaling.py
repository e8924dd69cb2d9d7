"""Tests for skew handling, connected components convergence and query plans for large tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from passagework.functions.vectors import is_nonzero_vector
from passagework.operators import relational
from passagework.operators.components import connected_components
from passagework.operators.ordered_groups import RangePartitionedGroups
from passagework.plans import chunk_table, ingestion
from passagework.search.blocks import BlockJoinSpec
from passagework.search.exact import nearest
from passagework.search.ranking import RankingSpec
from passagework.search.scorers import dense_cosine
from passagework.session import get_task_slots
from passagework.sources.datasets import Dataset
from passagework.sources.tables import Table
from tests.comparing import collect_sorted_rows


@pytest.fixture
def skewed(spark, configure):
    """Return 9000 rows, a third of them with key 0, with AQE and auto-broadcast joins disabled."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id div 6 + 1) AS key")


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    salted_df = relational.salted_lookup_join(skewed, lookup_df, "key", ["id"])
    unsalted_df = skewed.join(lookup_df, "key", "left")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert (
        get_largest_partition_fraction(salted_df)
        < 0.25
        < 1 / 3
        < get_largest_partition_fraction(unsalted_df)
    )


@pytest.mark.parametrize("row_bytes, is_small", [(32, True), (1 << 20, False)])
def test_lookup_is_broadcast_when_small_and_salted_otherwise(
    spark, skewed, capsys, row_bytes, is_small
):
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    joined_df = relational.LookupTable(lookup_df, "key", row_bytes).join(
        skewed.repartition(8), ["id"], "left"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", "left")
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df, capsys)) == is_small
    assert get_largest_partition_fraction(joined_df) < 0.25


def test_window_spreads_skewed_group_across_partitions(skewed):
    windowed_df = (
        RangePartitionedGroups.of(skewed, "key", ["id"])
        .with_total_before("total", F.col("id"))
        .with_previous("previous", "id")
        .with_next("next", "id")
        .rows()
    )
    over_clause = "OVER (PARTITION BY key ORDER BY id)"
    expected_df = skewed.selectExpr(
        "id",
        f"sum(id) {over_clause} - id",
        f"lag(id) {over_clause}",
        f"lead(id) {over_clause}",
    )
    assert collect_sorted_rows(
        windowed_df, "id", "total", "previous", "next"
    ) == collect_sorted_rows(expected_df)
    assert (
        get_largest_partition_fraction(windowed_df.where("next IS NULL OR next > id"))
        < 0.25
    )


def test_prefilter_pushes_down_few_keys_and_is_skipped_over_broadcast_limit(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 50)
    df = Table(spark, str(tmp_path)).load_once(spark.range(99)).read()
    few_keys_df, at_limit_df, over_limit_df = (
        relational.prefilter_by_keys(df, spark.range(num_keys), "id")
        for num_keys in (2, 50, 51)
    )
    assert "PushedFilters: [In(id, [0,1])]" in get_query_plan(few_keys_df, capsys)
    assert (few_keys_df.count(), at_limit_df.count()) == (2, 50)
    assert over_limit_df is df


@pytest.mark.parametrize("links_at_once", [20, 10_000])
def test_connected_components_handles_chain_and_star_graphs(
    spark, as_if_large, configure, links_at_once
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    node_ids = np.random.default_rng(0).permutation(400).tolist()
    chain = node_ids[:60]
    star = node_ids[60:398]
    pair = node_ids[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        pair,
        pair,
    ]
    edges_df = spark.createDataFrame(
        [(max(e), min(e)) for e in edges], "node long, parent long"
    )
    expected = [
        (n, min(component))
        for component in (chain, star, pair)
        for n in component
        if n != min(component)
    ]
    assert collect_sorted_rows(connected_components(edges_df, links_at_once)) == sorted(
        expected
    )


def test_chunking_avoids_python_udfs_and_splits_words_once(spark, sample_dir, capsys):
    plan = get_query_plan(ingestion.chunk_text_column(spark, sample_dir), capsys)
    assert "Python" not in plan
    assert plan.count("translate(") == 1


def test_preview_avoids_global_sort(spark, sample_dir, capsys):
    plan = get_query_plan(chunk_table.preview_recent_chunks(spark, sample_dir), capsys)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_multiple_question_blocks_do_not_repartition_index(
    spark, sample_dir, configure
):
    dataset = Dataset(spark, sample_dir)
    ranking = RankingSpec()
    tables = dataset.table("questions"), dataset.table("chunk_vectors")
    questions_df, entries_df = (
        table.where(is_nonzero_vector("embedding")) for table in tables
    )
    single_block_hits = collect_sorted_rows(nearest(questions_df, entries_df, ranking))
    configure(
        {
            "spark.passagework.blockRows": "8",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    join_inputs = questions_df.select(ranking.question_columns), entries_df.select(
        ranking.entry_columns
    )
    candidates_df = ranking.comparison(*join_inputs, dense_cosine).between(
        *join_inputs, F.lit(1)
    )
    # The index has one partition. If it were split or replicated, each part would emit its own top k.
    assert candidates_df.count() == len(single_block_hits)
    assert collect_sorted_rows(ranking.best(candidates_df)) == single_block_hits


def test_identical_questions_are_deduplicated_before_search(
    spark, configure, monkeypatch
):
    def make_vectors_df(count, id_expr, slope_expr):
        embedding_expr = f"cast(array(1, {slope_expr}) AS array<float>) AS embedding"
        return spark.range(count).selectExpr(
            id_expr, embedding_expr, "string(id % 2) AS model_id"
        )

    questions_df = make_vectors_df(600, "id AS query_id", "id % 3")
    entries_df = make_vectors_df(20, "string(id) AS chunk_id", "id / 7")
    expected = collect_sorted_rows(nearest(questions_df, entries_df, RankingSpec()))
    calls = []
    original_in_scans = BlockJoinSpec.in_scans

    def spy_in_scans(join_spec, left, right, scans):
        calls.append((left.count(), scans))
        return original_in_scans(join_spec, left, right, scans)

    configure({"spark.passagework.blockRows": "8"})
    with monkeypatch.context() as patch:
        patch.setattr(BlockJoinSpec, "in_scans", spy_in_scans)
        hits_df = nearest(questions_df, entries_df, RankingSpec())
    assert calls == [(6, 1)]
    assert collect_sorted_rows(hits_df) == expected and len(expected) == 4 * 600


def test_candidate_count_scales_with_task_slots_not_index_partitions(spark):
    task_slots = get_task_slots(spark)
    ranking = RankingSpec(same=())
    embedding_expr = "cast(array(1, id) AS array<float>) AS embedding"
    questions_df = spark.range(5).selectExpr("id AS query_id", embedding_expr)
    ids_df = spark.range(30 * task_slots, numPartitions=3 * task_slots)
    join_inputs = questions_df, ids_df.selectExpr(
        "id AS chunk_id", embedding_expr
    ).select(ranking.entry_columns)
    candidates_df = ranking.comparison(*join_inputs, dense_cosine).between(
        *join_inputs, F.lit(1)
    )
    assert candidates_df.count() == 5 * ranking.k * task_slots
