"""Tests for vector index builds and syncs, and maintenance of the source chunk tables."""

import pytest
from pyspark.errors import PythonException

from passagework.jobs.application import Application
from passagework.jobs.chunk_maintenance import compact, merge_feed, upsert_files
from passagework.jobs.index_upkeep import (
    StaleIndexError,
    get_index_state,
    repair,
    wait_until_online,
)
from passagework.models.embedders import HashingEmbedder
from passagework.operators.chunk_table import get_latest_chunks
from passagework.plans.indexing import reconcile_index
from passagework.search.cell_index import IVFIndex
from passagework.search.single import SingleSearch
from passagework.search.vector_index import BuildReport, ModelMismatchError, VectorIndex
from passagework.sources.datasets import SCHEMAS
from passagework.sources.tables import KeyedTable, Table
from tests.comparing import collect_sorted_rows
from tests.doubles import (
    CountingEmbedder,
    at,
    make_chunks_df,
    make_change_feed_df,
    make_questions_df,
    fail_after_write,
)


@pytest.fixture
def chunks(spark):
    return make_chunks_df(
        spark,
        ("a", 0, "old", 0),
        ("a", 1, "tail", 0),
        ("a", 0, "apple", 1),
        ("b", 0, "bread", 0),
    )


@pytest.fixture
def index(spark, tmp_path):
    return VectorIndex(spark, str(tmp_path / "index"), CountingEmbedder(spark))


def get_content_by_chunk_id(df):
    return dict(collect_sorted_rows(df, "chunk_id", "content"))


def test_build_reports_duplicate_keys_and_skips_existing_index(index, chunks):
    renamed_df = chunks.withColumnsRenamed({"chunk_id": "id", "content": "body"})
    assert index.build(renamed_df, key="id", text="body") == BuildReport(
        entries=3, repeated_keys=1
    )
    assert index.build(chunks.limit(1)) is None
    assert index.embedder.take_count() == 3
    assert get_content_by_chunk_id(index.entries()) == {
        "a::0": "apple",
        "a::1": "tail",
        "b::0": "bread",
    }


def test_sync_feed_embeds_only_changed_texts_and_is_idempotent(spark, index, chunks):
    index.build(chunks)
    index.embedder.take_count()
    feed_df = make_change_feed_df(
        spark,
        ("a", "overtaken", "update", 1),
        ("a", "apple", "update", 2),
        ("b", "bread", "delete", 1),
        ("c", "cheese", "update", 2),
    )
    index.sync_feed(feed_df)
    synced_version = index.table.latest()
    index.sync_feed(feed_df)
    assert index.table.latest() == synced_version
    assert synced_version.properties["commit_version"] == 2
    assert index.embedder.take_count() == 1
    assert collect_sorted_rows(
        index.search(make_questions_df(spark, "bread")), "chunk_id"
    ) == [
        ("a::0",),
        ("a::1",),
        ("c::0",),
    ]


def test_failed_sync_leaves_index_searchable(spark, index, chunks):
    index.build(chunks)
    with pytest.raises(PythonException):
        index.sync_feed(
            make_change_feed_df(
                spark, ("b", "bread", "delete", 1), ("c", "poison", "insert", 1)
            )
        )
    hits_df = SingleSearch(index, chunks).search(
        "Bread?", ["chunk_id", "content"], num_results=1
    )
    assert collect_sorted_rows(hits_df) == [(1, "b::0", "bread", 1.0)]
    assert "commit_version" not in index.table.properties


def test_sync_from_compacted_table_deletes_stale_chunks_without_reembedding(
    spark, index, chunks, tmp_path
):
    chunk_table = Table(spark, str(tmp_path / "chunks")).load_once(chunks)
    index.follow(chunk_table)
    index.embedder.take_count()
    compact(chunk_table)
    index.follow(chunk_table)
    assert get_content_by_chunk_id(index.entries()) == {
        "a::0": "apple",
        "b::0": "bread",
    }
    assert index.embedder.take_count() == 0


def test_index_rejects_mismatched_embedding_model(spark, index, chunks):
    index.build(chunks)
    migrated_index = index.switch_model(HashingEmbedder(64))
    assert set(collect_sorted_rows(migrated_index.entries(), "model_id")) == {
        ("hash-64",)
    }
    with pytest.raises(ModelMismatchError):
        index.embed_questions(make_questions_df(spark, "bread"))
    for write_op in (index.build, index.sync, index.add_chunks):
        with pytest.raises(ModelMismatchError):
            write_op(chunks)


@pytest.mark.parametrize("batches", [1, 3])
def test_merge_feed_result_is_independent_of_batching_and_replays(
    spark, tmp_path, batches
):
    chunk_table = KeyedTable(spark, str(tmp_path), "chunk_id")
    feed_df = make_change_feed_df(
        spark,
        ("a", "first", "insert", 1),
        ("a", "first", "delete", 2),
        ("a", "restored", "insert", 5),
        ("b", "brief", "insert", 1),
        ("b", "brief", "delete", 4),
    )
    merge_feed(chunk_table, feed_df, batches)
    merge_feed(chunk_table, feed_df.where("commit_version < 3"))
    assert get_content_by_chunk_id(chunk_table.read()) == {"a::0": "restored"}
    assert chunk_table.latest().number == batches


def test_upserted_files_are_indexed_after_interrupt_and_retry(
    spark, index, tmp_path, monkeypatch
):
    existing_df = make_chunks_df(
        spark, ("a", 0, "apple", 0), ("a", 1, "tail", 0), ("b", 0, "bread", 0)
    )
    chunk_table = KeyedTable(spark, str(tmp_path / "chunks"), "chunk_id").load_once(
        existing_df
    )
    feed_table = Table(spark, str(tmp_path / "feed"))
    files_df = spark.createDataFrame(
        [("a", at(1), 7, b"apricot")], SCHEMAS["raw_files"]
    )
    index.build(existing_df)
    fail_after_write(monkeypatch)
    with pytest.raises(InterruptedError):
        upsert_files(files_df, chunk_table, feed_table)
    upsert_files(files_df, chunk_table, feed_table)
    index.sync_feed(feed_table.read())
    changes = collect_sorted_rows(feed_table.read(), "chunk_id", "change_type")
    assert changes == [("a::0", "update"), ("a::1", "delete")]
    assert get_content_by_chunk_id(chunk_table.read()) == {
        "a::0": "apricot",
        "b::0": "bread",
    }
    assert get_content_by_chunk_id(index.entries()) == get_content_by_chunk_id(
        chunk_table.read()
    )


def test_reconcile_index_deduplicates_texts_to_embed(spark, sample_dir, tmp_path):
    embed_actions_df = reconcile_index(spark, sample_dir, str(tmp_path)).where(
        "action = 'embed'"
    )
    texts_df = Table(spark, f"{tmp_path}/texts_to_embed").read()
    hashes = collect_sorted_rows(texts_df.selectExpr("sha2(content, 256)"))
    assert (
        hashes
        == sorted(set(collect_sorted_rows(embed_actions_df, "content_hash")))
        != []
    )


def test_ivf_index_stays_in_sync_with_dense_index(spark, chunks, tmp_path):
    def make_dense_embedder(dim):
        embedder = HashingEmbedder(dim)
        embedder.sparse = False
        return embedder

    index = VectorIndex(spark, str(tmp_path / "index"), make_dense_embedder(16))
    ivf_index = IVFIndex(spark, str(tmp_path / "cells"))
    feed_df = make_change_feed_df(
        spark, ("a", "apricot", "update", 1), ("b", "bread", "delete", 1)
    )
    write_ops = [
        index.create,
        lambda: index.add_chunks(chunks),
        lambda: index.sync_feed(feed_df),
        lambda: index.switch_model(make_dense_embedder(8)),
    ]
    columns = ["chunk_id", "model_id", "embedding"]
    for write_op in write_ops:
        write_op()
        ivf_index.follow(index.table)
        assert collect_sorted_rows(
            ivf_index.entries(), *columns
        ) == collect_sorted_rows(index.table.read(), *columns)


def test_failed_state_persists_across_sessions_until_sync_succeeds(
    spark, index, chunks
):
    def load_state():
        return get_index_state(chunks, VectorIndex(spark, index.table.path))

    with pytest.raises(StaleIndexError, match="UNKNOWN"):
        wait_until_online(load_state, timeout=0)
    index.build(chunks)
    with pytest.raises(PythonException):
        index.add_chunks(make_chunks_df(spark, ("c", 0, "poison", 0)))
    with pytest.raises(StaleIndexError, match="FAILED.*the embedder is down"):
        wait_until_online(load_state, timeout=3600)
    index.sync(chunks)
    assert wait_until_online(load_state, timeout=0).indexed == 3


def test_repair_embeds_each_missing_text_once_and_is_idempotent(spark, index, chunks):
    index.build(chunks)
    index.embedder.take_count()
    text_by_source = {"a": "bread", "c": "new", "d": "new"}
    updated_df = make_chunks_df(
        spark, *((source, 0, text, 2) for source, text in text_by_source.items())
    )
    with pytest.raises(ModelMismatchError):
        repair(index.table, updated_df, HashingEmbedder(64))
    with pytest.raises(PythonException):
        repair(
            index.table, make_chunks_df(spark, ("a", 0, "poison", 2)), index.embedder
        )
    repair_plans = [
        collect_sorted_rows(repair(index.table, updated_df, index.embedder), "action")
        for _ in "12"
    ]
    assert repair_plans == [
        [("delete",), ("delete",), ("embed",), ("embed",), ("reuse",)],
        [],
    ]
    assert (index.embedder.take_count(), index.table.version) == (1, 2)


def test_sync_updates_posting_lists_without_rewriting_index(
    spark, chunks, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_MERGES", 1)
    app = Application(
        spark, str(tmp_path), embedder=CountingEmbedder(spark), approximate=True
    )
    for batch_df in (
        chunks,
        *(make_chunks_df(spark, ("b", 0, f"rye {n}", n)) for n in (2, 3)),
    ):
        app.chunks.append(batch_df)
        app.sync()
    assert len(app.index.table.latest().merged) == 2
    app.compact()
    assert (len(app.index.table.latest().parts), app.index.embedder.take_count()) == (
        1,
        5,
    )
    hits_df = app.single_search().search(
        "bread rye", ["content", "chunk_index", "content"], 2
    )
    assert collect_sorted_rows(hits_df) == [
        (1, "b::0", "rye 3", "0", 0.5),
        (2, "a::0", "apple", "0", 0.0),
    ]
    assert app.single_search().search("?").collect() == []
    with pytest.raises(ValueError, match="no column embedding"):
        app.single_search().search("rye", ["embedding"])
