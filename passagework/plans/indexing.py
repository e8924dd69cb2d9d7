"""Queries that build, sync and check the vector index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.evaluation.retrieval import compare_hits
from passagework.functions.vectors import dot
from passagework.jobs.index_upkeep import repair
from passagework.models.embedders import (
    DEFAULT_EMBEDDER,
    Embedder,
    FoldedHashingEmbedder,
    HashingEmbedder,
)
from passagework.operators import index_health
from passagework.operators.embedding import clean_questions
from passagework.plans.common import (
    HOSTED_MODEL_ID,
    load_non_null_questions,
    get_or_build_corpus_index,
    slots,
)
from passagework.search.vector_index import VectorIndex
from passagework.sources.datasets import Dataset
from passagework.sources.tables import KeyedTable, Table
from passagework.sources.workspace import resolve_work_dir

HOSTED_EMBEDDER_STUB = FoldedHashingEmbedder(HOSTED_MODEL_ID)


def build_vector_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Embed the latest row for each chunk ID, write the index and return its entries."""
    index = get_or_build_corpus_index(
        Dataset(spark, data_dir), resolve_work_dir(spark, work_dir)
    )
    return index.entries().select(
        "chunk_id", "source", "content_hash", "model_id", slots()
    )


def sync_vector_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the index, embedding only new texts; return the action per key."""
    data = Dataset(spark, data_dir)
    index = get_or_build_corpus_index(data, resolve_work_dir(spark, work_dir))
    old_entries = index.entries()
    index.sync_feed(data.table("chunk_feed"))
    actions = classify_sync_actions(old_entries, index.entries())
    return actions.select("chunk_id", "action", "content_hash", slots())


def switch_embedding_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Re-embed the index with twice the hash buckets; compare each question's old and new hits."""
    data = Dataset(spark, data_dir)
    questions = load_non_null_questions(data)
    work_path = resolve_work_dir(spark, work_dir)
    new_index = VectorIndex(spark, f"{work_path}/index", HashingEmbedder(2048))
    old_hits = Table(spark, f"{work_path}/hits_before_switch")
    if new_index.table.properties.get("model_id") != new_index.embedder.model_id:
        old_index = get_or_build_corpus_index(data, work_path)
        old_hits.overwrite(old_index.search(questions))
        old_index.switch_model(new_index.embedder)
    return compare_hits(questions, old_hits.read(), new_index.search(questions))


def embed_questions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Trim and embed the non-blank questions.

    If `work_dir` already contains an index, `embedder` must match the one that built it.
    """
    index = VectorIndex(
        spark, f"{resolve_work_dir(spark, work_dir)}/index", embedder
    ).create()
    questions = clean_questions(
        Dataset(spark, data_dir).table("questions", spread=True)
    )
    return index.embed_questions(questions).select(
        "query_id", "query", "model_id", slots()
    )


def index_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported index's up-to-date, missing, stale and orphaned keys per folder."""
    data = Dataset(spark, data_dir)
    chunks = data.table("doc_chunks")
    entries = data.table("chunk_vectors")
    return index_health.summarize_index_status(chunks, entries, HOSTED_MODEL_ID)


def reconcile_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a repair plan for the exported index that minimizes model calls.

    Writes the plan and a separate table of the distinct texts that still need embedding.
    """
    data = Dataset(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    chunks = data.table("doc_chunks")
    repairs = Table(spark, f"{work_path}/repairs")
    repairs.replace(
        index_health.plan_repairs(chunks, data.table("chunk_vectors"), HOSTED_MODEL_ID)
    )
    texts = index_health.texts_to_embed(repairs.read(), chunks)
    Table(spark, f"{work_path}/texts_to_embed").replace(texts)
    return repairs.read()


def repair_index(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    embedder: Embedder = HOSTED_EMBEDDER_STUB,
) -> DataFrame:
    """Load the exported index into a table, repair it until it is online and return its entries.

    `action` is 'reuse' or 'embed' for entries written by this run, and 'kept' otherwise.
    `checksum` is the sum of the stored vector's elements, weighted by their 1-based position.
    """
    data = Dataset(spark, data_dir)
    index = KeyedTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/index", "chunk_id", large=True
    )
    if not index.exists():
        index.overwrite(data.table("chunk_vectors"), model_id=HOSTED_MODEL_ID)
    actions = repair(index, data.table("doc_chunks"), embedder).select(
        "chunk_id", "action"
    )
    checksum = dot("embedding", F.sequence(F.lit(1), F.size("embedding"))).alias(
        "checksum"
    )
    entries = index.read().join(actions, "chunk_id", "left").fillna("kept", "action")
    return entries.select(
        "chunk_id", "action", "source", "content_hash", "model_id", checksum
    )


def index_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per day, the lag between ingesting a chunk and syncing it to the exported index."""
    data = Dataset(spark, data_dir)
    return index_health.compute_sync_lag(
        data.table("doc_chunks"), data.table("chunk_vectors")
    )


def classify_sync_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the post-sync entries and deleted keys, each labeled with its sync `action`."""
    old_hash = F.col("old_hash")
    new_hash = F.col("content_hash")
    action = (
        F.when(old_hash.isNull(), "inserted")
        .when(new_hash.isNull(), "deleted")
        .when(old_hash != new_hash, "updated")
        .otherwise("kept")
    )
    old_entries = before.select("chunk_id", new_hash.alias("old_hash"))
    return old_entries.join(after, "chunk_id", "full").withColumn("action", action)
