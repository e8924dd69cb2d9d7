"""Streaming queries that process all available input and return the resulting state.

Rerunning with the same `work_dir` resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.formatting import join_lines
from passagework.operators.endpoint_usage import sessionize_activity
from passagework.plans.common import get_or_build_corpus_index, slots
from passagework.search.answerer import Answerer
from passagework.search.vector_index import VectorIndex
from passagework.sources.datasets import Dataset
from passagework.sources.tables import KeyedTable, Table
from passagework.sources.workspace import resolve_work_dir
from passagework.streaming import endpoint, indexing, serving
from passagework.streaming.batches import StreamConfig
from passagework.streaming.conversations import ConversationStateStore


def sync_continuous(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream chunks into an index, keeping the latest row per key regardless of arrival order."""
    root = resolve_work_dir(spark, work_dir)
    chunks = Dataset(spark, data_dir).stream("doc_chunks")
    index = VectorIndex(spark, f"{root}/index")
    indexing.start_chunk_sync(
        chunks, index, StreamConfig(f"{root}/chunk_sync")
    ).awaitTermination()
    return index.entries().select("chunk_id", "ingested_at", "content_hash", slots())


def sync_feed_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to an index and return the latest change per key, including deletes."""
    root = resolve_work_dir(spark, work_dir)
    feed = Dataset(spark, data_dir).stream("chunk_feed")
    index = VectorIndex(spark, f"{root}/index")
    indexing.start_feed_sync(
        feed, index, StreamConfig(f"{root}/feed_sync")
    ).awaitTermination()
    latest_changes = index.table.read_with_deleted()
    return latest_changes.select(
        "chunk_id", "commit_version", "deleted", "content_hash", slots()
    )


def answer_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Answer questions as they arrive and quarantine those without query text."""
    dataset = Dataset(spark, data_dir)
    root = resolve_work_dir(spark, work_dir)
    answers_table = Table(spark, f"{root}/streamed_answers")
    serving.start_answering(
        dataset.stream("questions").select("query_id", "query", "asked_at"),
        Answerer(get_or_build_corpus_index(dataset, root)),
        answers_table,
        Table(spark, f"{root}/questions_without_text"),
        StreamConfig(f"{root}/answering"),
    ).awaitTermination()
    sources = join_lines(F.col("sources")).alias("sources")
    return answers_table.read().select("query_id", "asked_at", "result", sources)


def standing_questions_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the top four hits for each saved question as index entries arrive."""
    dataset = Dataset(spark, data_dir)
    root = resolve_work_dir(spark, work_dir)
    entries = dataset.stream("chunk_vectors", spread=True)
    hits_table = Table(spark, f"{root}/standing_hits")
    indexing.start_continuous_queries(
        entries,
        dataset.table("questions"),
        hits_table,
        StreamConfig(f"{root}/standing_search"),
    ).awaitTermination()
    return hits_table.read()


def chat_history_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each conversation's clear count and its state since the last clear.

    The state consists of the turn count, start time and last message.
    """
    root = resolve_work_dir(spark, work_dir)
    state_store = ConversationStateStore(spark, f"{root}/conversations")
    events = Dataset(spark, data_dir).stream("chat_events")
    state_store.start(
        events, StreamConfig(f"{root}/conversation_updates")
    ).awaitTermination()
    return state_store.read()


def request_rejects_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count requests, rejected requests and questions per day and client application."""
    root = resolve_work_dir(spark, work_dir)
    monitor = serving.RequestMonitor(spark, f"{root}/requests")
    requests = Dataset(spark, data_dir).stream("api_requests")
    monitor.start(requests, StreamConfig(f"{root}/validation")).awaitTermination()
    return monitor.counts.read()


def endpoint_health_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate endpoint calls, failures and latency by hour."""
    root = resolve_work_dir(spark, work_dir)
    metrics = KeyedTable(spark, f"{root}/endpoint_hours", "hour_start")
    events = Dataset(spark, data_dir).stream("chat_events")
    endpoint.start_hourly_health(
        events, metrics, StreamConfig(f"{root}/health")
    ).awaitTermination()
    return metrics.read()


def endpoint_busy_periods_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize endpoint calls into billable periods, split at idle gaps over 30 minutes."""
    root = resolve_work_dir(spark, work_dir)
    activity_table = KeyedTable(spark, f"{root}/endpoint_slots", "slot")
    events = Dataset(spark, data_dir).stream("chat_events")
    stream_config = StreamConfig(f"{root}/activity")
    endpoint.start_activity_buckets(
        events, activity_table, stream_config
    ).awaitTermination()
    return sessionize_activity(activity_table.read())
