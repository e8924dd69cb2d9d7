"""Queries for chat history, question analytics and endpoint latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passagework.jobs.chat_history import ChatHistory
from passagework.operators import chat, endpoint_usage
from passagework.plans.common import get_or_build_corpus_index
from passagework.search.answerer import Answerer
from passagework.sources.datasets import Dataset
from passagework.sources.workspace import resolve_work_dir


def chat_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append logged messages and replies to the saved chat histories, applying clear events."""
    data = Dataset(spark, data_dir)
    history = ChatHistory(spark, f"{resolve_work_dir(spark, work_dir)}/history")
    history.start_from(data.table("chat_turns"))
    history.record_replies(data.table("chat_events", spread=True))
    return history.read()


def answer_chat_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild chat histories with answers generated from the corpus instead of logged replies."""
    data = Dataset(spark, data_dir)
    output_dir = resolve_work_dir(spark, work_dir)
    history = ChatHistory(spark, f"{output_dir}/answered_history")
    history.answer_messages(
        data.table("chat_events"), Answerer(get_or_build_corpus_index(data, output_dir))
    )
    return history.read()


def frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top six typed questions, as candidates for the example buttons."""
    return chat.get_weekly_top_questions(Dataset(spark, data_dir).table("chat_events"))


def refused_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions the assistant could not answer, which indicate gaps in the corpus."""
    return chat.get_refused_questions(
        Dataset(spark, data_dir).table("chat_events", spread=True)
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency statistics for cold-start and warm endpoint calls."""
    return endpoint_usage.compute_cold_start_stats(
        Dataset(spark, data_dir).table("chat_events")
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per day."""
    return endpoint_usage.compute_latency_percentiles(
        Dataset(spark, data_dir).table("chat_events")
    )


def daily_distinct_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily calls and approximate distinct questions to estimate answer cache savings."""
    return endpoint_usage.estimate_daily_distinct_usage(
        Dataset(spark, data_dir).table("chat_events")
    )
