"""Monitor the answering endpoint using the chat event stream.

Late events are always counted, so there is no watermark and every call's ID is kept in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from passagework.operators.chat import is_call
from passagework.operators.endpoint_usage import (
    aggregate_activity_buckets,
    compute_hourly_health,
)
from passagework.sources.tables import KeyedTable
from passagework.streaming.batches import StreamConfig


def start_hourly_health(
    events_df: DataFrame, health_table: KeyedTable, stream_config: StreamConfig
) -> StreamingQuery:
    """Upsert traffic, failure and latency metrics into a table keyed by `hour_start`."""
    return stream_config.start_upserts(
        compute_hourly_health(_deduplicate_calls(events_df)), health_table
    )


def start_activity_buckets(
    events_df: DataFrame, buckets_table: KeyedTable, stream_config: StreamConfig
) -> StreamingQuery:
    """Upsert activity buckets, the input to `sessionize_activity`, into a table keyed by `slot`.

    Storing buckets instead of sessions lets a late call merge two sessions without a retraction.
    """
    return stream_config.start_upserts(
        aggregate_activity_buckets(_deduplicate_calls(events_df)), buckets_table
    )


def _deduplicate_calls(events_df: DataFrame) -> DataFrame:
    calls_df = events_df.where(is_call()).select(
        "event_id", "sent_at", "status", "latency_ms"
    )
    return calls_df.dropDuplicates(["event_id"])
