"""Streaming updates to the vector index and to the results of continuous queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagework.search.exact import nearest
from passagework.search.ranking import DEFAULT_K, RankingSpec
from passagework.search.vector_index import VectorIndex
from passagework.sources.tables import Table
from passagework.streaming.batches import MicroBatch, StreamConfig


def start_chunk_sync(
    chunks: DataFrame, index: VectorIndex, stream_config: StreamConfig
) -> StreamingQuery:
    """Index a stream of chunk rows. Stale and duplicate rows have no effect."""
    index.create()
    return stream_config.start(chunks, lambda batch: index.add_chunks(batch.rows))


def start_feed_sync(
    change_feed: DataFrame, index: VectorIndex, stream_config: StreamConfig
) -> StreamingQuery:
    """Apply a change feed to the index, tolerating out-of-order and duplicate rows."""
    index.create()
    return stream_config.start(
        change_feed, lambda batch: index.apply_changes(batch.rows)
    )


def start_continuous_queries(
    entries: DataFrame,
    questions: DataFrame,
    hits: Table,
    stream_config: StreamConfig,
    k: int = DEFAULT_K,
) -> StreamingQuery:
    """Maintain the top-k `hits` for a static set of questions as new index entries arrive.

    Each micro-batch searches only its own entries, then re-ranks the results with the stored hits.
    """
    ranking = RankingSpec(k)
    hits.create("query_id bigint, rank int, chunk_id string, score double")

    def update_hits(batch: MicroBatch) -> None:
        candidates = hits.read().unionByName(nearest(questions, batch.rows, ranking))
        grouped = candidates.repartition("query_id").groupBy("query_id", "chunk_id")
        hits.replace(ranking.best(grouped.agg(F.max("score").alias("score"))))

    return stream_config.start(
        entries.select("chunk_id", "model_id", "embedding"), update_hits
    )
