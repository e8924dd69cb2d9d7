"""Streaming question answering and request validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from passagework.functions.times import utc_day
from passagework.operators.requests import rejected, validate_requests
from passagework.search.answerer import (
    Answerer,
    VectorAnswerer,
    distinct_passage_sources,
)
from passagework.sources.tables import KeyedTable, Table
from passagework.streaming.batches import MicroBatch, StreamConfig

_ANSWER_COLUMNS_DDL = "result string, error string, sources array<string>"
_COUNT_SCHEMA = (
    "day date, client_id bigint, requests bigint, rejected bigint, questions bigint"
)


def start_answering(
    questions: DataFrame,
    answerer: Answerer | VectorAnswerer,
    answers: Table,
    quarantine: Table,
    stream_config: StreamConfig,
) -> StreamingQuery:
    """Append each question with its `result`, `error` and `sources` to `answers`.

    Questions with a null `query` are written to `quarantine` instead. Configure the answerer with
    a cell index to avoid a full scan of the vectors in every batch.
    """
    answers.create(
        StructType([*questions.schema, *StructType.fromDDL(_ANSWER_COLUMNS_DDL)])
    )
    quarantine.create(questions.schema)

    def answer_batch(batch: MicroBatch) -> None:
        batch.append_once(quarantine, batch.rows.where(F.col("query").isNull()))
        if not batch.is_in(answers):
            answered = answerer.answer(
                batch.rows, distinct_passage_sources().alias("sources")
            )
            answers.append(answered, **batch.stamp)

    return stream_config.start(questions, answer_batch)


class RequestMonitor:
    """Maintains request `counts` per UTC day and client, and a `quarantine` of invalid requests."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.counts = KeyedTable(spark, f"{path}/counts", "day", "client_id")
        self.quarantine = Table(spark, f"{path}/quarantine")

    def start(self, requests: DataFrame, stream_config: StreamConfig) -> StreamingQuery:
        """Count each `request_id` exactly once, even if it arrives late or is duplicated."""
        validated = validate_requests(requests)
        self.counts.create(_COUNT_SCHEMA)
        self.quarantine.create(rejected(validated).schema)
        return stream_config.start(validated, self._record)

    def _record(self, batch: MicroBatch) -> None:
        batch.append_once(self.quarantine, rejected(batch.rows))
        if batch.is_in(self.counts):
            return
        increments = batch.rows.select(
            utc_day("received_at").alias("day"),
            "client_id",
            F.lit(1).alias("requests"),
            F.col("error").isNotNull().cast("int").alias("rejected"),
            F.zeroifnull(F.array_size("queries")).alias("questions"),
        )
        existing_counts = self.counts.read().join(
            increments.select("day").distinct(), "day", "left_semi"
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("requests", "rejected", "questions")
        ]
        updated_counts = (
            existing_counts.unionByName(increments)
            .groupBy(self.counts.key)
            .agg(*sum_exprs)
        )
        self.counts.merge(updated_counts, **batch.stamp)
