"""Concurrent streaming indexing and point-in-time question answering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagework.models.embedders import DEFAULT_EMBEDDER, Embedder
from passagework.operators.embedding import embed
from passagework.operators.generation import DEFAULT_GENERATION_CONFIG, Generation
from passagework.operators.passages import join_chunk_columns, with_passages
from passagework.operators.relational import (
    broadcast_if_small,
    first_per_key,
    anti_join_by_key,
)
from passagework.search.exact import nearest
from passagework.search.ranking import DEFAULT_K, RankingSpec
from passagework.search.vector_index import ModelMismatchError
from passagework.sources.datasets import CHUNK_SCHEMA
from passagework.sources.tables import Table
from passagework.sources.workspace import materialize
from passagework.streaming.batches import MicroBatch, StreamConfig

QUESTION_SCHEMA = "query_id bigint, query string, asked_at timestamp"
ANSWER_SCHEMA = (
    f"{QUESTION_SCHEMA}, result string, error string, "
    "passages array<struct<rank: int, chunk_id: string, source: string, content: string>>"
)
MAX_VALID_TO = 2**63 - 1


class PointInTimeAnswerer:
    """Answers each question using the passage versions that were valid as of its `asked_at`.

    The index retains every version of a chunk, so answers do not depend on how far ahead the
    indexing stream is, or on the micro-batch boundaries of either stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        embedder: Embedder = DEFAULT_EMBEDDER,
        generation: Generation = DEFAULT_GENERATION_CONFIG,
        k: int = DEFAULT_K,
    ) -> None:
        self.versions = Table(spark, f"{path}/versions")
        self.answers = Table(spark, f"{path}/answers")
        self._path = path
        self._embedder = embedder
        self._generation = generation
        self._ranking = RankingSpec(
            k, carry=("version",), up_to="instant", before="replaced"
        )

    def start(
        self, chunks: DataFrame, questions: DataFrame, every: str | None = None
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start both streams. Answering blocks until all available chunks have been indexed."""
        empty_versions = self._embedded(
            self.versions.spark.createDataFrame([], CHUNK_SCHEMA)
        )
        self.versions.create(empty_versions.schema, model_id=self._embedder.model_id)
        if (
            index_model_id := self.versions.properties["model_id"]
        ) != self._embedder.model_id:
            raise ModelMismatchError(f"the index was built with {index_model_id}")
        self.answers.create(ANSWER_SCHEMA)
        indexing_query = StreamConfig(f"{self._path}/indexing", every).start(
            chunks, self._index
        )

        def answer_batch(batch: MicroBatch) -> None:
            if not batch.is_in(self.answers):
                indexing_query.processAllAvailable()
                if every and not indexing_query.isActive:
                    raise RuntimeError(
                        "indexing has stopped, so answers could miss passages"
                    )
                self.answers.append(self._answered(batch.rows), **batch.stamp)

        valid_questions = questions.select("query_id", "query", "asked_at").dropna(
            subset="query"
        )
        return indexing_query, StreamConfig(f"{self._path}/answering", every).start(
            valid_questions, answer_batch
        )

    def _index(self, batch: MicroBatch) -> None:
        """Embed and append only unseen chunk versions, which also makes replays idempotent."""
        new_versions = anti_join_by_key(
            _with_version_columns(batch.rows), self.versions.read(), "version"
        )
        self.versions.append(
            self._embedded(first_per_key(new_versions, ["version"], "chunk_id"))
        )

    def _embedded(self, chunks: DataFrame) -> DataFrame:
        versions = _with_version_columns(chunks).select(
            "version", "chunk_id", "instant", "source", "content"
        )
        return embed(versions, self._embedder)

    def _answered(self, questions: DataFrame) -> DataFrame:
        versions = self.versions.read()
        asked_at = F.unix_micros("asked_at")
        valid_to = F.lead("instant").over(
            Window.partitionBy("chunk_id").orderBy("instant")
        )
        end_times = versions.select("version", valid_to.alias("replaced")).dropna()
        end_times = broadcast_if_small(
            materialize(end_times), F.octet_length("version") + 48
        )
        entries = versions.join(end_times, "version", "left").fillna(
            MAX_VALID_TO, "replaced"
        )
        entries = _filter_overlapping_versions(entries, questions)
        as_of_questions = questions.withColumns(
            {"instant": asked_at, "replaced": asked_at}
        )
        hits = nearest(
            materialize(embed(as_of_questions, self._embedder, "query")),
            entries,
            self._ranking,
        )
        enriched_hits = join_chunk_columns(
            hits, versions, "source", "content", key="version"
        )
        prompts = with_passages(
            questions, enriched_hits, "chunk_id", "source", "content"
        )
        return self._generation.apply(prompts)


def _filter_overlapping_versions(entries: DataFrame, questions: DataFrame) -> DataFrame:
    """Drop versions whose validity interval does not overlap the time range of the questions."""
    asked_at = F.unix_micros("asked_at")
    min_asked_at, max_asked_at = questions.agg(
        F.min(F.coalesce(asked_at, F.lit(-MAX_VALID_TO))),
        F.max(F.coalesce(asked_at, F.lit(MAX_VALID_TO))),
    ).first()
    is_out_of_range = (F.col("replaced") <= min_asked_at) | (
        F.col("instant") > max_asked_at
    )
    return entries.where(~is_out_of_range.eqNullSafe(True))


def _with_version_columns(chunks: DataFrame) -> DataFrame:
    valid_from = F.unix_micros("ingested_at")
    version = F.concat_ws("@", "chunk_id", valid_from)
    return chunks.withColumns({"instant": valid_from, "version": version})
