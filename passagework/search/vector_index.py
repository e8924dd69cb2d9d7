"""A persistent vector index over a chunk table, with full and incremental sync."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import wraps
from typing import Any, Concatenate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.text import content_hash
from passagework.models.embedders import DEFAULT_EMBEDDER, Embedder
from passagework.operators.chunk_table import (
    diff_snapshots,
    get_latest_chunks,
    get_latest_changes,
    hash_content,
)
from passagework.operators.embedding import embed
from passagework.operators.relational import prefilter_by_keys
from passagework.search.exact import nearest
from passagework.search.ranking import DEFAULT_K, RankingSpec
from passagework.sources.catalog import CatalogTable
from passagework.sources.datasets import CHUNK_SCHEMA
from passagework.sources.filesystem import CommitLog
from passagework.sources.tables import (
    DELETED_COLUMN,
    IS_STORED_COLUMN,
    KeyedTable,
    Table,
)
from passagework.sources.workspace import materialize

log = logging.getLogger(__name__)


class ModelMismatchError(ValueError):
    """Raised when an embedder's model differs from the one that built the index."""


@dataclass(frozen=True)
class BuildReport:
    """The entry count of a new index and the number of duplicated keys in its chunk table."""

    entries: int
    repeated_keys: int


def _track_sync_errors[**P](
    sync: Callable[Concatenate[VectorIndex, P], None],
) -> Callable[Concatenate[VectorIndex, P], None]:
    """Decorate a sync method to record its error on failure and clear it on success."""

    @wraps(sync)
    def wrapper(index: VectorIndex, *args: P.args, **kwargs: P.kwargs) -> None:
        try:
            sync(index, *args, **kwargs)
        except Exception as error:
            index._record_outcome(f"{type(error).__name__}: {error}")
            raise
        index._record_outcome(None)

    return wrapper


class VectorIndex:
    """A vector index with one entry per chunk key, all embedded by the same model.

    An entry has `chunk_id`, `source`, `content`, `content_hash`, `embedding` and `model_id`,
    plus the `ingested_at` and `commit_version` of its source row. Storing the text ensures
    that a hit always shows what was embedded; searches do not read that column.
    Every change is one atomic commit, so a failed build or sync leaves the index unchanged. A sync
    looks up its keys once and writes only the changed rows; `compact` merges them later.
    """

    def __init__(
        self, spark: SparkSession, path: str, embedder: Embedder = DEFAULT_EMBEDDER
    ) -> None:
        self.table = KeyedTable(spark, path, "chunk_id", large=True)
        self.embedder = embedder
        self._outcomes = CommitLog(spark, f"{path}/sync_outcomes")

    def is_ready(self) -> bool:
        """Return whether a build has completed."""
        return self.table.exists()

    def last_failure(self) -> str | None:
        """Return the error from the latest sync in any session, or None if it did not fail."""
        commit_number = self._outcomes.last_number()
        return self._outcomes.read(commit_number) if commit_number else None

    def entries(self) -> DataFrame:
        """Return the searchable entries."""
        self.check_model()
        return self.table.read()

    def create(self) -> VectorIndex:
        """Create an empty index if none exists."""
        empty_df = self.table.spark.createDataFrame([], CHUNK_SCHEMA)
        self.table.create(
            self._to_entries(empty_df).schema, model_id=self.embedder.model_id
        )
        return self

    def build(
        self,
        chunks: DataFrame,
        key: str = "chunk_id",
        text: str = "content",
        **properties: Any,
    ) -> BuildReport | None:
        """Index the latest row per key. If the index exists, leave it unchanged and return None."""
        if self.is_ready():
            self.check_model()
            return None
        rows = chunks.select(
            F.col(key).alias("chunk_id"),
            "source",
            F.col(text).alias("content"),
            "ingested_at",
        )
        key_counts = rows.groupBy("chunk_id").count()
        report = BuildReport(
            *key_counts.agg(F.count("*"), F.count_if(F.col("count") > 1)).first()
        )
        properties |= {"model_id": self.embedder.model_id, "build": asdict(report)}
        self.table.replace(self._to_entries(get_latest_chunks(rows)), **properties)
        log.info("Built the index at %s: %s", self.table.path, report)
        return report

    @_track_sync_errors
    def follow(self, chunks: Table | CatalogTable) -> None:
        """Incrementally sync the index with a stored append-only chunk table.

        Builds the index if it is missing. Only rows appended since the last call are read,
        unless the table was rewritten, in which case all rows are compared.
        """
        synced_version = self.table.properties.get("chunks_version")
        checkpoint = {"chunks_version": chunks.version}
        appended = chunks.written_since(synced_version)
        if appended is None:
            full_sync = self.sync if self.is_ready() else self.build
            full_sync(chunks.read(), **checkpoint)
        elif synced_version != checkpoint["chunks_version"]:
            self.add_chunks(appended, **checkpoint)

    @_track_sync_errors
    def sync(self, chunks: DataFrame, **properties: Any) -> None:
        """Sync the index with the `chunks` snapshot, embedding only new or changed text."""
        changes = materialize(
            diff_snapshots(self.entries(), get_latest_chunks(hash_content(chunks)))
        )
        latest_chunks = get_latest_chunks(
            prefilter_by_keys(chunks, changes, "chunk_id")
        )
        is_deleted = (F.col("change_type") == "delete").alias(DELETED_COLUMN)
        changed_keys = changes.select(
            "chunk_id", is_deleted, F.isnotnull("old_hash").alias(IS_STORED_COLUMN)
        )
        self._merge(changed_keys.join(latest_chunks, "chunk_id", "left"), **properties)

    @_track_sync_errors
    def sync_feed(self, feed: DataFrame) -> None:
        """Apply the change feed commits that are newer than the last applied commit.

        Commits must be complete when they are read; otherwise use `apply_changes`.
        """
        version = F.col("commit_version")
        if (applied_version := self.table.properties.get("commit_version")) is not None:
            feed = feed.where(version > applied_version)
        latest_version = feed.agg(F.max(version)).first()[0]
        if latest_version is None:
            return
        stored_hashes = self._look_up(feed, "content_hash")
        new_hash = F.when(~F.col(DELETED_COLUMN), content_hash("content"))
        changes = get_latest_changes(feed).join(stored_hashes, "chunk_id", "left")
        effective_changes = changes.where(~new_hash.eqNullSafe(F.col("stored")))
        self._merge(effective_changes, commit_version=latest_version)

    @_track_sync_errors
    def add_chunks(self, chunks: DataFrame, **properties: Any) -> None:
        """Upsert chunk rows in any order: only a newer `ingested_at` replaces an entry."""
        self._upsert_newer(
            get_latest_chunks(chunks), chunks, "ingested_at", **properties
        )

    @_track_sync_errors
    def apply_changes(self, feed: DataFrame) -> None:
        """Apply feed rows in any order. Tombstones stop late rows from restoring deleted keys."""
        self._upsert_newer(get_latest_changes(feed), feed, "commit_version")

    def switch_model(self, embedder: Embedder) -> VectorIndex:
        """Re-embed all entries with another model. Searches use the old index until it finishes."""
        new_index = VectorIndex(self.table.spark, self.table.path, embedder)
        entries = new_index._to_entries(self.table.read_with_deleted())
        self.table.replace(entries, model_id=embedder.model_id)
        return new_index

    def embed_questions(self, questions: DataFrame) -> DataFrame:
        """Embed the `query` column, raising if the index was built with a different model."""
        self.check_model()
        return embed(questions, self.embedder, "query")

    def search(self, questions: DataFrame, k: int = DEFAULT_K) -> DataFrame:
        """Return the k nearest entries for each (`query_id`, `query`) row."""
        embedded = self.embed_questions(questions.select("query_id", "query")).drop(
            "query"
        )
        return nearest(materialize(embedded), self.entries(), RankingSpec(k))

    def check_model(self) -> None:
        """Raise unless the index exists and was built with this embedder's model."""
        if not self.is_ready():
            raise FileNotFoundError(f"no finished index at {self.table.path}")
        built_with = self.table.properties["model_id"]
        if built_with != self.embedder.model_id:
            raise ModelMismatchError(
                f"the index was built with {built_with}, not {self.embedder.model_id}"
            )

    def _upsert_newer(
        self, latest: DataFrame, batch: DataFrame, version: str, **properties: Any
    ) -> None:
        """Upsert the batch's `latest` row per key if it is new or newer than the stored version."""
        stored_versions = self._look_up(batch, version)
        is_newer = F.col("stored").isNull() | (F.col(version) > F.col("stored"))
        self._merge(
            latest.join(stored_versions, "chunk_id", "left").where(is_newer),
            **properties,
        )

    def _look_up(self, batch: DataFrame, column: str) -> DataFrame:
        """Return `column` as `stored` for the batch's indexed keys, including deleted ones.

        The result may also contain keys that are not in the batch.
        """
        self.check_model()
        entries = prefilter_by_keys(self.table.read_with_deleted(), batch, "chunk_id")
        return entries.select("chunk_id", column, F.lit(True)).toDF(
            "chunk_id", "stored", IS_STORED_COLUMN
        )

    def _record_outcome(self, failure: str | None) -> None:
        if failure != self.last_failure():
            self._outcomes.add(self._outcomes.last_number() + 1, failure)

    def _merge(self, rows: DataFrame, **properties: Any) -> None:
        self.table.merge(self._to_entries(rows), **properties)

    def _to_entries(self, rows: DataFrame) -> DataFrame:
        defaults = {
            "commit_version": F.lit(None).cast("bigint"),
            DELETED_COLUMN: F.lit(False),
        }
        missing_cols = {
            name: value for name, value in defaults.items() if name not in rows.columns
        }
        rows = rows.withColumns(missing_cols)
        content = F.when(~F.col(DELETED_COLUMN), F.col("content"))
        entries = rows.select(
            "chunk_id",
            "source",
            content.alias("content"),
            content_hash(content).alias("content_hash"),
            "ingested_at",
            *defaults,
            *{IS_STORED_COLUMN}.intersection(rows.columns),
        )
        return embed(entries, self.embedder)
