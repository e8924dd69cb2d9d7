"""Streaming ingestion of whole files into the append-only chunk table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagework.functions.chunking import CURRENT_SETTINGS, ChunkSettings
from passagework.operators.documents import chunk_files, get_earliest_file_versions
from passagework.operators.relational import broadcast_if_small, prefilter_by_keys
from passagework.sources.catalog import CatalogTable
from passagework.sources.tables import Table
from passagework.sources.workspace import materialize
from passagework.streaming.batches import StreamConfig

DEFAULT_TRIGGER_INTERVAL = "5 minutes"
# Each batch appends a part to the ingested-paths table; compact it above this many parts.
MAX_PATH_LISTS = 256


class FileIngestionStream:
    """Appends the chunks of each path's earliest version exactly once, with one write per batch.

    Files come from `scan_files(streaming=True)` or `Dataset.deliveries`. They are chunked in their
    input partitions and never cached; only files whose path is duplicated within a batch are
    shuffled. A state table with one row per file tracks the ingested paths. It is synced with the
    chunk table before each batch, so ingestion is idempotent across replays, even if the entire
    checkpoint directory is lost.
    """

    def __init__(
        self,
        chunks: CatalogTable,
        checkpoint_dir: str,
        settings: ChunkSettings = CURRENT_SETTINGS,
    ) -> None:
        self.chunks = chunks
        self.settings = settings
        self._offsets = f"{checkpoint_dir}/stream"
        self._done = Table(chunks.spark, f"{checkpoint_dir}/ingested_paths")

    def run(self, files: DataFrame, static_files: DataFrame | None = None) -> None:
        """Ingest all available files, then return. Raises if the stream fails."""
        self.start(files, None, static_files).awaitTermination()

    def start(
        self,
        files: DataFrame,
        every: str | None = DEFAULT_TRIGGER_INTERVAL,
        static_files: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start polling for new files. The query can be stopped and restarted at any time.

        `static_files` are files that the streaming source skips, such as those returned by
        `scan_hidden_files`. They are read at startup and, if `every` is set, after each batch.
        """

        def ingest_static_files() -> None:
            if static_files is not None:
                self.add(static_files)

        def ingest_batch(batch: DataFrame) -> None:
            self.add(batch)
            if every:
                ingest_static_files()

        self.chunks.create()
        ingest_static_files()
        return StreamConfig(self._offsets, every).start_uncached(files, ingest_batch)

    def add(self, files: DataFrame) -> None:
        """Ingest a batch of files, skipping paths that have already been ingested."""
        paths = materialize(files.groupBy("path").agg(F.count("*").alias("deliveries")))
        ingested = prefilter_by_keys(self._done_paths(), paths, "path").withColumn(
            "done", F.lit(True)
        )
        paths = materialize(
            paths.join(ingested.distinct(), "path", "left").fillna(False, "done")
        )
        is_new = ~F.col("done")
        is_duplicate = F.col("deliveries") > 1
        new_count, duplicate_count = paths.agg(
            F.count_if(is_new), F.count_if(is_new & is_duplicate)
        ).first()
        if not new_count:
            return
        ingested_or_duplicate = broadcast_if_small(
            paths.where(~is_new | is_duplicate), F.octet_length("path") + 48
        )
        new_files = files.join(ingested_or_duplicate, "path", "left_anti")
        if duplicate_count:
            duplicate_files = files.join(
                ingested_or_duplicate.where(is_new), "path", "left_semi"
            )
            new_files = new_files.unionByName(
                get_earliest_file_versions(duplicate_files)
            )
        self.chunks.append(chunk_files(new_files, self.settings))
        self._done.append(
            paths.where(is_new).select("path"), chunks_version=self.chunks.version
        )

    def _done_paths(self) -> DataFrame:
        synced_version = self._done.create("path string", chunks_version=0).properties[
            "chunks_version"
        ]
        if synced_version != (current_version := self.chunks.version):
            unsynced_chunks = (
                self.chunks.written_since(synced_version) or self.chunks.read()
            )
            source_paths = unsynced_chunks.select(
                F.col("source").alias("path")
            ).distinct()
            self._done.append(source_paths, chunks_version=current_version)
        if len(self._done.latest().parts) > MAX_PATH_LISTS:
            self._done.replace(self._done.read().distinct())
        return self._done.read()
