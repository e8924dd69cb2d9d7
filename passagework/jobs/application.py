"""The end-to-end application: chunk files, index the chunks and answer questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from passagework.functions.chunking import CURRENT_SETTINGS, ChunkSettings
from passagework.jobs.index_upkeep import IndexState, get_index_state, wait_until_online
from passagework.jobs.serving import answer_questions, serve_requests
from passagework.models.embedders import DEFAULT_EMBEDDER, Embedder
from passagework.operators.generation import DEFAULT_GENERATION_CONFIG, Generation
from passagework.search.answerer import Answerer
from passagework.search.cell_index import IVFIndex
from passagework.search.inverted import SlotIndex
from passagework.search.ranking import DEFAULT_K
from passagework.search.single import SingleSearch
from passagework.search.vector_index import VectorIndex
from passagework.sources.catalog import CatalogTable
from passagework.sources.datasets import CHUNK_SCHEMA
from passagework.sources.tables import KeyedTable, Table
from passagework.streaming.batches import StreamConfig
from passagework.streaming.ingestion import (
    DEFAULT_TRIGGER_INTERVAL,
    FileIngestionStream,
)


class Application:
    """The tables and pipeline stages of one deployment, stored under an `output` directory.

    Each stage incrementally processes the stored output of the previous stage. The chunk table
    is a Spark catalog table, named `chunk_table_name` if given. `approximate` also maintains a
    secondary index, `shortcut`, so that searches scan only part of the vector index: an IVF index
    for dense vectors, or an inverted index, used for single-query search, for sparse vectors.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str | None = None,
        *,
        settings: ChunkSettings = CURRENT_SETTINGS,
        embedder: Embedder = DEFAULT_EMBEDDER,
        generation: Generation = DEFAULT_GENERATION_CONFIG,
        k: int = DEFAULT_K,
        chunk_table_name: str | None = None,
        approximate: bool = False,
    ) -> None:
        self.chunks = CatalogTable(
            spark, f"{output}/chunks", CHUNK_SCHEMA, chunk_table_name
        )
        self._progress = progress or f"{output}/progress"
        self.ingestion = FileIngestionStream(self.chunks, self._progress, settings)
        self.index = VectorIndex(spark, f"{output}/index", embedder)
        index_cls = SlotIndex if embedder.sparse else IVFIndex
        self.shortcut = (
            index_cls(spark, f"{output}/search_index") if approximate else None
        )
        ivf_index = None if embedder.sparse else self.shortcut
        self.answerer = Answerer(self.index, generation, k, ivf_index)
        self.answers = KeyedTable(spark, f"{output}/answers", "query_id")
        self.responses = KeyedTable(spark, f"{output}/responses", "request_id")
        self.quarantine = Table(spark, f"{output}/quarantine")

    def refresh(self, files: DataFrame, static_files: DataFrame | None = None) -> None:
        """Run the scheduled job: ingest new files from a stream, then sync the indexes.

        Any failure raises, and the sync starts only after ingestion has succeeded. The index
        records the last chunk table version it synced, so the next run resumes from there.
        """
        self.ingestion.run(files, static_files)
        self.sync()

    def sync(self, full: bool = False) -> None:
        """Sync the indexes with the chunk table, and raise if any keys or hashes still differ.

        Only newly ingested chunks are embedded. `full` first repairs any other index drift.
        """
        if full and self.index.is_ready():
            self.index.sync(self.chunks.read())
        target_version = self.chunks.version
        self._follow()
        # Chunks added since by a concurrent ingestion are left for the next sync.
        synced_df = self.chunks.read(
            max(target_version, self.index.table.properties["chunks_version"])
        )
        wait_until_online(lambda: get_index_state(synced_df, self.index), timeout=0)

    def start_syncing(self, every: str = DEFAULT_TRIGGER_INTERVAL) -> StreamingQuery:
        """Start a stream that incrementally syncs the indexes, e.g. while ingestion is running."""
        stream_config = StreamConfig(f"{self._progress}/sync", every)
        return stream_config.start_uncached(
            self.chunks.stream(), lambda _: self._follow(refresh=True)
        )

    def status(self) -> IndexState:
        """Return the sync state of the stored index relative to the chunk table."""
        self.chunks.refresh()
        return get_index_state(self.chunks.read(), self.index)

    def compact(self) -> None:
        """Compact the changes from earlier syncs into the indexes, without embedding or training."""
        self._follow()
        self.index.table.compact()
        if self.shortcut:
            self.shortcut.compact(source_version=self.index.table.version)

    def single_search(self) -> SingleSearch:
        """Return a searcher that handles one query at a time."""
        return SingleSearch(self.index, self.chunks.read(), self.shortcut)

    def answer(self, questions: DataFrame, retry_failed: bool = False) -> None:
        """Store an answer for each new question. Fails unless the index is ready."""
        answer_questions(questions, self.answerer, self.answers, retry_failed)

    def serve(self, requests: DataFrame, retry_failed: bool = False) -> None:
        """Store a response for each new JSON request, and quarantine the invalid ones."""
        serve_requests(
            requests, self.answerer, self.responses, self.quarantine, retry_failed
        )

    def run(self, files: DataFrame, questions: DataFrame) -> None:
        """Run all stages."""
        self.refresh(files)
        self.answer(questions)

    def _follow(self, refresh: bool = False) -> None:
        if refresh:
            self.chunks.refresh()
        self.index.follow(self.chunks)
        if self.shortcut:
            self.shortcut.follow(self.index.table)
