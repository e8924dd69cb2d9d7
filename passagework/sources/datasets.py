"""Help desk input tables, each a `<name>.parquet` file or directory with a fixed schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.operators.relational import broadcast_if_small
from passagework.session import get_task_slots
from passagework.sources.files import MAX_FILE_AGE_OPTIONS
from passagework.sources.filesystem import MetadataStore
from passagework.sources.workspace import materialize

CHUNK_SCHEMA = "chunk_id string, source string, content string, chunk_index string, ingested_at timestamp"
CHUNK_COLUMNS = ["chunk_id", "source", "content", "chunk_index", "ingested_at"]

SCHEMAS = {
    "raw_files": "path string, modification_time timestamp, length bigint, content binary",
    "doc_chunks": CHUNK_SCHEMA,
    "chunk_feed": (
        f"{CHUNK_SCHEMA}, change_type string, commit_version bigint, commit_time timestamp"
    ),
    "chunk_vectors": (
        "chunk_id string, source string, embedding array<float>, content_hash string, "
        "model_id string, synced_at timestamp"
    ),
    "questions": (
        "query_id bigint, query string, asked_at timestamp, folder string, "
        "embedding array<float>, model_id string"
    ),
    "relevance_labels": (
        "query_id bigint, chunk_id string, rater_id bigint, relevant int, labeled_at timestamp"
    ),
    "api_requests": "request_id bigint, client_id bigint, received_at timestamp, body string",
    "chat_events": (
        "event_id bigint, conv_id bigint, sent_at timestamp, action string, message string, "
        "status int, body string, error string, latency_ms int, logged_at timestamp"
    ),
    "chat_turns": "conv_id bigint, turn bigint, role string, content string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}

# Below this many bytes per core, a table may have too few row groups to keep the cores busy.
SMALL_TABLE_BYTES_PER_CORE = 32 << 20
BATCH_BYTES_PER_CORE = 512 << 20


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables."""

    spark: SparkSession
    folder: str

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table.

        Set `spread` when expensive per-row work follows the scan, to repartition a small table
        across all cores. Large tables are never shuffled.
        """
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        return self._spread(df, name) if spread else df

    def stream(
        self, name: str, spread: bool = False, batch_bytes: int | None = None
    ) -> DataFrame:
        """Read a table as a stream of its existing and future Parquet files.

        A backlog is split into micro-batches of `batch_bytes`. The default scales with the
        number of task slots.
        """
        if not MetadataStore(self.spark, self.folder).has(f"{name}.parquet"):
            raise FileNotFoundError(f"no table at {self._path(name)}")
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            recursiveFileLookup="true",
            maxBytesPerTrigger=batch_bytes
            or get_task_slots(self.spark) * BATCH_BYTES_PER_CORE,
            **MAX_FILE_AGE_OPTIONS,
        )
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        df = reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return self._spread(df, name) if spread else df

    def deliveries(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream `raw_files`, dropping later versions of paths with several in the backlog.

        Duplicates are identified by path and modification time only, so the earliest version of
        a path is kept regardless of which micro-batch it falls into.
        """
        files_df = self.stream("raw_files", batch_bytes=batch_bytes)
        reader = self.spark.read.schema(SCHEMAS["raw_files"]).option(
            "recursiveFileLookup", "true"
        )
        mtime = F.col("modification_time")
        mtime_ranges = reader.parquet(self._path("raw_files")).groupBy(
            F.col("path").alias("known")
        )
        mtime_ranges = mtime_ranges.agg(
            F.min(mtime).alias("first"), F.max(mtime).alias("last")
        )
        duplicates_df = materialize(mtime_ranges.where("first < last"))
        duplicates_df = broadcast_if_small(duplicates_df, F.octet_length("known") + 48)
        is_later_version = (F.col("path") == F.col("known")) & (mtime > F.col("first"))
        return self._spread(
            files_df.join(duplicates_df, is_later_version, "left_anti"), "raw_files"
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        num_cores = get_task_slots(self.spark)
        size_bytes = MetadataStore(self.spark, self._path(name)).size_in_bytes()
        return (
            df.repartition(num_cores)
            if size_bytes < num_cores * SMALL_TABLE_BYTES_PER_CORE
            else df
        )
