"""Queries that inspect and repair the chunk table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.chunking import CURRENT_SETTINGS, EARLIER_SETTINGS
from passagework.jobs.chunk_maintenance import compact, merge_feed
from passagework.operators import chunk_table
from passagework.operators.documents import add_ingest_timestamp
from passagework.plans.common import utc_midnight
from passagework.sources.datasets import CHUNK_COLUMNS, Dataset
from passagework.sources.tables import KeyedTable, Table
from passagework.sources.workspace import materialize, resolve_work_dir

SNAPSHOT_TIME = utc_midnight(2025, 3, 1)
# Documents ingested before this time were chunked with EARLIER_SETTINGS.
SETTINGS_CHANGED_AT = utc_midnight(2025, 1, 27)


def preview_recent_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the 20 most recent chunks to spot-check an ingestion run."""
    return chunk_table.preview_recent(Dataset(spark, data_dir).table("doc_chunks"))


def chunk_changes(
    spark: SparkSession, data_dir: str, since: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the net inserts, updates and deletes from loads at or after `since`."""
    raw_chunks = Dataset(spark, data_dir).table("doc_chunks").drop("chunk_index")
    hashed_chunks = materialize(chunk_table.hash_content(raw_chunks))
    old_snapshot = chunk_table.get_latest_loads(
        hashed_chunks.where(F.col("ingested_at") < since)
    )
    return chunk_table.diff_snapshots(
        old_snapshot, chunk_table.get_latest_loads(hashed_chunks)
    )


def audit_chunk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, conflicting keys, missing chunks and stale keys per document."""
    return chunk_table.audit_keys(Dataset(spark, data_dir).table("doc_chunks"))


def compact_chunk_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact a copy of the chunk table, keeping only the latest load of each document."""
    table = Table(spark, f"{resolve_work_dir(spark, work_dir)}/chunks")
    compact(table.load_once(Dataset(spark, data_dir).table("doc_chunks")))
    return table.read()


def merge_change_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the change feed, in two batches, into a deduplicated copy of the chunk table.

    `commit_version` identifies the change that last wrote the row, or is null if there was none.
    """
    data = Dataset(spark, data_dir)
    table = KeyedTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/keyed_chunks", "chunk_id"
    )
    latest_chunks = chunk_table.get_latest_chunks(data.table("doc_chunks"))
    table.load_once(
        latest_chunks.withColumn("commit_version", F.lit(None).cast("bigint"))
    )
    merge_feed(table, data.table("chunk_feed"), batches=2)
    return table.read().select(*CHUNK_COLUMNS, "commit_version")


def rechunk_stored_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rechunk stored chunks into a new table using the current settings, without the raw files."""
    latest_loads = materialize(
        chunk_table.get_latest_loads(Dataset(spark, data_dir).table("doc_chunks"))
    )
    uses_earlier_settings = F.col("ingested_at") < SETTINGS_CHANGED_AT
    overlap = F.when(uses_earlier_settings, EARLIER_SETTINGS.overlap).otherwise(
        CURRENT_SETTINGS.overlap
    )
    table = Table(spark, f"{resolve_work_dir(spark, work_dir)}/rechunked")
    table.replace(add_ingest_timestamp(chunk_table.rechunk(latest_loads, overlap)))
    return table.read().select("chunk_id", "source", "chunk_index", "content")


def chunk_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every content version of each chunk with its validity interval (SCD Type 2)."""
    data = Dataset(spark, data_dir)
    return chunk_table.build_version_history(
        data.table("doc_chunks"), data.table("chunk_feed")
    )
