"""Queries that ingest raw files and split them into chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.chunking import (
    CURRENT_SETTINGS,
    EARLIER_SETTINGS,
    chunk_text,
)
from passagework.jobs.application import Application
from passagework.jobs.chunk_maintenance import reingest, upsert_files
from passagework.models.splitters import split_paragraphs
from passagework.operators import documents
from passagework.operators.chunk_table import get_latest_chunks
from passagework.operators.relational import salted_lookup_join
from passagework.plans.common import slots
from passagework.plans.indexing import classify_sync_actions
from passagework.search.vector_index import VectorIndex
from passagework.sources.catalog import CatalogTable
from passagework.sources.datasets import CHUNK_SCHEMA, Dataset
from passagework.sources.tables import KeyedTable, Table
from passagework.sources.workspace import resolve_work_dir


def ingest_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the raw files into a chunk table in the catalog, and return that table.

    Each path is ingested once, from its earliest version, as 800-word chunks that overlap by 100.
    """
    app = Application(spark, resolve_work_dir(spark, work_dir))
    app.ingestion.run(Dataset(spark, data_dir).deliveries())
    return spark.table(app.chunks.name).select(
        "chunk_id", "source", "content", "chunk_index"
    )


def hourly_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the scheduled refresh on top of the existing chunks, and return the updated index.

    `is_new` flags the keys added by this run. Paths that were already ingested are skipped.
    """
    data = Dataset(spark, data_dir)
    app = Application(spark, resolve_work_dir(spark, work_dir))
    app.index.follow(app.chunks.load_once(data.table("doc_chunks")))
    existing_keys = app.index.entries().select("chunk_id", F.lit(False).alias("is_new"))
    app.refresh(data.deliveries())
    entries = (
        app.index.entries()
        .join(existing_keys, "chunk_id", "left")
        .fillna(True, "is_new")
    )
    return entries.select("chunk_id", "source", "content_hash", slots(), "is_new")


def reingest_with_new_settings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Migrate a corpus from 512-word to 800-word chunks, and return the action per index entry."""
    files = Dataset(spark, data_dir).table("raw_files")
    work_path = resolve_work_dir(spark, work_dir)
    chunks = Table(spark, f"{work_path}/chunks")
    index = VectorIndex(spark, f"{work_path}/index")
    reingest(files, EARLIER_SETTINGS, chunks, index)
    old_entries = index.entries()
    reingest(files, CURRENT_SETTINGS, chunks, index)
    return classify_sync_actions(old_entries, index.entries()).select(
        "chunk_id", "action", "content_hash"
    )


def upsert_rewritten_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replace the stored chunks of each input file with the chunks of its latest version.

    Returns the resulting table. `action` is 'inserted', 'updated' or 'same', or 'untouched' for
    chunks whose source file is not in the input.
    """
    data = Dataset(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    files = data.table("raw_files")
    feed = Table(spark, f"{work_path}/chunk_feed")
    chunks = KeyedTable(spark, f"{work_path}/keyed_chunks", "chunk_id")
    upsert_files(
        files, chunks.load_once(get_latest_chunks(data.table("doc_chunks"))), feed
    )

    changes = feed.written_since(feed.latest().number - 1).select(
        "chunk_id", "change_type"
    )
    input_sources = files.select(
        F.col("path").alias("source"), F.lit(True).alias("delivered")
    )
    action = (
        F.when(F.col("delivered").isNull(), "untouched")
        .when(F.col("change_type") == "insert", "inserted")
        .when(F.col("change_type") == "update", "updated")
        .otherwise("same")
    )
    return (
        salted_lookup_join(
            chunks.read(), input_sources.distinct(), "source", ["chunk_id"]
        )
        .join(changes, "chunk_id", "left")
        .select("chunk_id", "source", "content", action.alias("action"))
    )


def append_evolving_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append chunks with two new columns via schema evolution; existing rows get nulls for both."""
    table = build_schema_evolved_table(
        Dataset(spark, data_dir), resolve_work_dir(spark, work_dir)
    )
    char_count = F.length("content").cast("bigint").alias("chars")
    return spark.table(table.name).select(
        "chunk_id", char_count, "file_length", "modification_time"
    )


def file_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file version is ingested cleanly, skipped or decoded with errors."""
    return documents.audit_decoding(
        Dataset(spark, data_dir).table("raw_files", spread=True)
    )


def chunk_text_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a table's text column into 512-word chunks with a 64-word overlap."""
    texts = Dataset(spark, data_dir).table("documents", spread=True)
    chunks = texts.select("doc_id", F.inline(chunk_text("text", EARLIER_SETTINGS)))
    return chunks.select("doc_id", "chunk_index", "chunk_text")


def chunk_with_custom_splitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the earliest version of each file with a Python UDF that keeps paragraphs intact."""
    chunker = documents.make_udf_chunker(split_paragraphs)
    chunks = documents.explode_chunks(
        _load_earliest_documents(Dataset(spark, data_dir)), chunker
    )
    return chunks.select("chunk_id", "source", "chunk_index", "content")


def compare_chunk_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number and size of chunks to embed under each chunking strategy, per folder."""
    texts = _load_earliest_documents(Dataset(spark, data_dir))
    return documents.compare_chunkings(texts, [CURRENT_SETTINGS, EARLIER_SETTINGS])


def build_schema_evolved_table(data: Dataset, work_path: str) -> CatalogTable:
    """Load the existing chunks into a table, then append file chunks with two extra columns."""
    table = CatalogTable(data.spark, f"{work_path}/chunks", CHUNK_SCHEMA)
    if table.load_once(data.table("doc_chunks")).version == 1:
        files = documents.get_earliest_file_versions(data.table("raw_files"))
        new_columns = [F.col("length").alias("file_length"), "modification_time"]
        table.append(documents.chunk_files(files, keep=new_columns))
    return table


def _load_earliest_documents(data: Dataset) -> DataFrame:
    return documents.decode_documents(
        documents.get_earliest_file_versions(data.table("raw_files"))
    )
