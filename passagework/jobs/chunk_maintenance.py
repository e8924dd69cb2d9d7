"""Compaction, reingestion and upserts for stored chunk tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.chunking import CURRENT_SETTINGS, ChunkSettings
from passagework.operators.chunk_table import get_latest_changes, get_latest_loads
from passagework.operators.documents import chunk_files, get_latest_file_versions
from passagework.operators.relational import salted_lookup_join, prefilter_by_keys
from passagework.search.vector_index import VectorIndex
from passagework.sources.catalog import CatalogTable
from passagework.sources.datasets import CHUNK_COLUMNS
from passagework.sources.tables import DELETED_COLUMN, KeyedTable, Table


def compact(chunks: Table | CatalogTable) -> None:
    """Keep only the latest load of each source. Concurrently appended chunks are preserved."""
    chunks.replace(get_latest_loads(chunks.read()))


def reingest(
    files: DataFrame,
    settings: ChunkSettings,
    chunks: Table | CatalogTable,
    index: VectorIndex,
) -> None:
    """Rechunk the latest file versions with `settings`, overwrite the table and sync the index."""
    chunks.overwrite(chunk_files(get_latest_file_versions(files), settings))
    index.follow(chunks)


def merge_feed(chunks: KeyedTable, change_feed: DataFrame, batches: int = 1) -> None:
    """Merge change feed commits newer than the last merged one, in up to `batches` atomic batches."""
    version = F.col("commit_version")
    if (last_merged_version := chunks.properties.get("commit_version")) is not None:
        change_feed = change_feed.where(version > last_merged_version)
    min_version, max_version = change_feed.agg(F.min(version), F.max(version)).first()
    if min_version is None:
        return
    batch_size = (max_version - min_version) // batches + 1
    for start in range(min_version, max_version + 1, batch_size):
        end = min(start + batch_size - 1, max_version)
        changes = get_latest_changes(change_feed.where(version.between(start, end)))
        chunks.merge(
            changes.select(*CHUNK_COLUMNS, version, DELETED_COLUMN), commit_version=end
        )


def upsert_files(
    files: DataFrame,
    chunks: KeyedTable,
    change_feed: Table,
    settings: ChunkSettings = CURRENT_SETTINGS,
) -> None:
    """Replace all chunks of each incoming path with those of its latest file version.

    Changes are first appended to `change_feed` as one commit, which an index sync can read, and
    then merged from there. Chunks whose content is unchanged are not rewritten.
    """
    if change_feed.exists():
        merge_feed(chunks, change_feed.read())
    sources = files.select(F.col("path").alias("source"))
    stored_df = prefilter_by_keys(
        chunks.read().select(CHUNK_COLUMNS), sources, "source"
    )
    old_chunks = salted_lookup_join(
        stored_df, sources.distinct(), "source", ["chunk_id"], "left_semi"
    )
    commit_cols = {
        "commit_version": F.lit(chunks.properties.get("commit_version", 0) + 1).cast(
            "bigint"
        ),
        "commit_time": F.current_timestamp(),
    }
    changes = _compute_changes(
        old_chunks, chunk_files(get_latest_file_versions(files), settings)
    )
    change_feed.append(changes.withColumns(commit_cols))
    merge_feed(chunks, change_feed.read())


def _compute_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two snapshots into change feed rows. Deletes carry the old row, others the new row."""
    row = F.struct(*CHUNK_COLUMNS)
    joined_df = old_df.select("chunk_id", row.alias("old")).join(
        new_df.select("chunk_id", row.alias("new")), "chunk_id", "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        joined_df.where(~F.col("old.content").eqNullSafe(F.col("new.content")))
        .select(F.coalesce("new", "old").alias("row"), change_type.alias("change_type"))
        .select("row.*", "change_type")
    )
