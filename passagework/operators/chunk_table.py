"""Views and data quality checks for the append-only chunk table and its change feed.

The table does not enforce key uniqueness. A load is a source's rows with the same `ingested_at`.
Reloading a document duplicates its keys, and leaves stale trailing chunks if it has become shorter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.chunking import CURRENT_SETTINGS, ChunkSettings, chunk_id
from passagework.functions.text import content_hash, count_passage_words
from passagework.operators.ordered_groups import RangePartitionedGroups
from passagework.operators.relational import (
    first_per_key,
    salted_lookup_join,
    profile_key_skew,
)


def get_latest_chunks(chunks: DataFrame) -> DataFrame:
    """Return the latest row for each `chunk_id`."""
    return first_per_key(chunks, ["chunk_id"], F.desc("ingested_at"))


def get_latest_loads(chunks: DataFrame) -> DataFrame:
    """Return each source's latest load, deduplicated. Chunk text is shuffled only once."""
    keys = chunks.groupBy("source", "chunk_id").agg(
        F.max("ingested_at").alias("last_loaded")
    )
    latest_load_times = keys.groupBy("source").agg(F.max("last_loaded").alias("newest"))
    joined = salted_lookup_join(
        keys,
        latest_load_times,
        "source",
        ["chunk_id"],
        profile=profile_key_skew(chunks, "source"),
    )
    latest_keys = joined.where(F.col("last_loaded") == F.col("newest")).select(
        "chunk_id"
    )
    return get_latest_chunks(chunks).join(latest_keys, "chunk_id")


def preview_recent(chunks: DataFrame, n: int = 20, width: int = 120) -> DataFrame:
    """Return the first `width` characters of the `n` latest rows, breaking ties by `chunk_id`."""
    preview = F.substring("content", 1, width).alias("preview")
    previews = chunks.select(
        "chunk_id", "source", "chunk_index", preview, "ingested_at"
    )
    return previews.orderBy(F.desc("ingested_at"), "chunk_id").limit(n).drop("chunk_id")


def get_latest_changes(change_feed: DataFrame) -> DataFrame:
    """Return each key's latest change by `commit_version`, with a `deleted` flag."""
    latest_changes = first_per_key(change_feed, ["chunk_id"], F.desc("commit_version"))
    return latest_changes.withColumn("deleted", F.col("change_type") == "delete")


def hash_content(chunks: DataFrame) -> DataFrame:
    """Replace `content` with its `content_hash` to avoid shuffling text when comparing chunks."""
    return chunks.withColumn("content_hash", content_hash("content")).drop("content")


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two hashed snapshots with unique keys."""
    old_hash = F.col("old_hash")
    new_hash = F.col("new_hash")
    change_type = (
        F.when(old_hash.isNull(), "insert")
        .when(new_hash.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old.select("chunk_id", F.col("content_hash").alias("old_hash"))
        .join(
            new.select("chunk_id", F.col("content_hash").alias("new_hash")),
            "chunk_id",
            "full",
        )
        .where(~old_hash.eqNullSafe(new_hash))
        .select("chunk_id", change_type.alias("change_type"), old_hash, new_hash)
    )


def audit_keys(chunks: DataFrame) -> DataFrame:
    """Count each source's duplicate rows, conflicting keys, latest-load gaps and stale keys."""
    key_stats = (
        hash_content(chunks)
        .groupBy("source", "chunk_id")
        .agg(
            F.count("*").alias("rows"),
            (F.min("content_hash") != F.max("content_hash")).alias("conflicts"),
            F.max("ingested_at").alias("last_loaded"),
            F.max(F.col("chunk_index").cast("bigint")).alias("position"),
        )
    )
    stats_by_last_load = key_stats.groupBy("source", "last_loaded").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("keys"),
        F.count_if("conflicts").alias("conflicts"),
        (F.max("position") + 1 - F.count("*")).alias("gaps"),
    )
    source_stats = stats_by_last_load.groupBy("source").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("keys")).alias("surplus_rows"),
        F.sum("conflicts").alias("conflicting_keys"),
        F.max_by("gaps", "last_loaded").alias("missing_chunks"),
        (F.sum("keys") - F.max_by("keys", "last_loaded")).alias("leftover_keys"),
    )
    load_counts = chunks.groupBy("source").agg(
        F.count_distinct("ingested_at").alias("loads")
    )
    return source_stats.join(load_counts, "source").select(
        "source",
        "row_count",
        "loads",
        "surplus_rows",
        "conflicting_keys",
        "missing_chunks",
        "leftover_keys",
    )


def build_version_history(chunks: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each key, ordering loads before change feed events."""
    loads = hash_content(chunks).select(
        "chunk_id", F.col("ingested_at").alias("time"), "content_hash"
    )
    changes = change_feed.select(
        "chunk_id",
        "commit_version",
        F.col("commit_time").alias("time"),
        F.when(F.col("change_type") != "delete", content_hash("content")).alias(
            "content_hash"
        ),
    )
    events = loads.unionByName(changes, allowMissingColumns=True).distinct()
    has_text = F.col("content_hash").isNotNull()
    content_changes = (
        RangePartitionedGroups.of(events, "chunk_id", ["commit_version", "time"])
        .with_previous("before", "content_hash")
        .where(~F.col("content_hash").eqNullSafe(F.col("before")))
        .with_total_before("earlier_versions", has_text.cast("int"))
        .with_next("valid_to", "time")
        .rows()
    )
    return content_changes.where(has_text).select(
        "chunk_id",
        (F.col("earlier_versions") + 1).cast("int").alias("version"),
        "content_hash",
        F.col("time").alias("valid_from"),
        "valid_to",
    )


def rechunk(
    loads: DataFrame, stored_overlap: Column, settings: ChunkSettings = CURRENT_SETTINGS
) -> DataFrame:
    """Rechunk stored documents. `loads` must hold one load per source and is read several times.

    `stored_overlap` is the overlap a row was originally chunked with; a chunk after a gap keeps
    its overlapping words. Documents are never reassembled: each old chunk is assigned its word
    offset and then sliced across the new chunks that cover its words.
    """
    size, step = settings.size, settings.step
    word_offsets = _compute_word_offsets(loads, stored_overlap)
    start = F.col("start")
    end = F.col("start") + F.col("length")
    target_indices = F.sequence(
        F.greatest(F.floor((start - size) / step) + 1, F.lit(0)),
        F.floor((end - 1) / step),
    )
    slice_start = F.greatest(start, F.col("number") * step)
    slice_length = F.least(end, F.col("number") * step + size) - slice_start
    local_offset = slice_start - start + F.col("repeated")
    word_slice = F.slice(
        F.split("content", " "),
        (local_offset + 1).cast("int"),
        slice_length.cast("int"),
    )
    chunk_index = F.col("number").cast("string")
    return (
        word_offsets.join(loads.select("chunk_id", "content"), "chunk_id")
        .withColumn("number", F.explode(target_indices))
        .withColumns({"words": slice_length, "text": F.array_join(word_slice, " ")})
        .groupBy("source", "number")
        .agg(
            F.sum("words").alias("words"),
            F.sort_array(F.collect_list(F.struct(start, "text"))).alias("pieces"),
        )
        # Drop trailing chunks that contain only overlap; they are past the end of the document.
        .where((F.col("number") == 0) | (F.col("words") > settings.overlap))
        .select(
            chunk_id("source", chunk_index).alias("chunk_id"),
            "source",
            F.array_join("pieces.text", " ").alias("content"),
            chunk_index.alias("chunk_index"),
        )
    )


def _compute_word_offsets(loads: DataFrame, stored_overlap: Column) -> DataFrame:
    """Compute word offsets for each chunk that has words beyond its overlap.

    `repeated` counts the overlapping words; `start` and `length` locate the rest in the document.
    """
    position = F.col("chunk_index").cast("bigint")
    successor_positions = loads.select(
        "source", (position + 1).alias("position"), F.lit(True).alias("follows")
    )
    overlap_words = F.when(F.col("follows"), F.col("overlap")).otherwise(0)
    chunk_lengths = (
        loads.select(
            "chunk_id",
            "source",
            position.alias("position"),
            stored_overlap.alias("overlap"),
            count_passage_words("content").alias("words"),
        )
        .join(successor_positions, ["source", "position"], "left")
        .withColumns(
            {"repeated": overlap_words, "length": F.col("words") - overlap_words}
        )
        .where(F.col("length") > 0)
        .drop("follows", "overlap", "words")
    )
    documents = RangePartitionedGroups.of(chunk_lengths, "source", ["position"])
    return documents.with_total_before("start", F.col("length")).rows()
