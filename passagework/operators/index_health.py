"""Consistency checks between index entries and the chunk table.

Entries have `chunk_id`, `content_hash`, `model_id` and `embedding`. Chunks are hashed before any
shuffle, so these checks never shuffle text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.text import get_top_level_folder
from passagework.functions.times import seconds_between, utc_day
from passagework.operators.chunk_table import get_latest_chunks, hash_content
from passagework.operators.relational import (
    first_per_key,
    salted_lookup_join,
    prefilter_by_keys,
)
from passagework.sources.workspace import materialize

ALL_FOLDERS = "/"
SYNC_STATUSES = ("indexed", "missing", "stale", "orphaned")


def count_sync_statuses(
    chunks: DataFrame, entries: DataFrame, model_id: str, *group_by: Column
) -> DataFrame:
    """Count the keys in each of `SYNC_STATUSES`, overall or grouped by `group_by`."""
    counts = (
        F.count_if(F.col("standing") == status).alias(status)
        for status in SYNC_STATUSES
    )
    return (
        _classify_sync_status(chunks, entries, model_id).groupBy(*group_by).agg(*counts)
    )


def summarize_index_status(
    chunks: DataFrame, entries: DataFrame, model_id: str
) -> DataFrame:
    """Count keys by sync status per folder and overall ('/'), marked 'ONLINE' if fully indexed."""
    folder_counts = count_sync_statuses(
        chunks, entries, model_id, get_top_level_folder("chunk_id").alias("folder")
    )
    totals = folder_counts.agg(
        F.lit(ALL_FOLDERS), *(F.zeroifnull(F.sum(status)) for status in SYNC_STATUSES)
    )
    out_of_sync_count = F.col("missing") + F.col("stale") + F.col("orphaned")
    state = F.when(out_of_sync_count == 0, "ONLINE").otherwise("PENDING")
    return folder_counts.union(totals).withColumn("state", state)


def plan_repairs(chunks: DataFrame, entries: DataFrame, model_id: str) -> DataFrame:
    """Assign each out-of-sync key an action: 'delete', 'reuse' (`donor_id`'s vector) or 'embed'."""
    out_of_sync = _classify_sync_status(chunks, entries, model_id).where(
        F.col("standing") != "indexed"
    )
    reusable_entries = entries.where(_has_model_embedding(model_id))
    donor_by_hash = reusable_entries.groupBy("content_hash").agg(
        F.min("chunk_id").alias("donor_id")
    )
    joined = salted_lookup_join(
        materialize(out_of_sync), donor_by_hash, "content_hash", ["chunk_id"]
    )
    action = (
        F.when(F.col("standing") == "orphaned", "delete")
        .when(F.col("donor_id").isNotNull(), "reuse")
        .otherwise("embed")
    )
    return joined.select("chunk_id", action.alias("action"), "donor_id", "content_hash")


def texts_to_embed(repairs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the distinct `content_hash` and `content` to embed, given materialized `repairs`."""
    to_embed = repairs.where(F.col("action") == "embed")
    key_per_hash = to_embed.groupBy("content_hash").agg(
        F.min("chunk_id").alias("chunk_id")
    )
    latest_chunks = get_latest_chunks(prefilter_by_keys(chunks, to_embed, "chunk_id"))
    return key_per_hash.join(latest_chunks, "chunk_id").select(
        "content_hash", "content"
    )


def compute_sync_lag(chunks: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute ingestion-to-index lag for current content, by the UTC day it was first ingested."""
    versions = (
        hash_content(chunks)
        .groupBy("chunk_id", "content_hash")
        .agg(
            F.min("ingested_at").alias("arrival"),
            F.max("ingested_at").alias("last_loaded"),
        )
    )
    current_versions = first_per_key(versions, ["chunk_id"], F.desc("last_loaded"))
    lag_seconds = seconds_between("arrival", "synced_at")
    return (
        current_versions.join(entries, ["chunk_id", "content_hash"], "left")
        .groupBy(utc_day("arrival").alias("day"))
        .agg(
            F.count("*").alias("chunks"),
            F.count_if(lag_seconds.isNull()).alias("unsynced"),
            F.count_if(lag_seconds > 3600).alias("over_an_hour"),
            F.avg(lag_seconds).alias("mean_lag_s"),
            F.max(lag_seconds).alias("max_lag_s"),
        )
    )


def _classify_sync_status(
    chunks: DataFrame, entries: DataFrame, model_id: str
) -> DataFrame:
    """Return each key in either table with its current hash and sync status (`standing`)."""
    index_state = entries.select(
        "chunk_id",
        F.col("content_hash").alias("embedded"),
        _has_model_embedding(model_id).alias("usable"),
    )
    sync_status = (
        F.when(F.col("embedded").isNull(), "missing")
        .when(F.col("content_hash").isNull(), "orphaned")
        .when(F.col("usable") & (F.col("embedded") == F.col("content_hash")), "indexed")
        .otherwise("stale")
    )
    joined = get_latest_chunks(hash_content(chunks)).join(
        index_state, "chunk_id", "full"
    )
    return joined.select("chunk_id", "content_hash", sync_status.alias("standing"))


def _has_model_embedding(model_id: str) -> Column:
    return (F.col("model_id") == model_id) & F.col("embedding").isNotNull()
