"""Check a stored index against its chunk table and repair any drift."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.models.embedders import Embedder
from passagework.operators.embedding import embed
from passagework.operators.index_health import (
    count_sync_statuses,
    plan_repairs,
    texts_to_embed,
)
from passagework.operators.relational import (
    first_per_key,
    salted_lookup_join,
    prefilter_by_keys,
)
from passagework.search.vector_index import ModelMismatchError, VectorIndex
from passagework.sources.tables import DELETED_COLUMN, KeyedTable
from passagework.sources.workspace import materialize

POLL_SECONDS = 15


class StaleIndexError(RuntimeError):
    """Raised when an index is required to be up to date but is not."""


@dataclass(frozen=True)
class IndexState:
    """Counts of indexed, missing, stale and orphaned keys, with the overall index state.

    `state` is the first that applies of 'UNKNOWN' (no index exists), 'FAILED' (the last sync
    failed; see `reason`), 'ONLINE' (the index exactly matches the table) and 'PENDING'.
    """

    indexed: int
    missing: int
    stale: int
    orphaned: int
    state: str
    reason: str | None = None


def get_index_state(chunks: DataFrame, index: VectorIndex) -> IndexState:
    """Compare the stored keys and hashes of an index with a chunk table. Nothing is written."""
    if not index.is_ready():
        return IndexState(
            0, chunks.select("chunk_id").distinct().count(), 0, 0, "UNKNOWN"
        )
    model_id = index.table.properties["model_id"]
    reason = index.last_failure()
    indexed_count, *drift_counts = count_sync_statuses(
        chunks, index.table.read(), model_id
    ).first()
    state = "FAILED" if reason else "PENDING" if any(drift_counts) else "ONLINE"
    return IndexState(indexed_count, *drift_counts, state, reason)


def wait_until_online(
    get_state: Callable[[], IndexState],
    timeout: float,
    poll_seconds: float = POLL_SECONDS,
) -> IndexState:
    """Poll `get_state` until it reports ONLINE. Raises on FAILED or after `timeout` seconds."""
    deadline = time.monotonic() + timeout
    while (status := get_state()).state != "ONLINE":
        if status.state == "FAILED" or (remaining := deadline - time.monotonic()) <= 0:
            raise StaleIndexError(f"the index is not online: {status}")
        time.sleep(min(poll_seconds, remaining))
    return status


def repair(index: KeyedTable, chunks: DataFrame, embedder: Embedder) -> DataFrame:
    """Reconcile `index` with `chunks` in a single commit and return the repair plan.

    Entries are deleted, copied or embedded as needed. The index has `chunk_id`, `source`,
    `content_hash`, `embedding` and `model_id` columns, and records its model in the `model_id`
    table property. Only texts with no reusable embedding are embedded, once each.
    """
    model_id = index.properties["model_id"]
    entries = index.read()
    if embedder.model_id != model_id:
        raise ModelMismatchError(
            f"the index was built with {model_id}, not {embedder.model_id}"
        )
    plan = materialize(plan_repairs(chunks, entries, model_id))
    if plan.isEmpty():
        return plan
    reusable_ids = plan.select(F.col("donor_id").alias("chunk_id")).dropna().distinct()
    reused_df = entries.join(reusable_ids, "chunk_id").select(
        "content_hash", "embedding"
    )
    vectors = reused_df.union(
        embed(texts_to_embed(plan, chunks), embedder).select(reused_df.columns)
    )
    versions = prefilter_by_keys(
        chunks.select("chunk_id", "source", "ingested_at"), plan, "chunk_id"
    )
    latest_sources = first_per_key(versions, ["chunk_id"], F.desc("ingested_at"))
    changes = salted_lookup_join(plan, vectors, "content_hash", ["chunk_id"]).join(
        latest_sources, "chunk_id", "left"
    )
    sync_cols = {
        "model_id": F.lit(model_id),
        "synced_at": F.current_timestamp(),
        DELETED_COLUMN: F.col("action") == "delete",
    }
    index.merge(
        changes.withColumns(sync_cols).select(
            "chunk_id", "source", *reused_df.columns, *sync_cols
        )
    )
    _, *drift_counts = count_sync_statuses(chunks, index.read(), model_id).first()
    if any(drift_counts):
        raise StaleIndexError(
            f"{sum(drift_counts)} keys of {index.path} are still wrong after a repair"
        )
    return plan
