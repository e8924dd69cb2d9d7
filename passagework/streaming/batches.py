"""Micro-batch stream processing with exactly-once table writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from passagework.session import using_settings
from passagework.sources.filesystem import MetadataStore
from passagework.sources.tables import KeyedTable, Table

# Streams without a watermark keep every ID in state, so the state store must be off-heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, where `rows` is the cached DataFrame and `size` is its row count.

    Spark replays the last batch after a failure. Non-idempotent writes should pass `stamp` as
    table properties, and be skipped if `is_in` reports that the batch is already committed.
    """

    rows: DataFrame
    size: int
    stream_id: str
    number: int

    @property
    def stamp(self) -> dict[str, int]:
        """The table property that marks this batch as committed."""
        return {f"stream_{self.stream_id}": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch was already committed to `table` with its `stamp`."""
        return self.stamp.items() <= table.properties.items()

    def append_once(self, table: Table, df: DataFrame) -> None:
        """Append `df` idempotently, skipping the write if this batch is already committed."""
        if not self.is_in(table):
            table.append(df, **self.stamp)


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location and trigger of a streaming query.

    If `every` is an interval such as '5 minutes', the query runs until it is stopped.
    Otherwise it processes all available data and then terminates.
    """

    location: str
    every: str | None = None

    def start(
        self, stream_df: DataFrame, handler: Callable[[MicroBatch], object]
    ) -> StreamingQuery:
        """Start a query that calls `handler` for each non-empty micro-batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = MetadataStore(batch_df.sparkSession, self.location).read_json(
                "metadata"
            )["id"]
            batch_df.persist()
            try:
                # State is only committed once all rows are read, which a replayed batch might skip.
                if row_count := batch_df.count():
                    handler(MicroBatch(batch_df, row_count, stream_id, batch_id))
            finally:
                batch_df.unpersist()

        return self._start(stream_df, process_batch, "append")

    def start_uncached(
        self, stream_df: DataFrame, handler: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Like `start`, but for a stateless stream whose rows are too large to cache."""
        return self._start(stream_df, lambda batch_df, _: handler(batch_df), "append")

    def start_upserts(
        self, aggregates_df: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Sync `table` with a streaming aggregation, upserting only the groups that changed."""
        table.create(aggregates_df.schema)
        return self._start(
            aggregates_df, lambda batch_df, _: table.merge(batch_df), "update"
        )

    def _start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        # The query copies the session configuration when it starts.
        with using_settings(stream_df.sparkSession, ROCKSDB_STATE_STORE_CONF):
            return writer.option("checkpointLocation", self.location).start()
