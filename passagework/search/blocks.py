"""Block nested-loop joins that compare two tables without materializing their cross product.

Exact search scores every question against every entry. This runs as matrix products inside tasks:
a kernel receives one bounded block from each side and returns only the few qualifying rows. The
index is scanned without a shuffle. Only self-joins are shuffled into tiles, which are assigned by
id hash to avoid skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil, isqrt

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagework.session import get_shuffle_partitions, get_task_slots
from passagework.sources.workspace import split_into_hash_buckets, resolve_work_dir

# Approximate maximum rows per block. Override it by setting BLOCK_ROWS_CONF on the session.
DEFAULT_BLOCK_ROWS = 16_384
BLOCK_ROWS_CONF = "spark.passagework.blockRows"
BLOCK_BYTES = 64 << 20
# Multiplier on the row limit for broadcast blocks, which must still fit within BLOCK_BYTES.
BLOCKS_PER_SCAN = 8
# Input batches are coalesced into blocks up to this size. A kernel needs several times as much.
MAX_INPUT_BLOCK_BYTES = 16 << 20

ScanKernel = Callable[[pa.Table, Iterable[pa.Table]], Iterable[pa.Table]]
"""Maps one left block and all of a task's right blocks to batches of output rows."""


def get_max_block_rows(spark: SparkSession) -> int:
    """Return the configured row limit per block."""
    return int(spark.conf.get(BLOCK_ROWS_CONF, str(DEFAULT_BLOCK_ROWS)))


def count_required_blocks(left: DataFrame, row_bytes: Column) -> int:
    """Return how many broadcast blocks `left` needs to stay within the row and byte limits."""
    num_rows, num_bytes = left.agg(
        F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))
    ).first()
    return ceil(
        max(
            num_rows / (BLOCKS_PER_SCAN * get_max_block_rows(left.sparkSession)),
            num_bytes / BLOCK_BYTES,
        )
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches while they fit within `max_rows` and `MAX_INPUT_BLOCK_BYTES`."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        if buffer and (
            num_rows + batch.num_rows > max_rows
            or num_bytes + batch.nbytes > MAX_INPUT_BLOCK_BYTES
        ):
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
        buffer.append(batch)
        num_rows = num_rows + batch.num_rows
        num_bytes = num_bytes + batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


@dataclass(frozen=True)
class BlockJoinSpec:
    """Defines a block join: the pairwise kernel, its output schema and each side's id columns.

    In a broadcast scan, the optional `sweep` replaces `kernel`, and the optional `finish` reduces
    the output of all tasks before anything is written.
    """

    kernel: Callable[[pa.Table, pa.Table], pa.Table]
    schema: StructType | str
    left_id: Sequence[str]
    right_id: Sequence[str]
    sweep: ScanKernel | None = None
    finish: Callable[[DataFrame], DataFrame] | None = None

    def between(
        self, left: DataFrame, right: DataFrame, row_bytes: Column
    ) -> DataFrame:
        """Compare every left row with every right row once, without shuffling `right`.

        `left` is first split into bounded blocks based on its row count and per-row size
        (`row_bytes`). The blocks are broadcast one at a time, each with its own scan of `right`.
        """
        return self.in_scans(left, right, count_required_blocks(left, row_bytes))

    def in_scans(self, left: DataFrame, right: DataFrame, num_blocks: int) -> DataFrame:
        """Like `between`, with `num_blocks` precomputed by `count_required_blocks`."""
        spark = left.sparkSession
        if num_blocks <= 1:
            return self._scan(_broadcast_block(left), right)
        output_dir = resolve_work_dir(spark)
        for bucket_id, bucket in enumerate(
            split_into_hash_buckets(left, self.left_id, num_blocks)
        ):
            left_broadcast = _broadcast_block(bucket)
            result = self._scan(left_broadcast, right)
            result.write.parquet(f"{output_dir}/{bucket_id}")
            left_broadcast.destroy()
        return spark.read.schema(result.schema).parquet(
            output_dir, recursiveFileLookup=True
        )

    def within(self, df: DataFrame) -> DataFrame:
        """Self-join `df`, computing only the upper triangle of the tile matrix."""
        spark = df.sparkSession
        num_blocks = max(
            ceil(df.count() / get_max_block_rows(spark)),
            isqrt(2 * get_task_slots(spark)),
        )
        block_id = F.pmod(F.hash(*self.left_id), F.lit(num_blocks))
        diagonal_tile = block_id * num_blocks + block_id
        return self._in_tiles(
            df,
            F.sequence(diagonal_tile, block_id * num_blocks + num_blocks - 1),
            df.toDF(*df.columns),
            F.sequence(block_id, diagonal_tile, F.lit(num_blocks)),
        )

    def _scan(self, left_broadcast: Broadcast[pa.Table], right: DataFrame) -> DataFrame:
        kernel = self.kernel
        sweep = self.sweep
        max_rows = get_max_block_rows(right.sparkSession)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            left = left_broadcast.value
            blocks = coalesce_batches(batches, max_rows)
            for output in (
                sweep(left, blocks)
                if sweep
                else (kernel(left, block) for block in blocks)
            ):
                yield from output.to_batches()

        if sweep:
            # Each task emits output for every left row, so the task count must not grow with `right`.
            right = right.coalesce(get_task_slots(right.sparkSession))
        result = right.mapInArrow(scan_partition, self.schema)
        return self.finish(result) if self.finish else result

    def _in_tiles(
        self, left: DataFrame, left_tiles: Column, right: DataFrame, right_tiles: Column
    ) -> DataFrame:
        kernel = self.kernel
        num_partitions = get_shuffle_partitions(left.sparkSession)
        # Tiles are small but compute-intensive. Partitioning directly by tile id keeps Spark from
        # coalescing them or hashing several into one task while other cores sit idle.
        left_groups, right_groups = (
            df.withColumn("tile", F.explode(tiles))
            .repartitionById(num_partitions, "tile")
            .groupBy("tile")
            for df, tiles in ((left, left_tiles), (right, right_tiles))
        )
        return left_groups.cogroup(right_groups).applyInArrow(
            lambda left_block, right_block: kernel(left_block, right_block), self.schema
        )


def _broadcast_block(block: DataFrame) -> Broadcast[pa.Table]:
    """Broadcast a bounded block as one Arrow chunk, so tasks need not concatenate their own copy."""
    return block.sparkSession.sparkContext.broadcast(block.toArrow().combine_chunks())
