"""Grid-partitioned join of two large tables, using a few long tasks to limit row replication."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagework.search.blocks import (
    DEFAULT_BLOCK_ROWS,
    ScanKernel,
    get_max_block_rows,
    coalesce_batches,
)
from passagework.session import get_task_slots

# Approximate maximum shard size per task. The effective limit scales with the block size.
SHARD_BYTES = 192 << 20
# Estimated per-row overhead for ids and Spark's row format, excluding the vector.
ID_BYTES = 100
# Number of blocks from each side that a task processes at a time.
MAX_CONCURRENT_BLOCKS = 2

_MAX_SEQUENCE_NUMBER = 2**31 - 1


@dataclass(frozen=True)
class GridJoin:
    """Partitions the left table into `lanes` and the right into `shards`, with one task per pair.

    Each task buffers its right partition in memory and streams its left partition. Tasks only
    outnumber cores once shards would exceed `SHARD_BYTES`, so until then the shuffle size is
    linear in the table sizes.
    """

    lanes: int
    shards: int

    @classmethod
    def of(cls, spark: SparkSession, left_bytes: int, right_bytes: int) -> GridJoin:
        """Return the grid that minimizes shuffle read per core for the given table sizes."""
        slots = get_task_slots(spark)
        min_shards = max(
            ceil(
                right_bytes
                / SHARD_BYTES
                * DEFAULT_BLOCK_ROWS
                / get_max_block_rows(spark)
            ),
            2,
        )

        def bytes_per_core(grid: GridJoin) -> float:
            shuffle_bytes = grid.shards * left_bytes + grid.lanes * right_bytes
            return shuffle_bytes / min(grid.lanes * grid.shards, slots)

        shard_counts = range(min_shards, max(min_shards, slots) + 1)
        return min(
            (cls(max(slots // shards, 1), shards) for shards in shard_counts),
            key=bytes_per_core,
        )

    def shard_of(self, *key: str) -> Column:
        """Return a uniformly distributed shard id from the hash of `key`."""
        return F.pmod(F.xxhash64(*key), F.lit(self.shards))

    def in_every_shard(self, left: DataFrame) -> DataFrame:
        """Replicate each row once per shard, adding a `shard` column."""
        return left.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1)))
        )

    def meet(
        self,
        left: DataFrame,
        right: DataFrame,
        left_key: Sequence[str],
        kernel: ScanKernel,
        schema: StructType,
        right_order: str | None = None,
    ) -> DataFrame:
        """Apply `kernel` to each block of `left` rows and the `right` rows with the same `shard`.

        The right rows are sorted by the integer column `right_order`, if given.
        """
        max_rows = MAX_CONCURRENT_BLOCKS * get_max_block_rows(left.sparkSession)

        def assign_tasks(
            df: DataFrame, side: str, lane: Column, sort_key: Column
        ) -> DataFrame:
            return df.withColumn("lane", lane).select(
                (F.col("lane") * self.shards + F.col("shard"))
                .cast("int")
                .alias("task"),
                sort_key.alias("turn"),
                F.struct(*df.drop("shard").columns).alias(side),
            )

        def join_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            right_batches: list[pa.RecordBatch] = []

            def stream_left_batches() -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    if len(right_rows := batch["right"].drop_null()):
                        right_batches.append(
                            pa.RecordBatch.from_struct_array(right_rows)
                        )
                    if len(left_rows := batch["left"].drop_null()):
                        yield pa.RecordBatch.from_struct_array(left_rows)

            for block in coalesce_batches(stream_left_batches(), max_rows):
                for result in kernel(block, coalesce_batches(right_batches, max_rows)):
                    yield from result.to_batches()

        hashed_lane = F.pmod(F.hash(*left_key), F.lit(self.lanes))
        all_lanes = F.explode(F.sequence(F.lit(0), F.lit(self.lanes - 1)))
        stream_side = assign_tasks(
            left, "left", hashed_lane, F.lit(_MAX_SEQUENCE_NUMBER)
        )
        build_side = assign_tasks(
            right, "right", all_lanes, F.col(right_order) if right_order else F.lit(0)
        )
        return (
            stream_side.unionByName(build_side, allowMissingColumns=True)
            .repartitionById(self.lanes * self.shards, "task")
            .sortWithinPartitions("turn")
            .select("left", "right")
            .mapInArrow(join_partition, schema)
        )
