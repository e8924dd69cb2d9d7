"""On-disk storage of a corpus as one stream of token ids, in patched frame-of-reference blocks.

The directory holds two tables. `segments` has one file per shard (a range of document ids) and one
row per run of documents, with their ids and lengths, the encoded blocks and the block offsets.
`shards` holds each shard's start offset in the stream. Parquet is only a container for the encoded
bytes, so that Spark commits the files on any file system and task retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passagework.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    iter_text_slices,
)
from passagework.llm.corpus import sanitize_text
from passagework.llm.frame_of_reference import decode_blocks, encode_blocks
from passagework.llm.tokenizer import SharedTokenizer
from passagework.operators.relational import broadcast_if_small
from passagework.session import get_shuffle_partitions
from passagework.sources.workspace import SMALL_ROW_GROUP_OPTIONS

SEGMENT_SCHEMA = (
    "start_in_shard bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "block_starts array<bigint>, blocks binary"
)


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes the token stream at `path`. Ids are read as little-endian uint32 bytes."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        percentile: float = 90,
        shards: int | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> None:
        """Tokenize and write each full text, followed by `end_id`, ordered by integer document id.

        A null or empty text is written as just `end_id`. No rows are dropped: null ids sort first,
        and rows with the same id are ordered by text. Other columns are ignored, and empty input
        gives an empty stream. Fails if the directory already contains a stream.
        """
        if not 0 < percentile <= 100:
            raise ValueError(
                f"percentile must be above 0 and at most 100, got {percentile}"
            )
        texts = docs.select(F.col(id_col).cast("bigint"), sanitize_text(text_col)).toDF(
            "id", "text"
        )
        partitioned = texts.repartitionByRange(
            shards or get_shuffle_partitions(self.spark), "id"
        )
        tokenizer = SharedTokenizer(self.spark, tokenizer_path)
        encode = partial(
            _encode_segments, tokenizer=tokenizer, end_id=end_id, percentile=percentile
        )
        segments = partitioned.sortWithinPartitions("id", "text").mapInArrow(
            encode, SEGMENT_SCHEMA
        )
        writer = segments.withColumn("shard", F.spark_partition_id()).write
        writer.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
            f"{self.path}/segments", compression="none"
        )

        shard_sizes = (
            self._table("segments").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
        )
        shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
        shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
            f"{self.path}/shards"
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`."""
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self._placed_segments().mapInArrow(_decode_documents, schema)

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the stream range `[start, stop)` as consecutive rows of `start` and `ids`."""
        slice_start = F.greatest(F.lit(start) - F.col("start"), F.lit(0)).alias("first")
        slice_end = F.least(F.lit(stop) - F.col("start"), "n_ids").alias("end")
        segments = self._placed_segments().select(
            "start", "block_starts", "blocks", slice_start, slice_end
        )
        return segments.where(F.col("first") < F.col("end")).mapInArrow(
            _decode_excerpts, "start bigint, ids binary"
        )

    def _placed_segments(self) -> DataFrame:
        shards = broadcast_if_small(self._table("shards"), 32)
        start = F.col("shard_start") + F.col("start_in_shard")
        return self._table("segments").join(shards, "shard").withColumn("start", start)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


def _encode_segments(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    end_id: int,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    start_in_shard = 0
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            ids, offsets = tokenizer.encoder().encode(batch["text"][rows], end_id)
            blocks, block_starts = encode_blocks(ids, percentile)
            yield pa.record_batch(
                {
                    "start_in_shard": [start_in_shard],
                    "n_ids": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(offsets) - 1], batch["id"][rows]
                    ),
                    "doc_lengths": [np.diff(offsets)],
                    "block_starts": [block_starts],
                    "blocks": [blocks.tobytes()],
                }
            )
            start_in_shard += len(ids)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_struct_array():
            lengths = segment["doc_lengths"].values
            offsets = lengths_to_offsets(lengths.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary_array(
                        _decode_segment(segment, 0, offsets[-1]), offsets
                    ).cast(pa.binary()),
                }
            )


def _decode_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_struct_array():
            segment_start, slice_start, slice_end = (
                segment[name].as_py() for name in ("start", "first", "end")
            )
            ids = _decode_segment(segment, slice_start, slice_end)
            yield pa.record_batch(
                {"start": [segment_start + slice_start], "ids": [ids.tobytes()]}
            )


def _decode_segment(segment: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    data = np.frombuffer(segment["blocks"].as_buffer(), np.uint8)
    return decode_blocks(data, segment["block_starts"].values.to_numpy(), start, stop)
