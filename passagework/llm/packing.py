"""Pack tokenized documents into training sequences with online, bounded-space best-fit packing.

Each partition keeps a fixed number of open windows (partially filled sequences). A document is
assigned to the best-fitting window; if none fits, the fullest window is emitted and a new one is
opened. Underfilled windows are merged at the end, first within each partition and then across
partitions, so at most one window per partition is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import batched
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.llm.batches import iter_text_slices
from passagework.llm.corpus import sanitize_text
from passagework.llm.tokenizer import ID_DTYPE, SharedTokenizer
from passagework.sources.workspace import materialize_as_parquet

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
PIECE_SCHEMA = ", ".join(f"{name}: bigint" for name in PIECE_FIELDS)
WINDOW_SCHEMA = f"n_ids bigint, ids binary, pieces array<struct<{PIECE_SCHEMA}>>"
WINDOWS_PER_BATCH = 256
# Number of partitions whose underfilled windows are merged by a single task.
PARTITIONS_PER_MERGE = 1024
# `monotonically_increasing_id` stores the partition id above the lower 33 bits.
PARTITION_SHIFT = 33


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


@dataclass
class OpenSequence:
    """A sequence being packed, with capacity for `free` more tokens."""

    free: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece | None:
        """Append as much of `piece` as fits and return the remainder, if any."""
        head = piece.ids[: self.free]
        tail = piece.ids[self.free :]
        # Copy the slice so that a long-lived window does not keep the whole batch in memory.
        self.pieces.append(replace(piece, ids=head.copy()))
        self.free -= len(head)
        return (
            replace(piece, start=piece.start + len(head), ids=tail)
            if len(tail)
            else None
        )


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of bounded length.

    Attributes:
        sequence_length: maximum number of tokens per sequence.
        open_windows: maximum number of sequences a partition keeps open at once.
        max_padding: a window with more free space than this is filled by splitting a document
            before it is emitted. Otherwise, only documents longer than a sequence are split.
    """

    sequence_length: int = 2048
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.sequence_length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                f"sizes must be positive and the padding not negative, got {self}"
            )

    def pack(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return one row per sequence: `sequence_id`, `n_ids`, `ids` (uint32 bytes) and `pieces`.

        Each document is tokenized in full and terminated with `end_id`, so a null or empty text
        yields one token. Every row is packed, even if its integer id is null or duplicated. Other
        columns are ignored, and empty input yields no sequences. Sequence ids are unique but not
        consecutive.
        """
        tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
        texts = docs.select(F.col(id_col).cast("bigint"), sanitize_text(text_col)).toDF(
            "id", "text"
        )
        packed = texts.mapInArrow(
            lambda batches: _to_record_batches(
                self.fill(_tokenize_documents(batches, tokenizer, end_id))
            ),
            WINDOW_SCHEMA,
        )
        windows = materialize_as_parquet(
            packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")
        )
        is_underfilled = F.col("n_ids") < self.sequence_length - self.max_padding
        merge_key = F.floor(
            F.shiftright("sequence_id", PARTITION_SHIFT) / PARTITIONS_PER_MERGE
        )
        merge_groups = (
            windows.where(is_underfilled)
            .withColumn("merger", merge_key)
            .groupBy("merger")
        )
        merged = merge_groups.applyInArrow(
            lambda table: self._merge_rows(table), windows.schema
        )
        return windows.where(~is_underfilled).union(merged)

    def fill(self, documents: Iterable[Piece]) -> Iterator[OpenSequence]:
        """Pack a stream of documents. Only the last window can exceed `max_padding`."""
        by_free_space = attrgetter("free")
        windows: list[OpenSequence] = []
        for piece in documents:
            while piece:
                best_fit = bisect_left(windows, len(piece.ids), key=by_free_space)
                if best_fit < len(windows):
                    window = windows.pop(best_fit)
                elif (
                    len(windows) < self.open_windows
                    or len(piece.ids) >= self.sequence_length
                ):
                    window = OpenSequence(self.sequence_length)
                elif (window := windows.pop(0)).free <= self.max_padding:
                    yield window
                    continue
                piece = window.take(piece)
                if window.free:
                    insort(windows, window, key=by_free_space)
                else:
                    yield window
        yield from self._merge(windows)

    def padded(self, sequences: DataFrame, pad_id: int) -> DataFrame:
        """Right-pad `ids` with `pad_id`, except in sequences whose length is a power of two."""
        target_length = F.when(F.bit_count("n_ids") == 1, F.col("n_ids")).otherwise(
            self.sequence_length
        )
        target_bytes = (target_length * ID_DTYPE.itemsize).cast("int")
        padding = F.lit(np.array(pad_id, ID_DTYPE).tobytes())
        return sequences.withColumn("ids", F.rpad("ids", target_bytes, padding))

    def _merge(self, windows: Iterable[OpenSequence]) -> Iterator[OpenSequence]:
        """Merge windows by moving pieces from the emptiest into the fullest."""
        pending = deque(sorted(windows, key=attrgetter("free")))
        while pending:
            fullest = pending.popleft()
            while pending and fullest.free > self.max_padding:
                emptiest = pending[-1]
                piece = emptiest.pieces.pop()
                emptiest.free += len(piece.ids)
                if remainder := fullest.take(piece):
                    emptiest.take(remainder)
                if not emptiest.pieces:
                    pending.pop()
            yield fullest

    def _merge_rows(self, table: pa.Table) -> pa.Table:
        table, windows = table.sort_by("sequence_id"), []
        for row in table.to_pylist():
            ids = np.frombuffer(row["ids"], ID_DTYPE)
            windows.append(OpenSequence(self.sequence_length))
            for piece in row["pieces"]:
                token_ids = ids[piece["offset"] :][: piece["length"]]
                windows[-1].take(
                    Piece(
                        piece["doc_id"], piece["doc_tokens"], piece["start"], token_ids
                    )
                )
        merged = pa.Table.from_batches(_to_record_batches(self._merge(windows)))
        return merged.add_column(0, "sequence_id", table["sequence_id"][: len(merged)])


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with `sequence_id`, the `PIECE_FIELDS` and its slice of `ids`."""
    byte_offset, byte_length = (
        (F.col(name) * ID_DTYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    pieces = sequences.select("sequence_id", F.inline("pieces"), "ids")
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, byte_length))


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer, end_id: int
) -> Iterator[Piece]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            ids, offsets = tokenizer.encoder().encode(batch["text"][row_slice], end_id)
            for doc_id, token_ids in zip(
                batch["id"][row_slice].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                yield Piece(doc_id, len(token_ids), 0, token_ids)


def _to_record_batches(windows: Iterable[OpenSequence]) -> Iterator[pa.RecordBatch]:
    piece_type = pa.struct([(name, pa.int64()) for name in PIECE_FIELDS])
    schema = pa.schema(
        {"n_ids": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(piece_type)}
    )
    for batch in batched(windows, WINDOWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist([_to_row(window) for window in batch], schema)


def _to_row(window: OpenSequence) -> dict:
    pieces, offset = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {
        "n_ids": offset,
        "ids": b"".join(p.ids for p in window.pieces),
        "pieces": pieces,
    }
