"""Exact substring deduplication of a corpus, using a sharded suffix array.

A *window* is the first `min_bytes` bytes of a suffix. A suffix array of the whole corpus would be
many times its size, so it is built in shards, and only where a duplicate is possible:

1. Each window gets an anchor, a q-gram minimizer of its own bytes. Equal windows share an anchor,
   as do runs of adjacent windows, which are shuffled together as one *fragment*.
2. A fragment whose anchor occurs once in the corpus is alone in its bucket and needs no sorting.
   In a skewed bucket, too large for one task, identical fragments are deduplicated before the
   shuffle, and the rest are split by longer anchors, repeatedly if necessary.
3. Fragments are partitioned by anchor. Each task sorts their suffixes by bucket-pointer refinement
   and emits the earliest window of each final bucket.
4. All other windows of those fragments are duplicates, and the bytes they cover are removed.

Hashes are only used to partition the windows. Equality is decided by comparing their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    iter_text_slices,
    find_true_runs,
)
from passagework.llm.corpus import SkewedKeys, deduplicate_by_id
from passagework.llm.suffix_buckets import find_minimizers, compute_bucket_pointers
from passagework.sources.workspace import materialize_as_parquet

# Compute anchors for this many windows at a time, so that the arrays fit in the CPU cache.
WINDOWS_PER_BATCH = 1 << 15
MIN_BYTES_UPPER_BOUND = 1 << 16
SORT_BATCH_BYTES = 1 << 18
# Initial anchor length as a fraction of the window length: long enough to rarely match by chance,
# short enough to be shared by many adjacent windows.
ANCHOR_LENGTH_RATIO = 0.32
RUN_SCHEMA = "id bigint, start int, windows int"
FRAGMENT_SCHEMA = f"{RUN_SCHEMA}, anchor bigint, data binary"


@dataclass(frozen=True)
class SuffixDedup:
    """Removes substrings that duplicate earlier text in the corpus.

    Attributes:
        min_bytes: a byte is removed if it is covered by a substring of this length that also
            starts earlier, in the same document or in one with a smaller id. Substrings may
            overlap, never cross documents, and are matched against the original input.
        bucket_bytes: an anchor is split if the total size of its fragments exceeds this.
    """

    min_bytes: int = 100
    bucket_bytes: int = 1 << 19

    def __post_init__(self) -> None:
        if not 1 <= self.min_bytes <= MIN_BYTES_UPPER_BOUND:
            raise ValueError(
                f"min_bytes must be 1 to {MIN_BYTES_UPPER_BOUND}, got {self.min_bytes}"
            )

    def apply(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each document's integer id, `n_bytes`, removed `spans` and `kept` bytes.

        A span is a maximal removed range, as byte offsets `start` and `end`. `kept` is binary
        because a span may end inside a character. Texts are never truncated, and a null text is
        treated as empty. Rows with a null id are dropped, and for duplicate ids the greatest text
        is used. Other columns are ignored, and empty input gives empty output.
        """
        data = F.coalesce(text_col, F.lit("")).cast("binary")
        texts = docs.select(F.col(id_col).cast("bigint"), data).toDF("id", "data")
        texts = deduplicate_by_id(texts, "id", "data")
        candidates = materialize_as_parquet(self._suspects(texts))
        fragments = self._uncrowded(
            materialize_as_parquet(self._fragments(texts, candidates))
        ).repartition("anchor")
        first_occurrences = fragments.sortWithinPartitions("anchor").mapInArrow(
            self._firsts, RUN_SCHEMA
        )
        run_list = F.collect_list(F.struct("start", "windows")).alias("firsts")
        joined = texts.join(candidates, "id", "left").join(
            materialize_as_parquet(first_occurrences.groupBy("id").agg(run_list)),
            "id",
            "left",
        )
        spans_type = "array<struct<start: bigint, end: bigint>>"
        schema = f"id bigint, n_bytes bigint, spans {spans_type}, kept binary"
        return joined.mapInArrow(self._cut, schema).withColumnRenamed("id", id_col)

    def _suspects(self, texts: DataFrame) -> DataFrame:
        """Return each document's duplicate candidates: runs whose anchor occurs more than once."""
        runs = texts.mapInArrow(
            self._anchored_runs,
            f"{RUN_SCHEMA}, anchor bigint, salt int, repeats boolean",
        )
        is_shared = F.count("*").over(Window.partitionBy("anchor", "salt")) > 1
        candidates = runs.withColumn("shared", is_shared).where("repeats OR shared")
        run_list = F.collect_list(F.struct("start", "windows", "anchor"))
        return candidates.groupBy("id").agg(run_list.alias("suspects"))

    def _fragments(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        runs = texts.join(candidates, "id").select("id", F.inline("suspects"), "data")
        return runs.withColumn(
            "data", F.substring("data", F.col("start") + 1, self._size())
        )

    def _uncrowded(self, fragments: DataFrame) -> DataFrame:
        """Lengthen skewed anchors until no skew remains or the anchors span whole windows."""
        unskewed_dfs = []
        anchor_bytes = self._first_anchor_bytes()
        while anchor_bytes < self.min_bytes:
            skewed_keys = SkewedKeys(
                fragments, "anchor", self.bucket_bytes, self._size()
            )
            if not skewed_keys.exist():
                break
            with_parts_df = skewed_keys.with_parts(fragments)
            unskewed_dfs.append(with_parts_df.where("parts = 1").drop("parts"))
            anchor_bytes = (anchor_bytes + self.min_bytes + 1) // 2
            split_fn = partial(self._split, anchor_bytes=anchor_bytes)
            skewed_df = _deduplicate_fragments(with_parts_df.where("parts > 1"))
            fragments = materialize_as_parquet(
                skewed_df.mapInArrow(split_fn, FRAGMENT_SCHEMA)
            )
        else:
            fragments = _deduplicate_fragments(fragments)
        return reduce(DataFrame.unionByName, unskewed_dfs, fragments)

    def _anchored_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split texts into runs of windows that share an anchor.

        Only an anchor's first occurrence in a batch gets salt 0, to match it across batches. Later
        ones are already known to repeat and get other salts, so a hot anchor cannot skew a task.
        """
        for batch in batches:
            data, offsets = get_bytes_and_offsets(batch["data"])
            if len(data) < self.min_bytes:
                continue
            starts, window_counts, anchors, repeats_in_run = self._runs_in(
                data, offsets, self._first_anchor_bytes()
            )
            _, first_indices, inverse, counts = np.unique(anchors, True, True, True)
            salt = (starts + 1).astype(np.int32)
            salt[first_indices] = 0
            rows = np.searchsorted(offsets, starts, "right") - 1
            runs = _make_run_columns(
                batch["id"].take(rows), starts - offsets[rows], window_counts
            )
            is_repeated = repeats_in_run | (counts[inverse] > 1)
            yield pa.record_batch(
                {**runs, "anchor": anchors, "salt": salt, "repeats": is_repeated}
            )

    def _split(
        self, batches: Iterator[pa.RecordBatch], anchor_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        """Split fragments into smaller ones using longer anchors."""
        for input_batch in batches:
            for batch in (
                input_batch[rows] for rows in iter_text_slices(input_batch["data"])
            ):
                data, offsets = get_bytes_and_offsets(batch["data"])
                starts, window_counts, anchors, _ = self._runs_in(
                    data, offsets, anchor_bytes
                )
                sizes = window_counts + self.min_bytes - 1
                fragment_data = to_binary_array(
                    data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
                ).cast(pa.binary())
                runs = _map_runs_to_documents(batch, offsets, starts, window_counts)
                yield pa.record_batch(
                    {**runs, "anchor": anchors, "data": fragment_data}
                )

    def _runs_in(
        self, data: np.ndarray, offsets: np.ndarray, anchor_bytes: int
    ) -> list[np.ndarray]:
        """Return each run's start, length and anchor, and whether the anchor repeats within it."""
        chunk_results = []
        for chunk_start in range(0, len(data) - self.min_bytes + 1, WINDOWS_PER_BATCH):
            chunk = data[
                chunk_start : chunk_start + WINDOWS_PER_BATCH + self.min_bytes - 1
            ]
            hashes, positions = find_minimizers(chunk, self.min_bytes, anchor_bytes)
            lo, hi = np.searchsorted(
                offsets, [chunk_start + 1, chunk_start + len(chunk)]
            )
            boundaries = offsets[lo:hi] - chunk_start
            is_valid = np.ones(len(hashes), bool)
            for boundary in boundaries:
                is_valid[max(boundary - self.min_bytes + 1, 0) : boundary] = False
            anchor_changes = np.flatnonzero(hashes[1:] != hashes[:-1]) + 1
            starts, ends = find_true_runs(
                is_valid, np.append(anchor_changes, boundaries.clip(max=len(hashes)))
            )
            repeats_in_run = positions[starts] != positions[ends - 1]
            chunk_results.append(
                (chunk_start + starts, ends - starts, hashes[starts], repeats_in_run)
            )
        return list(map(np.concatenate, zip(*chunk_results)))

    def _first_anchor_bytes(self) -> int:
        return max(round(ANCHOR_LENGTH_RATIO * self.min_bytes), 1)

    def _size(self) -> Column:
        """Return an expression for a fragment's size in bytes."""
        return F.col("windows") + self.min_bytes - 1

    def _firsts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort the fragments' suffixes and yield the runs of windows that are first occurrences."""
        for fragments in _rebatch_by_anchor(batches):
            fragments = fragments.sort_by([("id", "ascending"), ("start", "ascending")])
            dictionary_indices = fragments["data"].dictionary_encode().indices
            fragments = fragments.take(
                np.unique(dictionary_indices, return_index=True)[1]
            )
            data, offsets = get_bytes_and_offsets(fragments["data"])
            window_offsets = concat_ranges(
                offsets[:-1], np.diff(offsets) - self.min_bytes + 1
            )
            buckets = compute_bucket_pointers(data, self.min_bytes)[window_offsets]
            earliest_offsets = np.full(len(data), len(data))
            np.minimum.at(earliest_offsets, buckets, window_offsets)
            is_first = np.zeros(len(data), bool)
            is_first[earliest_offsets[buckets]] = True
            starts, ends = find_true_runs(is_first, offsets)
            yield pa.record_batch(
                _map_runs_to_documents(fragments, offsets, starts, ends - starts)
            )

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove the bytes of every candidate window that is not a first occurrence."""
        for input_batch in batches:
            for batch in (
                input_batch[rows] for rows in iter_text_slices(input_batch["data"])
            ):
                data, offsets = get_bytes_and_offsets(batch["data"])
                is_removed = np.zeros(len(data), bool)
                is_removed[_get_window_offsets(batch["suspects"], offsets)] = True
                is_removed[_get_window_offsets(batch["firsts"], offsets)] = False
                covered_bytes = 1
                while step := min(covered_bytes, self.min_bytes - covered_bytes):
                    is_removed[step:] |= is_removed[:-step]
                    covered_bytes += step
                starts, ends = find_true_runs(is_removed, offsets)
                span_offsets = np.searchsorted(starts, offsets)
                doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
                spans = pa.record_batch(
                    {"start": starts - doc_starts, "end": ends - doc_starts}
                )
                deduplicated = to_binary_array(
                    data[~is_removed],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "n_bytes": np.diff(offsets),
                        "spans": pa.ListArray.from_arrays(
                            span_offsets, spans.to_struct_array()
                        ),
                        "kept": deduplicated.cast(pa.binary()),
                    }
                )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct("id", "start", "windows")).alias("first")
    return (
        fragments.groupBy("anchor", "data")
        .agg(first_occurrence)
        .select("first.*", "anchor", "data")
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup fragments sorted by anchor into small batches, keeping each anchor in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for rows in iter_text_slices(batch["data"], SORT_BATCH_BYTES):
            combined = pa.concat_batches([*pending, batch[rows]])
            anchors = combined["anchor"].to_numpy()
            last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
            pending = [combined[last_anchor_start:]]
            if last_anchor_start:
                yield combined[:last_anchor_start]
    yield from pending


def _make_run_columns(
    ids: pa.Array, starts: np.ndarray, window_counts: np.ndarray
) -> dict:
    return {
        "id": ids,
        "start": starts.astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }


def _map_runs_to_documents(
    fragments: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> dict:
    """Return run columns with `starts` mapped from the fragment buffer to document offsets."""
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts_in_doc = fragments["start"].to_numpy()[rows] + starts - offsets[rows]
    return _make_run_columns(fragments["id"].take(rows), starts_in_doc, window_counts)


def _get_window_offsets(runs: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of every window in `runs` within the concatenated documents."""
    doc_starts = np.repeat(
        offsets[:-1], pc.list_value_length(runs).fill_null(0).to_numpy()
    )
    flat_runs = runs.flatten()
    return concat_ranges(
        doc_starts + flat_runs.field("start").to_numpy(),
        flat_runs.field("windows").to_numpy(),
    )
