"""Helpers for processing Arrow text batches as flat NumPy arrays with bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task's temporary arrays take tens of times this size, or of its longest text if that is larger.
SLICE_BYTES = 1 << 20
ROWS_PER_AGGREGATION = 400_000


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `target_bytes` each over non-null texts. No text is split.

    After the last slice, unused memory in the Arrow pool is released to the operating system.
    """
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    start_rows = np.unique(byte_offsets // target_bytes, return_index=True)[1].tolist()
    yield from map(slice, start_rows, [*start_rows[1:], len(texts)])
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(
    mask: np.ndarray, split_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of true runs in `mask`, split before `split_indices`."""
    previous = np.concatenate([[False], mask])
    current = np.concatenate([mask, [False]])
    is_boundary = previous != current
    is_boundary[split_indices] = True
    return np.flatnonzero(is_boundary & current), np.flatnonzero(is_boundary & previous)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at `offsets`, given in items, not bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_partial_counts(
    tables: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield partial sums of `count` by `keys`, buffering a bounded number of rows at a time."""
    buffered: list[pa.Table] = []
    for table in tables:
        buffered.append(table)
        if sum(map(len, buffered)) >= ROWS_PER_AGGREGATION:
            buffered = [sum_counts(buffered, keys)]
            if len(buffered[0]) >= ROWS_PER_AGGREGATION // 2:
                yield buffered.pop()
    if buffered:
        yield sum_counts(buffered, keys)


def sum_counts(tables: Sequence[pa.Table], keys: Sequence[str]) -> pa.Table:
    """Concatenate `tables`, group by `keys` and sum `count`."""
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.select([*keys, "count_sum"]).rename_columns([*keys, "count"])
