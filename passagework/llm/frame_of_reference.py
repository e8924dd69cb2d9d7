"""Patched frame-of-reference (PFOR) encoding of 32-bit ids (Zukowski et al., 2006).

Ids are encoded in blocks of 128, as deltas from the block's minimum. The block layout is:

    minimum (4 bytes) | width | number of exceptions | bytes per exception (1 byte each)
    `width` bit planes of 16 bytes: the low bits of all 128 deltas, lowest plane first
    for each delta too large for `width`: its position (1 byte) and its remaining high bits

All values are little-endian. An index of block byte offsets allows random access to any block.
"""

from __future__ import annotations

from math import ceil

import numpy as np

from passagework.llm.batches import lengths_to_offsets

IDS_PER_BLOCK = 128
PLANE_BYTES = IDS_PER_BLOCK // 8
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("entry", "u1")]
)
EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])


def encode_blocks(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array of ids, returning the bytes and the block offsets.

    The offsets end with the total size in bytes. Each block uses the smallest bit width that fits
    `percentile` percent of its deltas. The last block is padded with the last id.
    """
    blocks = np.pad(ids.astype("<u4"), (0, -len(ids) % IDS_PER_BLOCK), "edge").reshape(
        -1, IDS_PER_BLOCK
    )
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    headers["width"] = _bit_lengths(
        np.sort(blocks)[:, ceil(percentile / 100 * IDS_PER_BLOCK) - 1]
    )
    high_bits = blocks >> headers["width"][:, None]
    outliers = np.flatnonzero(high_bits)
    headers["exceptions"] = np.bincount(
        outliers // IDS_PER_BLOCK, minlength=len(blocks)
    )
    headers["entry"] = 1 + (_bit_lengths(high_bits.max(axis=1)) + 7) // 8

    exceptions = np.zeros((len(blocks), headers["exceptions"].max()), EXCEPTION_DTYPE)
    exception_mask = _prefix_mask(headers["exceptions"])
    exceptions["place"][exception_mask] = outliers % IDS_PER_BLOCK
    exceptions["high"][exception_mask] = high_bits.ravel()[outliers]
    byte_planes = [
        (blocks >> shift).astype(np.uint8)
        for shift in range(0, headers["width"].max(), 8)
    ]
    bit_planes = [
        np.packbits(byte_planes[bit // 8] & (1 << bit % 8), bitorder="little")
        for bit in range(headers["width"].max())
    ]
    fields = [
        f.view(np.uint8).reshape(len(blocks), -1)
        for f in (headers, *bit_planes, exceptions)
    ]
    used_mask = _used_bytes_mask(headers)
    return np.hstack(fields)[used_mask], lengths_to_offsets(used_mask.sum(axis=1))


def decode_blocks(
    data: np.ndarray, block_starts: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Decode the ids in the non-empty range `[start, stop)`, reading only the blocks it spans."""
    offsets = block_starts[start // IDS_PER_BLOCK : ceil(stop / IDS_PER_BLOCK) + 1]
    headers = (
        data[offsets[:-1, None] + np.arange(HEADER_DTYPE.itemsize)]
        .view(HEADER_DTYPE)
        .ravel()
    )
    used_mask = _used_bytes_mask(headers)
    fields = np.zeros(used_mask.shape, np.uint8)
    fields[used_mask] = data[offsets[0] : offsets[-1]]
    plane_starts = HEADER_DTYPE.itemsize + PLANE_BYTES * np.arange(
        headers["width"].max() + 1
    )
    _, *bit_planes, exceptions = np.split(fields, plane_starts, axis=1)

    byte_planes = np.zeros((4, len(headers) * IDS_PER_BLOCK), np.uint8)
    for bit, plane in enumerate(bit_planes):
        byte_planes[bit // 8] |= np.unpackbits(plane, bitorder="little") * np.uint8(
            1 << bit % 8
        )
    blocks = np.stack(byte_planes, axis=1).view("<u4").reshape(-1, IDS_PER_BLOCK)
    exception_mask = _prefix_mask(headers["exceptions"])
    block_indices = np.nonzero(exception_mask)[0]
    patches = exceptions.copy().view(EXCEPTION_DTYPE)[exception_mask]
    blocks[block_indices, patches["place"]] |= (
        patches["high"] << headers["width"][block_indices]
    )
    blocks += headers["minimum"][:, None]
    return blocks.ravel()[start % IDS_PER_BLOCK :][: stop - start]


def _used_bytes_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes each block uses when fields are padded to their largest size."""
    plane_mask = np.repeat(_prefix_mask(headers["width"]), PLANE_BYTES, axis=1)
    entry_mask = np.arange(EXCEPTION_DTYPE.itemsize) < headers["entry"][:, None, None]
    exception_mask = (
        _prefix_mask(headers["exceptions"])[:, :, None] & entry_mask
    ).reshape(len(headers), -1)
    return np.hstack(
        [
            np.ones((len(headers), HEADER_DTYPE.itemsize), bool),
            plane_mask,
            exception_mask,
        ]
    )


def _prefix_mask(counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.max()) < counts[:, None]


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
