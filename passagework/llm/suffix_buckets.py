"""Task-local suffix sorting and minimizer selection over a bounded byte array."""

from __future__ import annotations

import numpy as np

# The q-grams used for the initial buckets fit in one machine word.
GRAM_BYTES = 8
POSITION_BITS = 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort all suffixes by their first `depth` bytes and return each suffix's bucket rank.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are first bucketed by
    their leading q-gram. Suffixes in a bucket share a prefix, so they are sorted by the bucket
    pointers of the suffixes at a later offset. The updated pointers are the sort keys for the
    next iteration, which doubles the sorted prefix length. Singleton buckets are not revisited.
    """
    size = len(data)
    prefix_len = min(GRAM_BYTES, depth)
    keys = _pack_ngrams(data, prefix_len)
    pointers = np.zeros(size + depth, np.int64)
    suffixes = ranks = np.arange(size)
    while suffixes.size:
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        pointers[suffixes] = np.maximum.accumulate(ranks * is_boundary[:-1])
        if prefix_len == depth:
            break
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        suffixes = suffixes[is_tied]
        ranks = ranks[is_tied]
        offset = min(prefix_len, depth - prefix_len)
        keys = pointers[suffixes] * size + pointers[suffixes + offset]
        prefix_len += offset
    return pointers[:size]


def find_minimizers(
    data: np.ndarray, depth: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of the minimizer of each `depth`-byte window in `data`.

    The minimizer is the window's leftmost `anchor_bytes`-byte q-gram with the smallest hash
    (Roberts et al., 2004). It depends only on the window's contents, so identical windows have
    the same minimizer, as do most adjacent ones. `data` must be shorter than `2 ** POSITION_BITS`.
    """
    gram_len = min(GRAM_BYTES, anchor_bytes)
    hashes = _mix_hash(_pack_ngrams(data, gram_len))[: len(data) - gram_len + 1]
    while step := min(gram_len, anchor_bytes - gram_len):
        hashes = _mix_hash(hashes[:-step] * HASH_MULTIPLIER + hashes[step:])
        gram_len += step
    min_keys = hashes << POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    grams_compared = 1
    grams_per_window = depth - anchor_bytes + 1
    while step := min(grams_compared, grams_per_window - grams_compared):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        grams_compared += step
    positions = (min_keys & ((1 << POSITION_BITS) - 1)).view(np.int64)
    return hashes.view(np.int64)[positions], positions


def _pack_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Pack the `length` bytes at each position into an integer, preserving lexicographic order."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    return words >> 8 * (GRAM_BYTES - length)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * HASH_MULTIPLIER
    return values ^ (values >> 32)
