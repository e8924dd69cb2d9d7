"""Splitting and lookup of pre-tokens, the substrings that a tokenizer encodes independently."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from passagework.llm.batches import to_binary_array, get_bytes_and_offsets

# A key stores the pre-token's bytes, with the last byte reserved for its length.
KEY_BYTES = 24
MAX_LOAD_FACTOR = 0.7
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def split_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pre-tokens and return it with each text's offsets into it.

    Splits only at boundaries common to all word-splitting patterns: before a space or line feed
    that follows non-whitespace, and between an ASCII letter and sentence punctuation. The
    tokenizer applies any finer splits within each pre-token.
    """
    data, offsets = get_bytes_and_offsets(texts)
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    candidates = np.flatnonzero(np.isin(np.arange(256), list(b" \n.,:;!?"))[data])
    prev1 = padded[candidates + 2]
    prev2 = padded[candidates + 1]
    prev3 = padded[candidates]
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    # All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    after_whitespace = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | np.isin(prev3, [0xE1, 0xE2, 0xE3])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        data[candidates] <= 0x20, ~after_whitespace, after_letter
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def pack_pretoken_keys(pretokens: pa.Array) -> np.ndarray:
    """Pack each pre-token into three 64-bit words. Oversized pre-tokens get an all-zero key."""
    data, offsets = get_bytes_and_offsets(pretokens)
    lengths = np.diff(offsets)
    lengths[lengths >= KEY_BYTES] = 0
    padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
    keys = sliding_window_view(padded, KEY_BYTES)[offsets[:-1]]
    keys *= np.tri(KEY_BYTES, k=-1, dtype=np.uint8)[lengths]
    keys[:, -1] = lengths
    return keys.view("<u8")


class PretokenTable:
    """An open-addressing hash table backed by two flat arrays.

    Lookups compare full keys, so hash collisions cannot cause false matches.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values = keys, values
        self.room = int(MAX_LOAD_FACTOR * len(values)) - np.count_nonzero(keys[:, -1])

    @classmethod
    def with_room(cls, capacity: int, value_dtype: type) -> PretokenTable:
        """Create an empty table that can hold at least `capacity` entries."""
        num_slots = 1 << int(capacity / MAX_LOAD_FACTOR + 1).bit_length()
        return cls(
            np.zeros((num_slots, KEY_BYTES // 8), np.uint64),
            np.zeros(num_slots, value_dtype),
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        result = np.full(len(keys), -1, np.int64)
        pending = np.flatnonzero(keys[:, -1])
        slots = self._first_slots(keys)[pending]
        while pending.size:
            stored_keys = self.keys.take(slots, axis=0)
            diff0, diff1, diff2 = (stored_keys ^ keys.take(pending, axis=0)).T
            is_hit = (diff0 | diff1 | diff2) == 0
            result[pending[is_hit]] = self.values[slots[is_hit]]
            is_collision = ~is_hit & (stored_keys[:, -1] != 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.values)
        return result

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert entries until capacity is reached. Keys must be distinct and not yet present."""
        pending = np.flatnonzero(keys[:, -1])[: self.room]
        self.room -= len(pending)
        slots = self._first_slots(keys)[pending]
        while pending.size:
            insertable = np.flatnonzero(self.keys[slots, -1] == 0)
            target_slots, first_indices = np.unique(
                slots[insertable], return_index=True
            )
            inserted = insertable[first_indices]
            self.keys[target_slots], self.values[target_slots] = (
                keys[pending[inserted]],
                values[pending[inserted]],
            )
            pending = np.delete(pending, inserted)
            slots = (np.delete(slots, inserted) + 1) % len(self.values)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys @ HASH_MULTIPLIERS
        hashes = (hashes ^ (hashes >> 32)) * HASH_MULTIPLIERS[0]
        return (hashes >> (65 - len(self.values).bit_length())).astype(np.int64)
