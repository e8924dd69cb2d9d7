"""Helpers for processing a batch of wide rows, such as texts, in chunks of bounded byte size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagework.models.matrices import split_by_size

# A chunk takes tens of times this much memory once converted to Python objects or tokens.
CHUNK_BYTES = 1 << 20


def split_rows_by_bytes(row_bytes: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return one or more slices of whole rows, each about `limit` bytes. Null sizes count as 0."""
    return split_by_size(np.asarray(row_bytes.fill_null(0)), limit) or [slice(0, 0)]


def split_texts_by_bytes(texts: pa.Array) -> list[pa.Array]:
    """Split texts into zero-copy slices of about `CHUNK_BYTES` each."""
    return [texts[rows] for rows in split_rows_by_bytes(pc.binary_length(texts))]
