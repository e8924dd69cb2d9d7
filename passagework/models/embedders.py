"""The embedder protocol and its default offline implementation."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa

from passagework.models.tokens import tokenize_batch, token_set


class Embedder(Protocol):
    """Maps texts to vectors. It is pickled into every task, so load heavy state lazily."""

    model_id: str
    """Identifies the model. Vectors are only compared with vectors from the same model."""

    sparse: bool
    """Whether most entries are zero, so that only nonzero entries should be stored."""

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return a matrix with one embedding row per text."""


class HashingEmbedder:
    """Binary feature hashing (Weinberger et al., 2009): 1 in each token's hash bucket, else 0.

    It needs no model files and is deterministic, but matches only exact words, not paraphrases.
    """

    sparse = True

    def __init__(self, width: int = 1024) -> None:
        self.width = width
        self.model_id = f"hash-{width}"

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return one binary row per text, all zeros for a text with no tokens."""
        tokenized = tokenize_batch(pa.array(texts, pa.string()))
        buckets = np.fromiter(
            map(self.slot, tokenized.vocabulary.to_pylist()), np.int64
        )
        vectors = np.zeros((len(texts), self.width), np.float32)
        vectors[tokenized.text, buckets[tokenized.token]] = 1
        return vectors

    def slot(self, token: str) -> int:
        """Return the token's hash bucket: the first 32 bits of its MD5, modulo `width`."""
        digest = hashlib.md5(token.encode(), usedforsecurity=False).digest()
        return int.from_bytes(digest[:4]) % self.width


class FoldedHashingEmbedder(HashingEmbedder):
    """A stand-in for a hosted dense embedding model that counts distinct tokens per hash bucket."""

    sparse = False

    def __init__(self, model_id: str, width: int = 64) -> None:
        super().__init__(width)
        self.model_id = model_id

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row of counts per text, all zeros for a text with no tokens."""
        buckets_per_text = (
            np.fromiter(map(self.slot, token_set(text)), np.int64) for text in texts
        )
        return np.array(
            [
                np.bincount(buckets, minlength=self.width)
                for buckets in buckets_per_text
            ],
            np.float32,
        )


DEFAULT_EMBEDDER = HashingEmbedder()
