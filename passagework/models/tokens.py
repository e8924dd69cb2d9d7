"""Tokenization for the offline models, equivalent to `functions.text.tokens`."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TOKEN_PATTERN = re.compile(r"[^\W_]+")


class TokenOccurrences(NamedTuple):
    """A batch's tokens in order: `text` holds row indices and `token` indexes into `vocabulary`."""

    text: np.ndarray
    token: np.ndarray
    vocabulary: pa.Array


def token_set(text: str) -> set[str]:
    """Return the distinct alphanumeric tokens in the lowercased text."""
    return set(_TOKEN_PATTERN.findall(text.lower()))


def tokenize_batch(texts: pa.Array) -> TokenOccurrences:
    """Tokenize a batch. Words repeat often, so the Python regex runs once per distinct word."""
    word_lists = pc.split_pattern(texts, " ")
    words = word_lists.flatten().dictionary_encode()
    tokens_per_word = [
        _TOKEN_PATTERN.findall(word.lower()) for word in words.dictionary.to_pylist()
    ]
    word_tokens = pa.array(tokens_per_word, pa.list_(pa.string()))
    encoded = word_tokens.flatten().dictionary_encode()
    token_ids = pa.ListArray.from_arrays(word_tokens.offsets, encoded.indices).take(
        words.indices
    )
    text_indices = np.repeat(
        word_lists.value_parent_indices(), token_ids.value_lengths()
    )
    return TokenOccurrences(
        text_indices, np.asarray(token_ids.flatten()), encoded.dictionary
    )
