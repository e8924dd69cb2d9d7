"""Broadcast a public tokenizer file to the executors and run it behind a per-worker cache."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from passagework.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
)
from passagework.llm.pretokens import PretokenTable, split_pretokens, pack_pretoken_keys

# Token ids are stored and returned as bytes of this type.
ID_DTYPE = np.dtype("<u4")
# A worker's cache takes 64 MB for pre-tokens and up to 24 MB for their ids.
CACHED_PRETOKENS = 1_400_000
MAX_CACHED_IDS = 6_000_000
PRETOKENS_PER_CALL = 256

# Normalizers and pre-tokenizers of BPE files with an end-of-word suffix, in `tokenizers` format.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The single pre-tokenizer of byte-level BPE files.
BYTE_SPLITTERS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]

# Maps texts to their concatenated token ids and the token count of each text.
EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A broadcast `tokenizers` (.json) or `sentencepiece` (.model) file.

    Executors do not need a local copy of the file.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"expected a .json or .model tokenizer file, got {path}")
        self._suffix = file.suffix
        self._shared = spark.sparkContext.broadcast({"file": file.read_bytes()})

    def encoder(self) -> Encoder:
        """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            load_encoder = (
                _load_json_encoder
                if self._suffix == ".json"
                else _load_sentencepiece_encoder
            )
            worker_state["encoder"] = load_encoder(worker_state["file"])
        return worker_state["encoder"]


class Encoder:
    """Produces the same ids as the tokenizer library, calling it only for uncached pre-tokens.

    No special tokens are added, and nothing is truncated or padded. If the tokenizer is not known
    to split at word boundaries, each text is treated as one pre-token: slower, but still exact.
    """

    def __init__(self, encode: EncodeFn, by_word: bool) -> None:
        self._encode, self._by_word = encode, by_word
        self._forget()

    def pretokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, each occurrence's index into them, and text offsets."""
        if self._by_word:
            pretokens, offsets = split_pretokens(texts)
        else:
            pretokens = texts.cast(pa.large_binary())
            offsets = np.arange(len(texts) + 1)
        dict_encoded = pretokens.dictionary_encode()
        return dict_encoded.dictionary, dict_encoded.indices.to_numpy(), offsets

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each of the given distinct pre-tokens."""
        return self._spans(pretokens)[1]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and text offsets."""
        distinct, indices, offsets = self.pretokens(texts)
        starts, lengths = (column[indices] for column in self._spans(distinct))
        offsets = lengths_to_offsets(lengths)[offsets]
        ids = np.insert(self._ids[concat_ranges(starts, lengths)], offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _spans(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's start and length in `self._ids`, encoding any cache misses."""
        if not self._cache.room or len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        keys = pack_pretoken_keys(pretokens)
        spans = self._cache.find(keys)
        if (misses := np.flatnonzero(spans < 0)).size:
            ids, lengths = self._encode(pretokens.take(misses))
            spans[misses] = (
                len(self._ids) + lengths_to_offsets(lengths)[:-1]
            ) << 32 | lengths
            self._ids = np.append(self._ids, ids)
            self._cache.add(keys[misses], spans[misses])
        return spans >> 32, spans & 0xFFFFFFFF

    def _forget(self) -> None:
        self._cache = PretokenTable.with_room(CACHED_PRETOKENS, np.int64)
        self._ids = np.zeros(0, ID_DTYPE)


def _load_json_encoder(file: bytes) -> Encoder:
    from tokenizers import Tokenizer

    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = tokenizer.encode_batch_fast(
            _to_string_list(texts), add_special_tokens=False
        )
        return _flatten_ids([encoding.ids for encoding in encodings])

    settings = json.loads(file)
    by_word = _splits_at_word_boundaries(settings)
    if not (by_word and _is_byte_level(settings)):
        return Encoder(encode, by_word)
    bytes_by_id = {
        token_id: len(token) for token, token_id in settings["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: len(token["content"].encode())
        for token in settings["added_tokens"]
    }
    token_bytes = np.bincount(list(bytes_by_id), list(bytes_by_id.values())).astype(
        np.int64
    )
    return Encoder(
        partial(_encode_joined, encode=encode, token_bytes=token_bytes), by_word
    )


def _load_sentencepiece_encoder(file: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=file, num_threads=1)
    return Encoder(
        lambda texts: _flatten_ids(processor.encode(_to_string_list(texts))),
        by_word=False,
    )


def _encode_joined(
    pretokens: pa.Array, encode: EncodeFn, token_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode adjacent pre-tokens as one text wherever it would be split between them anyway.

    This halves the time spent in the library. Token byte lengths are then used to map each id
    back to its pre-token.
    """
    data, offsets = get_bytes_and_offsets(pretokens)
    resplit, _ = split_pretokens(to_binary_array(data, offsets[[0, -1]]))
    is_text_boundary = ~np.isin(offsets, get_bytes_and_offsets(resplit)[1])
    is_text_boundary[::PRETOKENS_PER_CALL] = is_text_boundary[-1] = True
    ids, _ = encode(to_binary_array(data, offsets[is_text_boundary]))
    return ids, np.diff(np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets))


def _to_string_list(texts: pa.Array) -> list[str]:
    return texts.cast(pa.large_string()).to_pylist()


def _flatten_ids(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(ids), ID_DTYPE), np.fromiter(
        map(len, ids), np.int64
    )


def _is_byte_level(settings: dict) -> bool:
    """Return whether every input byte maps to exactly one character of a token."""
    model = settings["model"]
    subword_affix = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    if settings["normalizer"] or subword_affix or model.get("type") != "BPE":
        return False
    return sum(len(token) == 1 for token in model["vocab"]) == 256


def _splits_at_word_boundaries(settings: dict) -> bool:
    """Return whether the tokenizer is known to split everywhere that `split_pretokens` does."""
    normalizer = settings["normalizer"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    steps = (
        normalizer.get("normalizers", [normalizer]) if normalizer else [],
        pre_tokenizer.get("pretokenizers", [pre_tokenizer]),
    )
    added_tokens_compatible = not any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,:;!?")
        for token in settings["added_tokens"]
    )
    return added_tokens_compatible and steps in (
        ([], BYTE_SPLITTERS),
        (WORD_NORMALIZERS, WORD_SPLITTERS),
    )
