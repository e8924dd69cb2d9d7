"""Tokenization, whitespace normalization and hashing for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the information separators U+001C to U+001F. Requires the (?U) flag.
_WHITESPACE_CLASS = r"\s\x1c-\x1f"
# The same characters as a string. Translate-and-split is much faster than matching words by regex.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WORD_PATTERN = rf"(?U)[^{_WHITESPACE_CLASS}]+"
# The lookbehind avoids quadratic rescanning of long runs of interior whitespace.
_TRIM_PATTERN = rf"(?U)\A[{_WHITESPACE_CLASS}]++|(?<![{_WHITESPACE_CLASS}])[{_WHITESPACE_CLASS}]++\z"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"

UNKNOWN_SOURCE = "unknown"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid sequence with U+FFFD and keeping any BOM."""
    return F.make_valid_utf8(content.cast("string"))


def words(text: Column | str) -> Column:
    """Split text on whitespace, preserving case and punctuation."""
    normalized = F.translate(text, _WHITESPACE_CHARS, " " * len(_WHITESPACE_CHARS))
    return F.array_remove(F.split(normalized, " "), "")


def has_words(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return F.regexp_like(text, F.lit(_WORD_PATTERN))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def squeeze(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return F.array_join(words(text), " ")


def normalize_question(text: Column | str) -> Column:
    """Normalize a question so that variants differing only in case or whitespace compare equal."""
    return squeeze(F.lower(text))


def count_passage_words(passage: Column | str) -> Column:
    """Count the words in a passage, assuming they are separated by single spaces."""
    return F.octet_length(passage) - F.octet_length(F.replace(passage, F.lit(" "))) + 1


def tokens(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def distinct_tokens(text: Column | str) -> Column:
    """Return the distinct tokens in the text."""
    return F.array_distinct(tokens(text))


def content_hash(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of the text's UTF-8 bytes."""
    return F.sha2(text, 256)


def get_top_level_folder(path: Column | str) -> Column:
    """Return the part of a path or chunk id before the first slash, or all of it if there is none."""
    return F.substring_index(path, "/", 1)


def source_or_unknown(source: Column | str) -> Column:
    """Return the source name for citations, falling back to 'unknown' if it is null."""
    return F.coalesce(source, F.lit(UNKNOWN_SOURCE))
