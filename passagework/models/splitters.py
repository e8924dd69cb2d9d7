"""Splitters for `operators.documents.make_udf_chunker`, as alternatives to fixed word windows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import chain, groupby

Splitter = Callable[[str], Iterable[Mapping[str, str]]]
"""Maps a text to its chunks, each with a `chunk_text` and a `chunk_index`."""


def split_paragraphs(text: str, max_words: int = 800) -> list[dict[str, str]]:
    """Pack whole paragraphs into chunks of up to `max_words`; longer paragraphs are not split."""
    lines = (line.split() for line in text.split("\n"))
    paragraphs = (
        list(chain(*group)) for has_words, group in groupby(lines, bool) if has_words
    )
    chunks: list[list[str]] = []
    for paragraph in paragraphs:
        if chunks and len(chunks[-1]) + len(paragraph) <= max_words:
            chunks[-1] += paragraph
        else:
            chunks.append(paragraph)
    return [
        {"chunk_text": " ".join(words), "chunk_index": str(index)}
        for index, words in enumerate(chunks)
    ]
