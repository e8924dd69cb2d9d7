"""Split text into chunks. Every chunker returns a column of type `CHUNK_LIST_TYPE`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from passagework.functions.binding import let
from passagework.functions.text import squeeze, words

CHUNK_LIST_TYPE = "array<struct<chunk_text: string, chunk_index: string>>"


@dataclass(frozen=True)
class ChunkSettings:
    """Chunk size and overlap between consecutive chunks, both in words."""

    size: int = 800
    overlap: int = 100

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(f"need 0 <= overlap < size, got size/overlap {self.label}")

    @property
    def step(self) -> int:
        """Stride between the starts of consecutive chunks, in words."""
        return self.size - self.overlap

    @property
    def label(self) -> str:
        """Label used in reports, such as '800/100'."""
        return f"{self.size}/{self.overlap}"


CURRENT_SETTINGS = ChunkSettings(800, 100)
EARLIER_SETTINGS = ChunkSettings(512, 64)


def chunk_text(
    text: Column | str, settings: ChunkSettings = CURRENT_SETTINGS
) -> Column:
    """Split text into overlapping word windows. Null or blank text yields an empty array."""
    return let(words(text), lambda word_list: _chunk_words(word_list, settings))


def chunk_text_per_setting(
    text: Column | str, settings: Sequence[ChunkSettings]
) -> Column:
    """Return a (`setting`, `chunks`) struct for each of `settings`, splitting into words only once."""
    return let(
        words(text),
        lambda word_list: F.array(
            *(
                label_chunks(setting.label, _chunk_words(word_list, setting))
                for setting in settings
            )
        ),
    )


def label_chunks(label: str, chunks: Column) -> Column:
    """Build a struct of `chunks` and the label of the setting that produced them."""
    return F.struct(F.lit(label).alias("setting"), chunks.alias("chunks"))


def chunk_lines(text: Column | str) -> Column:
    """Return one chunk per non-blank line. Only U+000A is treated as a line separator."""
    lines = F.array_remove(F.transform(F.split(text, "\n"), squeeze), "")
    return F.transform(lines, _make_chunk_struct)


def chunk_id(source: Column | str, chunk_index: Column | str) -> Column:
    """Build the chunk key `<source>::<chunk_index>`, or null if either part is null."""
    return F.concat(source, F.lit("::"), chunk_index)


def _chunk_words(word_list: Column, settings: ChunkSettings) -> Column:
    """Build sliding windows over an array of words, stopping at the first that reaches the end."""
    word_count = F.array_size(word_list)
    # Skip trailing windows that would contain only the overlap with the previous window.
    last_start = F.greatest(word_count - settings.overlap - 1, F.lit(0))
    starts = F.when(
        word_count > 0, F.sequence(F.lit(0), last_start, F.lit(settings.step))
    )
    return F.transform(
        starts.otherwise(F.array()),
        lambda start, position: _make_chunk_struct(
            F.array_join(F.slice(word_list, start + 1, settings.size), " "), position
        ),
    )


def _make_chunk_struct(text: Column, position: Column) -> Column:
    return F.struct(
        text.alias("chunk_text"), position.cast("string").alias("chunk_index")
    )
