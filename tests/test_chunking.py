"""Tests for chunking text and rechunking stored chunks."""

import pytest
from pyspark.sql import functions as F

from passagework.functions.chunking import ChunkSettings, chunk_text
from passagework.models.splitters import split_paragraphs
from passagework.operators.chunk_table import rechunk
from passagework.operators.documents import (
    explode_chunks,
    make_udf_chunker,
    add_ingest_timestamp,
)
from tests.comparing import collect_sorted_rows
from tests.doubles import at, make_chunks_df


def make_documents_df(spark, lengths):
    rows = [(str(n), " ".join(f"w{i}" for i in range(n))) for n in lengths]
    return spark.createDataFrame(rows, "source string, content string")


def test_chunking_stops_once_a_chunk_reaches_end_of_text(spark):
    expected = {
        0: [],
        1: [("w0", 1)],
        701: [("w0", 701)],
        800: [("w0", 800)],
        801: [("w0", 800), ("w700", 101)],
        1500: [("w0", 800), ("w700", 800)],
        1501: [("w0", 800), ("w700", 800), ("w1400", 101)],
    }
    chunked = make_documents_df(spark, expected).select("source", chunk_text("content"))
    for source, chunks in chunked.collect():
        words = [chunk.chunk_text.split(" ") for chunk in chunks]
        assert [(w[0], len(w)) for w in words] == expected[int(source)]
        assert [chunk.chunk_index for chunk in chunks] == [
            str(i) for i in range(len(chunks))
        ]


def test_null_or_blank_text_returns_empty_list(spark):
    texts = spark.createDataFrame([(None,), ("",), (" \t\x85",)], "text string")
    assert collect_sorted_rows(texts, chunk_text("text")) == [([],)] * 3


@pytest.mark.parametrize("size, overlap", [(0, 0), (5, 5), (5, 6), (5, -1)])
def test_rejects_invalid_chunk_settings(size, overlap):
    with pytest.raises(ValueError, match="overlap"):
        ChunkSettings(size, overlap)


@pytest.mark.parametrize(
    "old, new",
    [
        (ChunkSettings(3, 1), ChunkSettings(7, 5)),
        (ChunkSettings(9, 8), ChunkSettings(1, 0)),
        (ChunkSettings(8, 0), ChunkSettings(3, 2)),
    ],
)
def test_rechunking_matches_chunking_the_original(spark, old, new):
    documents = make_documents_df(spark, [*range(25), 400])
    stored = explode_chunks(documents, lambda text: chunk_text(text, old))
    expected = explode_chunks(documents, lambda text: chunk_text(text, new))
    assert collect_sorted_rows(
        rechunk(stored, F.lit(old.overlap), new)
    ) == collect_sorted_rows(expected)


def test_rechunk_keeps_overlap_after_chunk_index_gap(spark):
    stored = make_chunks_df(
        spark, ("a", 1, "a b c", 0), ("a", 2, "c", 0), ("a", 10, "x y", 0)
    )
    assert collect_sorted_rows(rechunk(stored, F.lit(2)), "content") == [("a b c x y",)]


def test_paragraphs_are_merged_but_never_split():
    chunks = split_paragraphs("a\nb\r\n \n\nc\n\nd e f g\n\nh  i\n", max_words=3)
    assert [chunk["chunk_text"] for chunk in chunks] == ["a b c", "d e f g", "h i"]


def test_supports_custom_splitter(spark):
    def split_on_comma(text):
        return (
            {"chunk_text": part, "chunk_index": part.upper()}
            for part in text.split(",")
        )

    documents = spark.createDataFrame(
        [("s", "a,b"), ("t", None)], "source string, content string"
    )
    chunks = explode_chunks(
        add_ingest_timestamp(documents, F.lit(at(0))), make_udf_chunker(split_on_comma)
    )
    timestamped = chunks.where(F.col("ingested_at") == at(0))
    assert collect_sorted_rows(timestamped, "chunk_id", "content") == [
        ("s::A", "a"),
        ("s::B", "b"),
    ]
