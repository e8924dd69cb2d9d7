"""Decode input files into documents and split them into chunks.

Files have `path`, `modification_time` and binary `content`; a path may have multiple versions.
Documents have `source` and decoded `content`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.chunking import (
    CHUNK_LIST_TYPE,
    CURRENT_SETTINGS,
    ChunkSettings,
    chunk_id,
    chunk_lines,
    chunk_text,
    chunk_text_per_setting,
    label_chunks,
)
from passagework.functions.text import (
    decode_utf8,
    get_top_level_folder,
    count_passage_words,
    words,
)
from passagework.models.portions import split_texts_by_bytes
from passagework.models.splitters import Splitter
from passagework.operators.relational import first_per_key, salted_lookup_join
from passagework.session import limit_arrow_batch_size

Chunker = Callable[[Column], Column]


def get_earliest_file_versions(files: DataFrame) -> DataFrame:
    """Return the earliest version of each path."""
    return first_per_key(files, ["path"], "modification_time")


def get_latest_file_versions(files: DataFrame) -> DataFrame:
    """Return the latest version of each path."""
    return first_per_key(files, ["path"], F.desc("modification_time"))


def decode_documents(files: DataFrame, *keep: Column | str) -> DataFrame:
    """Decode every file as a UTF-8 text document, passing through the `keep` columns."""
    content = decode_utf8(F.col("content")).alias("content")
    return files.select(F.col("path").alias("source"), *keep, content)


def add_ingest_timestamp(
    documents: DataFrame, timestamp: Column | None = None
) -> DataFrame:
    """Add `ingested_at` from `timestamp`, defaulting to the processing time (constant per run)."""
    return documents.withColumn(
        "ingested_at", F.current_timestamp() if timestamp is None else timestamp
    )


def explode_chunks(documents: DataFrame, chunker: Chunker = chunk_text) -> DataFrame:
    """Return one row per chunk, keeping other columns. Documents without chunks are dropped."""
    passthrough_columns = [
        column for column in documents.columns if column not in ("source", "content")
    ]
    return documents.select(
        "source", *passthrough_columns, F.inline(chunker(F.col("content")))
    ).select(
        chunk_id("source", "chunk_index").alias("chunk_id"),
        "source",
        F.col("chunk_text").alias("content"),
        "chunk_index",
        *passthrough_columns,
    )


def chunk_files(
    files: DataFrame,
    settings: ChunkSettings = CURRENT_SETTINGS,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Decode, timestamp and chunk files into rows for the chunk table."""
    documents = add_ingest_timestamp(decode_documents(files, *keep))
    return explode_chunks(documents, lambda text: chunk_text(text, settings))


def make_udf_chunker(splitter: Splitter) -> Chunker:
    """Wrap a Python splitter as a UDF for `explode_chunks`. Nulls are never passed to it."""
    chunk_list_type = pa.list_(
        pa.struct({"chunk_text": pa.string(), "chunk_index": pa.string()})
    )

    def split_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            [] if text is None else list(splitter(text)) for text in texts.to_pylist()
        ]
        return pa.array(chunks, chunk_list_type)

    @F.arrow_udf(CHUNK_LIST_TYPE)
    def split(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [split_batch(batch) for batch in split_texts_by_bytes(texts)]
        )

    def chunker(text: Column) -> Column:
        limit_arrow_batch_size(SparkSession.active())
        return split(text)

    return chunker


def audit_decoding(files: DataFrame) -> DataFrame:
    """Report each version's ingestion outcome: 'ignored_rewrite', 'no_words', 'garbled' or 'ok'."""
    file_stats = files.select(
        "path",
        "modification_time",
        F.array_size(words(decode_utf8(F.col("content"))))
        .cast("bigint")
        .alias("words"),
        F.is_valid_utf8(F.col("content").cast("string")).alias("valid_utf8"),
    ).dropDuplicates(["path", "modification_time"])
    first_seen = files.groupBy("path").agg(
        F.min("modification_time").alias("first_delivery")
    )
    outcome = (
        F.when(F.col("modification_time") > F.col("first_delivery"), "ignored_rewrite")
        .when(F.col("words") == 0, "no_words")
        .when(~F.col("valid_utf8"), "garbled")
        .otherwise("ok")
    )
    joined = salted_lookup_join(file_stats, first_seen, "path", ["modification_time"])
    return joined.select(*file_stats.columns, outcome.alias("outcome"))


def compare_chunkings(
    documents: DataFrame, settings: Sequence[ChunkSettings]
) -> DataFrame:
    """Compare chunk counts and sizes per folder for each of `settings` and line-based chunking."""
    window_chunkings = chunk_text_per_setting("content", settings)
    chunkings = F.array_append(
        window_chunkings, label_chunks("lines", chunk_lines("content"))
    )
    return (
        documents.select(
            get_top_level_folder("source").alias("folder"), F.inline(chunkings)
        )
        .select(
            "folder",
            "setting",
            F.posexplode("chunks.chunk_text").alias("position", "text"),
        )
        .groupBy("folder", "setting")
        .agg(
            F.count_if(F.col("position") == 0).alias("files"),
            F.count("*").alias("chunks"),
            F.sum(count_passage_words("text")).alias("words"),
            F.avg(F.length("text")).alias("mean_chars"),
            F.max(F.length("text")).cast("bigint").alias("max_chars"),
        )
    )
