"""Predefined report queries over a directory of corpus tables, one per operator.

The tables are `documents` (doc_id, text, lang), `embeddings` (vec_id, embedding), `pages`
(page_id, url, html) and `benchmark` (item_id, text). Reports use counts and checksums instead of
texts and token ids, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.llm.corpus import read_table
from passagework.llm.decontamination import Decontamination
from passagework.llm.embedding_dedup import EmbeddingDedup
from passagework.llm.html_extraction import extract_main_text
from passagework.llm.language_id import identify_languages, train_language_model
from passagework.llm.line_dedup import LineDedup
from passagework.llm.packing import SequencePacker, explode_pieces
from passagework.llm.simhash import SimHash
from passagework.llm.suffix_dedup import SuffixDedup
from passagework.llm.token_counts import count_tokens
from passagework.llm.token_files import TokenFiles
from passagework.llm.tokenizer import resolve_tokenizer_path
from passagework.sources.workspace import resolve_work_dir

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
# End-of-document token ids for token files and packed sequences.
FILE_END_ID = 2
SEQUENCE_END_ID = 1


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        _count_or_zero(F.octet_length("text"), "n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    docs = read_table(spark, data_dir, "documents")
    return LineDedup().apply(docs.select("doc_id", "text"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's links at cosine similarity >= 0.9, its group and whether it is kept."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return EmbeddingDedup(threshold=0.9).groups(vectors)


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    token_files = TokenFiles(spark, resolve_work_dir(spark, work_dir))
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    token_files.write(
        read_table(spark, data_dir, "documents"), tokenizer_path, FILE_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return token_files.documents().select("doc_id", "start", "n_tokens", checksum)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    overlaps = Decontamination(window_words=10).overlaps(docs, benchmark)
    return overlaps.select(
        "doc_id",
        "n_words",
        _count_or_zero(F.size("hit_words"), "n_hit"),
        _count_or_zero(F.size("items"), "n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into context-length sequences and return one row per piece."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return each piece's `ids` and position in its document and sequence."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    pieces = explode_pieces(
        SequencePacker(CONTEXT_TOKENS).pack(docs, tokenizer_path, SEQUENCE_END_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and report its length in characters."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", _count_or_zero(F.length("text"), "n_chars")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences; report removals per document."""
    deduplicated = SuffixDedup(min_bytes=100).apply(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count_or_zero(F.size("spans"), "n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and connected component at Hamming distance <= 2."""
    docs = read_table(spark, data_dir, "documents")
    groups = SimHash(shingle_words=3, max_distance=2).groups(docs)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` third."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = identify_languages(
        docs, train_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def _count_or_zero(value: Column, name: str) -> Column:
    return F.coalesce(value, F.lit(0)).cast("bigint").alias(name)
