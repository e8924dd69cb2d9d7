"""Build an answer's passages, context and cited sources from search hits.

Hits have `query_id`, `rank` and `chunk_id`. Each question has at most k hits, so per-question
aggregations and windows stay small. Text is joined last, and only for the hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.functions.chunking import chunk_id
from passagework.functions.formatting import join_lines
from passagework.functions.text import count_passage_words, source_or_unknown
from passagework.operators.chunk_table import get_latest_chunks
from passagework.operators.relational import (
    salted_lookup_join,
    prefilter_by_keys,
    profile_key_skew,
)
from passagework.session import get_shuffle_partitions
from passagework.sources.workspace import materialize


def join_chunk_columns(
    hits: DataFrame,
    chunks: DataFrame,
    *columns: Column | str,
    newest: bool = False,
    key: str = "chunk_id",
) -> DataFrame:
    """Left-join `columns` from `chunks` onto each hit; they are null if the chunk is missing.

    `chunks` must be unique on `key`, unless `newest` is set, in which case it is an append-only
    chunk table. The join is salted so that frequently retrieved chunks do not cause skew.
    """
    hits = materialize(hits)
    skew_profile = profile_key_skew(hits, key)
    candidate_chunks = prefilter_by_keys(chunks, hits, key, skew_profile)
    if newest:
        lookup = get_latest_chunks(
            candidate_chunks.select(key, *columns, "ingested_at")
        ).drop("ingested_at")
    else:
        lookup = candidate_chunks.select(key, *columns)
    return salted_lookup_join(hits, lookup, key, ["query_id"], profile=skew_profile)


def collect_passages(hits: DataFrame, *columns: str, order: str = "rank") -> DataFrame:
    """Collect each question's hits into `passages`, a sorted array of (`order`, `columns`)."""
    passages = F.sort_array(F.collect_list(F.struct(order, *columns)))
    return hits.groupBy("query_id").agg(passages.alias("passages"))


def with_passages(questions: DataFrame, hits: DataFrame, *columns: str) -> DataFrame:
    """Add each question's `passages` in rank order, or an empty array if it has no hits.

    The result has a fixed partition count. Spark would otherwise coalesce partitions by byte
    size, which is unrelated to the cost of the model calls that usually follow.
    """
    num_partitions = get_shuffle_partitions(questions.sparkSession)
    questions, hits = (
        df.repartition(num_partitions, "query_id") for df in (questions, hits)
    )
    joined = questions.join(collect_passages(hits, *columns), "query_id", "left")
    return joined.withColumn("passages", F.coalesce("passages", F.array()))


def with_stored_passages(
    questions: DataFrame, hits: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Add `passages` with the latest `content` of each hit that is still in the chunk table."""
    hits_with_content = join_chunk_columns(hits, chunks, "content", newest=True)
    return with_passages(
        questions, hits_with_content.dropna(subset="content"), "chunk_id", "content"
    )


def get_cited_sources(hits: DataFrame) -> DataFrame:
    """Return each question's distinct sources, numbered in order of first retrieval."""
    position = F.row_number().over(Window.partitionBy("query_id").orderBy("first_rank"))
    return (
        hits.groupBy("query_id", source_or_unknown("source").alias("source"))
        .agg(F.min("rank").alias("first_rank"), F.count("*").cast("int").alias("hits"))
        .select("query_id", position.alias("position"), "source", "first_rank", "hits")
    )


def expand_with_neighbours(
    hits: DataFrame, chunks: DataFrame, radius: int = 1
) -> DataFrame:
    """Expand each hit to include up to `radius` chunks before and after it in the document.

    Returns one row per question and chunk; `via_rank` is the best rank among the hits that
    include that chunk. Hits whose own chunk is missing are dropped.
    """
    hit_positions = join_chunk_columns(
        hits.select("query_id", "rank", "chunk_id"),
        chunks,
        "source",
        "chunk_index",
        newest=True,
    )
    neighbour_index = (F.col("chunk_index").cast("bigint") + F.col("step")).cast(
        "string"
    )
    candidates = (
        hit_positions.dropna(subset="source")
        .withColumn("step", F.explode(F.sequence(F.lit(-radius), F.lit(radius))))
        .groupBy("query_id", chunk_id("source", neighbour_index).alias("chunk_id"))
        .agg(F.min("rank").alias("via_rank"), F.max(F.col("step") == 0).alias("is_hit"))
    )
    word_count = count_passage_words("content").alias("words")
    with_word_counts = join_chunk_columns(
        candidates, chunks, word_count, newest=True
    ).dropna(subset="words")
    return with_word_counts.select(
        "query_id", "chunk_id", "via_rank", "is_hit", "words"
    )


def truncate_to_word_budget(
    questions: DataFrame, hits: DataFrame, chunks: DataFrame, max_words: int
) -> DataFrame:
    """Keep each question's passages in rank order while the running total is within `max_words`."""
    word_count = count_passage_words("content").alias("words")
    with_word_counts = join_chunk_columns(hits, chunks, word_count, newest=True).dropna(
        subset="words"
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("query_id").orderBy("rank")
    )
    within_budget = F.col("fits")
    contexts = (
        with_word_counts.withColumn("fits", cumulative_words <= max_words)
        .groupBy("query_id")
        .agg(
            F.sort_array(
                F.collect_list(F.when(within_budget, F.struct("rank", "chunk_id")))
            ).alias("kept"),
            F.sum(F.when(within_budget, F.col("words"))).alias("kept_words"),
            F.sum(F.when(~within_budget, F.col("words"))).alias("dropped_words"),
        )
    )
    chunk_ids = join_lines(F.col("kept.chunk_id")).alias("chunk_ids")
    return (
        questions.join(contexts, "query_id", "left")
        .select("query_id", chunk_ids, "kept_words", "dropped_words")
        .fillna({"chunk_ids": "", "kept_words": 0, "dropped_words": 0})
    )
