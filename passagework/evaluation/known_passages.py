"""Evaluate chunk settings by whether searching for a known passage retrieves its source document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.chunking import ChunkSettings, chunk_text_per_setting
from passagework.models.embedders import DEFAULT_EMBEDDER, Embedder
from passagework.operators.embedding import embed
from passagework.operators.relational import salted_lookup_join, prefilter_by_keys
from passagework.search.blocks import BlockJoinSpec
from passagework.search.exact import nearest
from passagework.search.ranking import DEFAULT_K, RankingSpec
from passagework.sources.workspace import materialize


def evaluate_chunk_settings(
    documents: DataFrame,
    items: DataFrame,
    settings: Sequence[ChunkSettings],
    embedder: Embedder = DEFAULT_EMBEDDER,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Compute retrieval metrics for each item and chunk setting.

    `holders` is the number of documents containing the item's text, `first_rank` is the best rank
    of a hit from such a document, and `top_score` is the highest score of any hit.

    `documents` must have `doc_id` and `text`; `items` must have `item_id` and `text`.
    """
    hits = materialize(_search_chunks(documents, items, settings, embedder, k))
    hit_docs = prefilter_by_keys(documents, hits, "doc_id").withColumnRenamed(
        "text", "document"
    )
    hit_stats = (
        salted_lookup_join(hits.join(items, "item_id"), hit_docs, "doc_id", ["item_id"])
        .groupBy("item_id", "setting")
        .agg(
            F.min(F.when(F.contains("document", "text"), F.col("rank"))).alias(
                "first_rank"
            ),
            F.max("score").alias("top_score"),
        )
    )
    return (
        _explode_settings(count_containing_docs(documents, items), settings)
        .join(hit_stats, ["item_id", "setting"], "left")
        .select("item_id", "setting", "holders", "first_rank", "top_score")
    )


def count_containing_docs(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Count the documents that contain each item's text as an exact substring.

    Uses Aho-Corasick (1975) to match a whole block of items in one pass over each document.
    """
    block_join = BlockJoinSpec(
        _count_matches_in_block, "item_id long, holders long", ["item_id"], ["doc_id"]
    )
    partial_counts = block_join.between(
        items.select("item_id", "text").dropna(subset="text"),
        documents.select("doc_id", "text").dropna(subset="text"),
        F.octet_length("text"),
    )
    zero_filled_counts = partial_counts.union(items.select("item_id", F.lit(0)))
    return zero_filled_counts.groupBy("item_id").agg(F.sum("holders").alias("holders"))


def _search_chunks(
    documents: DataFrame,
    items: DataFrame,
    settings: Sequence[ChunkSettings],
    embedder: Embedder,
    k: int,
) -> DataFrame:
    chunked_docs = documents.select(
        "doc_id", F.inline(chunk_text_per_setting("text", settings))
    )
    chunks = F.posexplode("chunks.chunk_text").alias("position", "content")
    entries = embed(chunked_docs.select("doc_id", "setting", chunks), embedder)
    embedded_items = materialize(embed(items, embedder, "text").drop("text"))
    questions = _explode_settings(embedded_items, settings).withColumn(
        "query_id", F.struct("item_id", "setting")
    )
    hits = nearest(
        questions,
        entries,
        RankingSpec(k, key=("doc_id", "position"), same=("setting",)),
    )
    return hits.select("query_id.*", "rank", "doc_id", "score")


def _explode_settings(df: DataFrame, settings: Sequence[ChunkSettings]) -> DataFrame:
    return df.withColumn(
        "setting", F.explode(F.lit([setting.label for setting in settings]))
    )


def _count_matches_in_block(items: pa.Table, documents: pa.Table) -> pa.Table:
    patterns = items["text"].to_pylist()
    doc_counts = Counter({"": documents.num_rows})
    automaton = ahocorasick.Automaton()
    for text in patterns:
        automaton.add_word(text, text)
    if len(automaton):
        automaton.make_automaton()
        for document in documents["text"]:
            doc_counts.update({text for _, text in automaton.iter(document.as_py())})
    counts = pa.array([doc_counts[text] or None for text in patterns], pa.int64())
    return pa.table({"item_id": items["item_id"], "holders": counts}).filter(
        counts.is_valid()
    )
