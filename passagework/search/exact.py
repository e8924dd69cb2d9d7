"""Exact nearest-neighbour search by cosine similarity, with filtered variants.

Questions have `query_id`, `embedding` and `model_id`; entries have `chunk_id`, `embedding` and
`model_id`. Only vectors from the same model are compared, and null or all-zero vectors never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.text import get_top_level_folder, source_or_unknown
from passagework.functions.vectors import is_searchable, is_sparse
from passagework.search.ranking import DEFAULT_K, RankingSpec
from passagework.search.scorers import dense_cosine, sparse_cosine


def nearest(
    questions: DataFrame, entries: DataFrame, ranking: RankingSpec
) -> DataFrame:
    """Return each question's top entries according to `ranking`."""
    return ranking.search_all(
        questions.where(is_searchable(questions)),
        entries.where(is_searchable(entries)),
        sparse_cosine if is_sparse(entries) else dense_cosine,
    )


def retrieve(questions: DataFrame, entries: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return each question's k nearest entries.

    The output columns are `query_id`, `rank`, `chunk_id`, `source` and `score`.
    """
    return nearest(questions, entries, RankingSpec(k, carry=("source",)))


def retrieve_in_folder(
    questions: DataFrame, entries: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Search within each question's `folder`, or across all folders if it is null."""
    entries = entries.withColumn("folder", get_top_level_folder("chunk_id"))
    return nearest(questions, entries, RankingSpec(k, same=("model_id", "folder")))


def retrieve_sources(
    questions: DataFrame, entries: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top k documents per question, each represented by its highest-scoring entry."""
    entries = entries.withColumn("source", source_or_unknown("source"))
    return nearest(
        questions, entries, RankingSpec(k, carry=("source",), one_per="source")
    )


def retrieve_as_of(
    questions: DataFrame, entries: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Search only the entries whose `synced_at` is at or before the question's `asked_at`."""
    hits = nearest(
        questions.withColumn("instant", F.unix_micros("asked_at")),
        entries.withColumn("instant", F.unix_micros("synced_at")),
        RankingSpec(k, carry=("instant",), up_to="instant"),
    )
    synced_at = F.timestamp_micros("instant").alias("synced_at")
    return hits.select("query_id", "rank", "chunk_id", synced_at, "score")
