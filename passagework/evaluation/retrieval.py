"""Retrieval metrics, source usage and coverage analysis computed from search hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.text import source_or_unknown
from passagework.functions.vectors import is_nonzero_vector
from passagework.search.exact import nearest
from passagework.search.ranking import RankingSpec


def compute_metrics_at_k(
    questions: DataFrame, entries: DataFrame, labels: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Compute hit rate, recall and MRR at each k, over the questions that have a relevant chunk.

    A chunk is relevant if any rater labelled it so. The search runs only once, at the largest k.
    """
    relevant_pairs = (
        labels.where(F.col("relevant") == 1).select("query_id", "chunk_id").distinct()
    )
    labelled_questions = questions.join(
        relevant_pairs.select("query_id").distinct(), "query_id"
    )
    hits = nearest(labelled_questions, entries, RankingSpec(max(ks)))
    ranks_per_query = (
        relevant_pairs.join(hits, ["query_id", "chunk_id"], "left")
        .groupBy("query_id")
        .agg(F.count("*").alias("relevant"), F.collect_list("rank").alias("ranks"))
        .join(questions, "query_id", "left_semi")
    )

    def build_metrics(k: int) -> Column:
        top_k_ranks = F.filter("ranks", lambda rank: rank <= k)
        return F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("judged"),
            F.avg((F.size(top_k_ranks) > 0).cast("int")).alias("hit_rate"),
            F.avg(F.size(top_k_ranks) / F.col("relevant")).alias("recall"),
            F.avg(F.zeroifnull(1 / F.array_min(top_k_ranks))).alias("mrr"),
        )

    return ranks_per_query.agg(F.array(*map(build_metrics, ks)).alias("by_k")).select(
        F.inline("by_k")
    )


def compute_source_usage(hits: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute entry counts and hit statistics per indexed source, including sources with no hits."""
    source = source_or_unknown("source").alias("source")
    hit_stats = hits.groupBy(source).agg(
        F.count("*").alias("hits"),
        F.count_distinct("query_id").alias("questions"),
        F.count_if(F.col("rank") == 1).alias("first_places"),
        F.avg("score").alias("mean_score"),
    )
    entry_counts = entries.groupBy(source).agg(F.count("*").alias("entries"))
    return entry_counts.join(hit_stats, "source", "left").fillna(
        0, ["hits", "questions", "first_places"]
    )


def find_coverage_gaps(
    questions: DataFrame, entries: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Return questions with a nonzero embedding whose top hit is missing or scores below `threshold`."""
    return (
        questions.where(is_nonzero_vector("embedding"))
        .join(nearest(questions, entries, RankingSpec(k=1)), "query_id", "left")
        .where(F.col("score").isNull() | (F.col("score") < threshold))
        .select(
            "query_id", "query", F.col("chunk_id").alias("nearest_chunk_id"), "score"
        )
    )


def compare_hits(
    questions: DataFrame, old_hits: DataFrame, new_hits: DataFrame
) -> DataFrame:
    """Return each question's top chunk from both searches and the number of chunks they share."""

    def summarize_hits(hits: DataFrame, prefix: str) -> DataFrame:
        return hits.groupBy("query_id").agg(
            F.min_by("chunk_id", "rank").alias(f"{prefix}_top"),
            F.collect_list("chunk_id").alias(prefix),
        )

    shared_count = F.zeroifnull(F.array_size(F.array_intersect("old", "new")))
    return (
        questions.join(summarize_hits(old_hits, "old"), "query_id", "left")
        .join(summarize_hits(new_hits, "new"), "query_id", "left")
        .select("query_id", "old_top", "new_top", shared_count.alias("shared"))
    )
