"""Measure the trade-off between recall and search cost for an approximate index."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.functions.vectors import is_nonzero_vector
from passagework.search.cell_index import IVFIndex
from passagework.search.exact import nearest
from passagework.search.ranking import DEFAULT_K, RankingSpec


def compute_recall_curve(
    index: IVFIndex,
    questions: DataFrame,
    probe_fractions: Sequence[float] = (0.02, 0.06, 0.18),
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return one row per `effort` level: one for each probe fraction, then one for exact search.

    `probe_fractions` gives the fractions of IVF cells to probe, in ascending order.

    `scanned_share` is the fraction of question-entry pairs compared. `recall` is the number of hits
    scoring at least as high as their question's lowest exact hit, divided by the exact hit count.
    """
    searcher = index.open(RankingSpec(k))
    exact_effort = len(probe_fractions) + 1
    exact_hits = nearest(questions, index.entries(), RankingSpec(k))
    hits = exact_hits.select("query_id", F.lit(exact_effort).alias("effort"), "score")
    pair_counts = _count_exact_search_pairs(questions, index.entries()).select(
        F.lit(exact_effort).alias("effort"), "pairs"
    )
    if probe_counts := [
        ceil(fraction * len(searcher.map.centres)) for fraction in probe_fractions
    ]:
        routed = searcher.route_efforts(questions, probe_counts)
        hits = hits.union(searcher.scores_by_effort(routed))
        pair_counts = pair_counts.union(
            routed.select(F.posexplode("pairs")).select(F.col("pos") + 1, "col")
        )

    def sum_at_effort(col_name: str, effort: int) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("effort") == effort, F.col(col_name))))

    def build_curve_point(effort: int) -> Column:
        return F.struct(
            F.lit(effort).alias("effort"),
            sum_at_effort("good", exact_effort).alias("exact_hits"),
            F.try_divide(
                sum_at_effort("pairs", effort), sum_at_effort("pairs", exact_effort)
            ).alias("scanned_share"),
            F.try_divide(
                sum_at_effort("good", effort), sum_at_effort("good", exact_effort)
            ).alias("recall"),
        )

    combined = _flag_recalled_hits(hits, exact_effort).unionByName(
        pair_counts, allowMissingColumns=True
    )
    curve = F.array(*map(build_curve_point, range(1, exact_effort + 1)))
    return combined.agg(curve.alias("curve")).select(F.inline("curve"))


def _flag_recalled_hits(hits: DataFrame, exact_effort: int) -> DataFrame:
    """Return each hit's `effort` and a `good` flag: 1 if it reaches its question's lowest exact score."""
    exact_score = F.when(F.col("effort") == exact_effort, F.col("score"))
    min_exact_score = F.min(exact_score).over(Window.partitionBy("query_id"))
    return hits.select(
        "effort", (F.col("score") >= min_exact_score).cast("int").alias("good")
    )


def _count_exact_search_pairs(questions: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the question-entry `pairs` that an exact search compares, per model."""
    question_counts = (
        questions.where(is_nonzero_vector("embedding")).groupBy("model_id").count()
    )
    entry_counts = entries.groupBy("model_id").agg(F.count("*").alias("entries"))
    return question_counts.join(entry_counts, "model_id").select(
        (F.col("count") * F.col("entries")).alias("pairs")
    )
