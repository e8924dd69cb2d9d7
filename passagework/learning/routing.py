"""Predict a question's folder by a weighted k-nearest-neighbor vote over passages.

A folder may cover many unrelated topics, which no single centroid or linear boundary captures.
The stored model is therefore an IVF index of the passages, which grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.text import get_top_level_folder
from passagework.operators.relational import first_per_key
from passagework.search.cell_index import IVFIndex

NUM_VOTING_NEIGHBORS = 10
# Softmax temperature: each passage's vote is weighted by exp(cosine similarity / VOTE_SCALE).
VOTE_SCALE = 0.1


def route(questions: DataFrame, passage_index: IVFIndex) -> DataFrame:
    """Return `query_id` and `predicted_folder` for each question that matches any passage."""
    votes = (
        passage_index.search(questions, NUM_VOTING_NEIGHBORS)
        .groupBy("query_id", get_top_level_folder("chunk_id").alias("predicted_folder"))
        .agg(F.sum(F.exp(F.col("score") / VOTE_SCALE)).alias("votes"))
    )
    return first_per_key(votes, ["query_id"], F.desc("votes"), "predicted_folder").drop(
        "votes"
    )


def evaluate_routes(routes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `judged` and `correct` columns to the predicted routes.

    `judged` is whether the question has any relevant chunk. `correct` is whether the predicted
    folder contains one, and is null for unjudged questions.
    """
    relevant_df = labels.where(F.col("relevant") == 1)
    expected_df = relevant_df.select(
        "query_id", get_top_level_folder("chunk_id").alias("predicted_folder")
    ).distinct()
    return (
        routes.join(
            expected_df.withColumn("found", F.lit(True)), expected_df.columns, "left"
        )
        .join(
            expected_df.select("query_id", F.lit(True).alias("judged")).distinct(),
            "query_id",
            "left",
        )
        .fillna(False, ["found", "judged"])
        .select(
            *routes.columns,
            "judged",
            F.when(F.col("judged"), F.col("found")).alias("correct"),
        )
    )
