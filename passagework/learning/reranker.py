"""A reranker that predicts whether a passage answers a question, trained on relevance judgments."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.text import distinct_tokens
from passagework.functions.vectors import cosine
from passagework.learning.logistic import add_prior_examples
from passagework.operators.chunk_table import get_latest_chunks
from passagework.operators.relational import (
    salted_lookup_join,
    prefilter_by_keys,
    profile_key_skew,
)
from passagework.sources.workspace import materialize


def aggregate_relevance_labels(labels: DataFrame) -> DataFrame:
    """Return each judged question-chunk pair, with `label` 1 if any rater marked it relevant."""
    judged_df = labels.dropna(subset="relevant")
    return judged_df.groupBy("query_id", "chunk_id").agg(
        F.max("relevant").alias("label")
    )


def with_features(
    pairs: DataFrame, questions: DataFrame, index_entries: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Add `features` to (`query_id`, `chunk_id`) pairs from judgments or search hits.

    The features are cosine similarity and the fraction of question tokens found in the chunk.
    Each has a missing-value indicator, so pairs without a text or embedding are kept.
    """
    pairs = materialize(pairs)
    query_inputs = questions.select(
        "query_id",
        F.struct(
            distinct_tokens("query").alias("tokens"), "embedding", "model_id"
        ).alias("asked"),
    )
    skew = profile_key_skew(pairs, "chunk_id")
    chunks, index_entries = (
        prefilter_by_keys(df, pairs, "chunk_id", skew) for df in (chunks, index_entries)
    )
    chunk_tokens = get_latest_chunks(chunks).select(
        "chunk_id", distinct_tokens("content").alias("tokens")
    )
    chunk_inputs = chunk_tokens.join(
        index_entries.select("chunk_id", "embedding", "model_id"), "chunk_id", "full"
    )
    pairs_with_query = salted_lookup_join(pairs, query_inputs, "query_id", ["chunk_id"])
    joined_df = salted_lookup_join(
        pairs_with_query, chunk_inputs, "chunk_id", ["query_id"], profile=skew
    )
    is_same_model = F.col("asked.model_id") == F.col("model_id")
    shared_token_count = F.array_size(F.array_intersect("tokens", "asked.tokens"))
    features_df = joined_df.select(
        *pairs.columns,
        F.when(is_same_model, cosine("asked.embedding", "embedding")).alias(
            "similarity"
        ),
        F.try_divide(shared_token_count, F.array_size("asked.tokens")).alias("overlap"),
    )
    return features_df.select(
        *pairs.columns, _assemble_features(F.col("similarity"), F.col("overlap"))
    )


def train_reranker(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to pairs with `features` and `label`."""
    missing = F.lit(None).cast("double")
    weighted_df = examples.withColumn("weight", F.lit(1.0))
    training_df = add_prior_examples(
        weighted_df, "features", _assemble_features(missing, missing)
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=25, tol=1e-4
    )
    return Pipeline(stages=[regression]).fit(training_df)


def _assemble_features(*features: Column) -> Column:
    values = [F.zeroifnull(feature) for feature in features]
    missing_indicators = [feature.isNull().cast("double") for feature in features]
    return array_to_vector(F.array(*values, *missing_indicators)).alias("features")
