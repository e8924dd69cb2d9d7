"""Helpers shared by the two binary classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_probability(df: DataFrame, model: PipelineModel, *keep_cols: str) -> DataFrame:
    """Score `df` and return `keep_cols` with the `probability` of the positive class."""
    positive_probability = vector_to_array("probability")[1]
    return model.transform(df).select(
        *keep_cols, positive_probability.alias("probability")
    )


def add_prior_examples(
    examples: DataFrame, features_col: str, neutral_features: Column
) -> DataFrame:
    """Add one low-weight example per class, so training works with few or no real examples."""
    prior_df = examples.sparkSession.range(2, numPartitions=1).select(
        neutral_features.alias(features_col),
        F.col("id").alias("label"),
        F.lit(0.5).alias("weight"),
    )
    return examples.select(prior_df.columns).union(prior_df)
