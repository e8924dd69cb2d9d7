"""A classifier that predicts from a message's tokens alone whether it will be refused."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.text import distinct_tokens
from passagework.learning.logistic import add_prior_examples, with_probability
from passagework.sources.workspace import materialize

# Number of buckets for token feature hashing.
FEATURES = 1 << 18


def train_refusal_model(
    examples: DataFrame, num_features: int = FEATURES
) -> PipelineModel:
    """Fit a logistic regression to rows with `message` and `refused`."""
    weighted_df = (
        examples.groupBy("message", F.col("refused").cast("int").alias("label"))
        .agg(F.count("*").alias("weight"))
        .withColumn("tokens", distinct_tokens("message"))
    )
    training_df = materialize(
        add_prior_examples(weighted_df, "tokens", F.array(F.lit("")))
    )
    total_weight = training_df.agg(F.sum("weight")).first()[0]
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", binary=True, numFeatures=num_features
    )
    # An L2 penalty of 1 / total_weight is a standard normal prior per coefficient at any data size.
    regression = LogisticRegression(
        weightCol="weight", regParam=1 / total_weight, standardization=False, maxIter=20
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(training_df)


def predict_refusal(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the `probability` of a refusal to rows with a non-null `message`."""
    tokenized_df = messages.withColumn("tokens", distinct_tokens("message"))
    return with_probability(tokenized_df, model, *messages.columns)
