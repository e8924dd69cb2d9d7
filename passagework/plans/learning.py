"""Queries that train and save a model, then evaluate it on held-out data or run inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.text import content_hash
from passagework.functions.vectors import (
    cosine,
    is_nonzero_vector,
    get_vector_dimension,
)
from passagework.jobs.application import Application
from passagework.learning import refusal, reranker, routing
from passagework.learning.local_embedder import TokenEmbedder, train_token_embedder
from passagework.learning.logistic import with_probability
from passagework.learning.store import ModelStore
from passagework.operators.chat import get_logged_answers
from passagework.operators.chunk_table import get_latest_chunks
from passagework.operators.embedding import embed
from passagework.plans.common import (
    HOSTED_MODEL_ID,
    format_answers,
    utc_midnight,
    load_hosted_embeddings,
)
from passagework.search.cell_index import IVFIndex
from passagework.sources.datasets import Dataset
from passagework.sources.tables import Table
from passagework.sources.workspace import materialize, resolve_work_dir

REFUSAL_TRAINING_CUTOFF = utc_midnight(2025, 3, 24)


def train_reranker(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a question-passage relevance model, holding out every fifth question for scoring."""
    data = Dataset(spark, data_dir)
    pairs = reranker.aggregate_relevance_labels(data.table("relevance_labels"))
    features = reranker.with_features(
        pairs,
        data.table("questions"),
        data.table("chunk_vectors"),
        data.table("doc_chunks"),
    )
    examples = materialize(features)
    is_held_out = F.col("query_id") % 5 == 0
    model = reranker.train_reranker(examples.where(~is_held_out))
    ModelStore(spark, f"{resolve_work_dir(spark, work_dir)}/reranker").save(model)
    return with_probability(
        examples.where(is_held_out), model, "query_id", "chunk_id", "label"
    )


def predict_refusal(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a refusal classifier on messages sent before the cutoff, and score the later ones."""
    events = Dataset(spark, data_dir).table("chat_events", spread=True)
    examples = materialize(get_logged_answers(events, "sent_at", "message", "refused"))
    is_train = F.col("sent_at") < REFUSAL_TRAINING_CUTOFF
    model = refusal.train_refusal_model(examples.where(is_train))
    ModelStore(spark, f"{resolve_work_dir(spark, work_dir)}/refusal_model").save(model)
    predictions = refusal.predict_refusal(examples.where(~is_train), model)
    return predictions.select("event_id", "refused", "probability")


def route_questions_to_folders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Fit a folder router on the indexed passages; evaluate its routes against relevance labels."""
    data = Dataset(spark, data_dir)
    questions, entries = load_hosted_embeddings(data)
    router = IVFIndex(spark, f"{resolve_work_dir(spark, work_dir)}/router", probes)
    router.build(entries.where(F.col("model_id") == HOSTED_MODEL_ID))
    routes = routing.route(questions, router)
    return routing.evaluate_routes(routes, data.table("relevance_labels"))


def train_local_embedder(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Distill the hosted embedder into a local one, and compare their vectors on held-out texts.

    The split is by content hash, so duplicates of a held-out text cannot leak into training.
    """
    examples = _load_embedded_chunks(Dataset(spark, data_dir))
    is_held_out = F.col("content_hash").rlike("^[012]")
    model_table = Table(spark, f"{resolve_work_dir(spark, work_dir)}/local_embedder")
    embedder = _fit_embedder(
        examples.where(~is_held_out), get_vector_dimension(examples), model_table
    )
    held_out = examples.where(is_held_out).withColumnRenamed("embedding", "hosted")
    return embed(held_out, embedder).select(
        "chunk_id",
        F.col("embedding").alias("predicted"),
        F.zeroifnull(cosine("embedding", "hosted")).alias("similarity"),
    )


def answer_with_local_embedder(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Answer every question using dense vectors and an IVF index, as a large corpus requires.

    Uses the local embedder saved in `work_dir`. If none exists, one is first trained on
    all texts.
    """
    data = Dataset(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    model_table = Table(spark, f"{work_path}/local_embedder")
    if not model_table.exists():
        examples = _load_embedded_chunks(data)
        _fit_embedder(examples, get_vector_dimension(examples), model_table)
    app = Application(
        spark, work_path, embedder=TokenEmbedder.load(model_table), approximate=True
    )
    app.index.build(data.table("doc_chunks"))
    app.shortcut.follow(app.index.table)
    app.answer(data.table("questions"))
    return format_answers(app.answers.read(), "query")


def _load_embedded_chunks(data: Dataset) -> DataFrame:
    """Return the latest chunks joined to their up-to-date, nonzero hosted model embeddings."""
    entries = data.table("chunk_vectors").where(F.col("model_id") == HOSTED_MODEL_ID)
    return materialize(
        get_latest_chunks(data.table("doc_chunks"))
        .join(entries.where(is_nonzero_vector("embedding")), "chunk_id")
        .where(F.col("content_hash") == content_hash("content"))
        .select("chunk_id", "content", "content_hash", "embedding")
    )


def _fit_embedder(
    examples: DataFrame, dimension: int, model_table: Table
) -> TokenEmbedder:
    # Version the model ID: vectors differ between training runs and must not be mixed in an index.
    model_id = f"{HOSTED_MODEL_ID}-local-{model_table.version + 1}"
    return train_token_embedder(examples, dimension, model_table, model_id)
