"""Queries that evaluate retrieval and answer quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passagework.evaluation import answers, known_passages, retrieval
from passagework.functions.chunking import CURRENT_SETTINGS, EARLIER_SETTINGS
from passagework.operators.chat import get_non_refusal_answers
from passagework.plans.common import get_or_build_corpus_index, load_hosted_embeddings
from passagework.search.answerer import Answerer
from passagework.search.exact import retrieve
from passagework.sources.datasets import Dataset
from passagework.sources.workspace import resolve_work_dir

EVAL_K_VALUES = (1, 2, 3, 4, 8, 16)


def retrieval_quality_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, recall and MRR at each k against the relevance labels, to help tune k."""
    data = Dataset(spark, data_dir)
    labels = data.table("relevance_labels")
    return retrieval.compute_metrics_at_k(
        *load_hosted_embeddings(data), labels, EVAL_K_VALUES
    )


def chunk_settings_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best rank of a document containing each benchmark passage, per chunk size."""
    data = Dataset(spark, data_dir)
    documents = data.table("documents", spread=True)
    benchmark = data.table("benchmark")
    return known_passages.evaluate_chunk_settings(
        documents, benchmark, [EARLIER_SETTINGS, CURRENT_SETTINGS]
    )


def source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each document is retrieved, including documents with no hits."""
    data = Dataset(spark, data_dir)
    return retrieval.compute_source_usage(
        retrieve(*load_hosted_embeddings(data)), data.table("chunk_vectors")
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions for which no passage has a cosine similarity of at least 0.6."""
    return retrieval.find_coverage_gaps(
        *load_hosted_embeddings(Dataset(spark, data_dir))
    )


def answer_grounding_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each logged non-refusal answer by the fraction of its tokens found in its context."""
    data = Dataset(spark, data_dir)
    answerer = Answerer(
        get_or_build_corpus_index(data, resolve_work_dir(spark, work_dir))
    )
    return answers.compute_grounding_scores(
        get_non_refusal_answers(data.table("chat_events", spread=True)), answerer
    )
