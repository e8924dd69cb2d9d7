"""Helpers shared by the query modules."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.formatting import join_lines
from passagework.functions.vectors import format_sparse_indices
from passagework.models.embedders import DEFAULT_EMBEDDER, Embedder
from passagework.search.answerer import result_or_error, distinct_passage_sources
from passagework.search.vector_index import VectorIndex
from passagework.sources.datasets import Dataset

# Expected embedding model for the exported vectors.
HOSTED_MODEL_ID = "emb-v2"


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime(year, month, day, tzinfo=UTC)


def get_or_build_corpus_index(
    data: Dataset, work_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> VectorIndex:
    """Return the `doc_chunks` vector index under `work_dir`, building it if it does not exist."""
    index = VectorIndex(data.spark, f"{work_dir}/index", embedder)
    index.build(data.table("doc_chunks"))
    return index


def load_hosted_embeddings(data: Dataset) -> tuple[DataFrame, DataFrame]:
    """Load the questions and chunk vectors embedded by the hosted model."""
    return data.table("questions"), data.table("chunk_vectors", spread=True)


def load_non_null_questions(data: Dataset) -> DataFrame:
    """Load the questions with a non-null `query`, including blank ones."""
    return data.table("questions").dropna(subset="query")


def format_answers(answers: DataFrame, *extra_cols: str) -> DataFrame:
    """Format saved answers with newline-separated `chunk_ids` and distinct `sources`.

    If generation failed, `result` contains the error.
    """
    return answers.select(
        "query_id",
        *extra_cols,
        result_or_error().alias("result"),
        join_lines(F.col("passages.chunk_id")).alias("chunk_ids"),
        join_lines(distinct_passage_sources()).alias("sources"),
    )


def slots() -> Column:
    """Format the feature indices of a hashed `embedding` as a readable string."""
    return format_sparse_indices(F.col("embedding")).alias("slots")
