"""Queries that require a caller-supplied embedding or language model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.evaluation.answers import grade_answers
from passagework.models.embedders import Embedder
from passagework.operators.chat import get_non_refusal_answers
from passagework.operators.embedding import clean_questions
from passagework.operators.generation import Generation
from passagework.plans.answering import generate_answers
from passagework.plans.common import get_or_build_corpus_index
from passagework.search.answerer import Answerer
from passagework.sources.datasets import Dataset
from passagework.sources.tables import Table
from passagework.sources.workspace import resolve_work_dir


def embed_with_neural_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    embedder: Embedder,
) -> DataFrame:
    """Write embeddings for all passages and questions, and return their union labeled by `kind`."""
    data = Dataset(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    index = get_or_build_corpus_index(data, work_path, embedder)
    question_vectors = Table(spark, f"{work_path}/question_vectors")
    questions = clean_questions(
        data.table("questions", spread=True).select("query_id", "query")
    )
    question_vectors.replace(index.embed_questions(questions))

    def select_embeddings(kind: str, df: DataFrame, id_col: str) -> DataFrame:
        key_columns = [
            F.lit(kind).alias("kind"),
            F.col(id_col).cast("string").alias("id"),
        ]
        return df.select(*key_columns, "model_id", "embedding")

    passages = select_embeddings("passage", index.entries(), "chunk_id")
    return passages.union(
        select_embeddings("question", question_vectors.read(), "query_id")
    )


def answer_with_language_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    generation: Generation,
) -> DataFrame:
    """Answer each question from its top four passages with an LLM. Runs are resumable."""
    return generate_answers(spark, data_dir, work_dir, generation)


def judge_answer_quality(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    generation: Generation,
) -> DataFrame:
    """Grade each logged non-refusal answer for correctness and faithfulness with an LLM judge."""
    data = Dataset(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    answers = get_non_refusal_answers(data.table("chat_events"))
    grades = Table(spark, f"{work_path}/grades")
    grades.replace(
        grade_answers(
            answers, Answerer(get_or_build_corpus_index(data, work_path)), generation
        )
    )
    return grades.read()
