"""Queries that build prompts and generate answers for questions.

They run offline by default, using feature-hashed embeddings and returning the best-matching
sentence as the answer.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.formatting import (
    GROUNDING_PROMPT,
    format_answer_report,
    join_lines,
    render_prompt,
)
from passagework.jobs.application import Application
from passagework.jobs.serving import generate_pending_answers
from passagework.models.embedders import DEFAULT_EMBEDDER, Embedder
from passagework.models.generators import ExtractiveGenerator
from passagework.operators import passages
from passagework.operators.generation import DEFAULT_GENERATION_CONFIG, Generation
from passagework.operators.relational import salted_lookup_join
from passagework.plans.common import (
    load_non_null_questions,
    get_or_build_corpus_index,
    format_answers,
    load_hosted_embeddings,
)
from passagework.search.answerer import (
    Answerer,
    result_or_error,
    regenerate_changed_answers,
    distinct_passage_sources,
)
from passagework.search.exact import nearest, retrieve
from passagework.search.ranking import DEFAULT_K, RankingSpec
from passagework.sources.datasets import Dataset
from passagework.sources.tables import Table
from passagework.sources.workspace import resolve_work_dir

LIMITED_CONTEXT_CONFIG = Generation(ExtractiveGenerator(context_words=2800))


def answer_with_sources(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
    generation: Generation = DEFAULT_GENERATION_CONFIG,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Answer each question from its top-k passages, then save and return answers with sources."""
    data = Dataset(spark, data_dir)
    output_dir = resolve_work_dir(spark, work_dir)
    app = Application(spark, output_dir, embedder=embedder, generation=generation, k=k)
    app.index.build(data.table("doc_chunks"))
    app.answer(data.table("questions"))
    return format_answers(app.answers.read(), "query")


def files_to_answers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline on the raw files and return each answer with its top hit."""
    data = Dataset(spark, data_dir)
    app = Application(spark, resolve_work_dir(spark, work_dir))
    app.run(data.deliveries(), data.table("questions"))
    top_hit = F.get("passages", 0)
    return app.answers.read().select(
        "query_id",
        "result",
        join_lines(distinct_passage_sources()).alias("sources"),
        top_hit["chunk_id"].alias("top_chunk_id"),
        top_hit["score"].alias("top_score"),
    )


def answer_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Format each question, its answer and its sources as a text report."""
    data = Dataset(spark, data_dir)
    answerer = Answerer(
        get_or_build_corpus_index(data, resolve_work_dir(spark, work_dir))
    )
    sources = distinct_passage_sources().alias("sources")
    answers = answerer.answer(data.table("questions"), sources)
    report = format_answer_report(F.col("query"), result_or_error(), F.col("sources"))
    return answers.select("query_id", report.alias("report"))


def answers_affected_by_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync the index with the change feed and regenerate answers whose passages changed."""
    data = Dataset(spark, data_dir)
    questions = data.table("questions")
    answerer = Answerer(
        get_or_build_corpus_index(data, resolve_work_dir(spark, work_dir))
    )
    old_passages = answerer.retrieve(questions)
    answerer.index.sync_feed(data.table("chunk_feed"))
    revised_answers = regenerate_changed_answers(
        old_passages, answerer.retrieve(questions), answerer.generation
    )
    is_changed = ~F.col("old_result").eqNullSafe(F.col("new_result"))
    return salted_lookup_join(
        questions, revised_answers, "query", ["query_id"], "inner"
    ).select("query_id", "old_result", "new_result", is_changed.alias("answer_changed"))


def render_prompts(
    spark: SparkSession, data_dir: str, template: str = GROUNDING_PROMPT
) -> DataFrame:
    """Render each question's prompt with the passages retrieved by its precomputed embedding."""
    data = Dataset(spark, data_dir)
    prompt = render_prompt(F.col("passages.content"), F.col("query"), template)
    return _with_nearest_passages(load_non_null_questions(data), data).select(
        "query_id", F.size("passages").alias("passages"), prompt.alias("prompt")
    )


def generate_answers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    generation: Generation = LIMITED_CONTEXT_CONFIG,
) -> DataFrame:
    """Run the generator on all prompts and save each `result` or `error`, resuming on rerun."""
    data = Dataset(spark, data_dir)
    results_table = Table(spark, f"{resolve_work_dir(spark, work_dir)}/results")
    add_passages = partial(_with_nearest_passages, data=data)
    generate_pending_answers(
        load_non_null_questions(data), add_passages, generation, results_table
    )
    return results_table.read()


def cited_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct source documents of each question's top four hits, in retrieval order."""
    return passages.get_cited_sources(
        retrieve(*load_hosted_embeddings(Dataset(spark, data_dir)))
    )


def fit_context_to_budget(
    spark: SparkSession, data_dir: str, max_words: int = 2000
) -> DataFrame:
    """Keep as many of each question's top eight passages, in rank order, as fit in `max_words`."""
    data = Dataset(spark, data_dir)
    questions, chunk_vectors = load_hosted_embeddings(data)
    hits = nearest(questions, chunk_vectors, RankingSpec(k=8))
    return passages.truncate_to_word_budget(
        questions, hits, data.table("doc_chunks"), max_words
    )


def _with_nearest_passages(questions: DataFrame, data: Dataset) -> DataFrame:
    hits = nearest(questions, data.table("chunk_vectors", spread=True), RankingSpec())
    query_texts = questions.select("query_id", "query")
    return passages.with_stored_passages(query_texts, hits, data.table("doc_chunks"))
