"""Answer evaluation: grounding scores, LLM-as-a-judge grading and version comparison."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.formatting import REFUSAL
from passagework.functions.text import distinct_tokens
from passagework.operators.generation import Generation
from passagework.operators.relational import salted_lookup_join
from passagework.search.answerer import Answerer, result_or_error
from passagework.session import get_shuffle_partitions
from passagework.sources.workspace import materialize

GRADING_CRITERIA = ("correctness", "faithfulness")
GRADING_PROMPT = """Grade a help desk's answer against the passages, from 1 (worst) to 5 (best).
correctness: does it answer the question rightly and completely?
faithfulness: does it claim only what the passages say?

Passages:
{context}

Question: {question}

Reply with JSON only, in the form {"correctness": <grade>, "faithfulness": <grade>}."""


def compute_grounding_scores(answers: DataFrame, answerer: Answerer) -> DataFrame:
    """Compute the fraction of each answer's distinct tokens that appear in its retrieved passages.

    `answers` must have `event_id`, `query` and `answer` columns.
    """
    answers = materialize(answers)
    context_tokens = distinct_tokens(F.array_join("passages.content", " ")).alias(
        "context"
    )
    contexts = answerer.retrieve(answers).select("query", context_tokens)
    token_count = F.size("tokens")
    supported_count = F.size(F.array_intersect("context", "tokens"))
    return (
        salted_lookup_join(answers, contexts, "query", ["event_id"])
        .withColumn("tokens", distinct_tokens("answer"))
        .select(
            "event_id",
            token_count.alias("answer_tokens"),
            supported_count.alias("supported_tokens"),
        )
        .withColumn("support", F.try_divide("supported_tokens", "answer_tokens"))
    )


def grade_answers(
    answers: DataFrame, answerer: Answerer, grader: Generation
) -> DataFrame:
    """Return LLM `correctness` and `faithfulness` grades, from 1 to 5, for each `event_id`.

    Each distinct (`query`, `answer`) pair is graded once. If the model call fails or its reply
    cannot be parsed, the grades are null and `error` gives the reason.
    """
    qa_text = F.concat("query", F.lit("\n\nAnswer to grade: "), "answer")
    answers = materialize(
        answers.select("event_id", "query", qa_text.alias("exchange"))
    )
    qa_pairs = answers.select("query", "exchange").distinct()
    qa_with_passages = salted_lookup_join(
        qa_pairs, answerer.retrieve(answers), "query", ["exchange"]
    )
    prompts = qa_with_passages.select(F.col("exchange").alias("query"), "passages")
    replies = replace(grader, template=GRADING_PROMPT, temperature=0.0).apply(
        prompts.repartition(get_shuffle_partitions(answers.sparkSession), "query")
    )
    grades = materialize(_parse_grades(replies).withColumnRenamed("query", "exchange"))
    graded = salted_lookup_join(answers, grades, "exchange", ["event_id"])
    return graded.select("event_id", *GRADING_CRITERIA, "error")


def _parse_grades(replies: DataFrame) -> DataFrame:
    """Extract the grades with a regex, since models often wrap their JSON in prose or code fences."""
    grades = {
        name: F.regexp_extract(
            "result", rf'"{name}"\s*:\s*"?([1-5])(?![\d.])', 1
        ).try_cast("int")
        for name in GRADING_CRITERIA
    }
    is_complete = reduce(and_, (grade.isNotNull() for grade in grades.values()))
    return replies.select(
        "query",
        *(F.when(is_complete, grade).alias(name) for name, grade in grades.items()),
        F.coalesce("error", F.when(~is_complete, "unreadable_grades")).alias("error"),
    )


def compare_versions(old_answers: DataFrame, new_answers: DataFrame) -> DataFrame:
    """Join two sets of answers on `query` and classify the `change` from `old_result` to `new_result`."""
    old_result = F.col("old_result")
    new_result = F.col("new_result")
    change_type = (
        F.when(old_result == new_result, "same")
        .when(old_result == REFUSAL, "newly_answered")
        .when(old_result.startswith(F.concat(new_result, F.lit(" "))), "shortened")
        .otherwise("other")
    )
    joined = old_answers.select("query", result_or_error().alias("old_result")).join(
        new_answers.select("query", result_or_error().alias("new_result")), "query"
    )
    return joined.withColumn("change", change_type)
