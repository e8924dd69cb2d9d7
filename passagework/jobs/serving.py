"""Batch answering of questions and requests, without repeating completed model calls.

Every job commits in batches of `rows_per_commit`, so an interruption loses at most one batch of
model calls. Failed calls are stored with their error; a later run with `retry_failed` retries them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.operators.generation import Generation
from passagework.operators.relational import anti_join_by_key
from passagework.operators.requests import (
    decode_requests,
    encode_responses,
    rejected,
    validate_requests,
)
from passagework.search.answerer import Answerer, VectorAnswerer, result_or_error
from passagework.session import get_shuffle_partitions
from passagework.sources.tables import KeyedTable, Table
from passagework.sources.workspace import materialize, split_into_hash_buckets

ROWS_PER_COMMIT = 1_000_000
FAILED_OUTCOMES = ("exception", "http_error", "not_json", "bad_shape")


def filter_unprocessed(
    table: Table, df: DataFrame, key: str, ignore_when: Column | None = None
) -> DataFrame:
    """Return the rows of `df` whose key is not in `table`.

    Table rows matching `ignore_when` do not count as processed. `df` should be stored or cached.
    """
    if not table.exists():
        return df
    return anti_join_by_key(
        df,
        table.read() if ignore_when is None else table.read().where(~ignore_when),
        key,
    )


def answer_questions(
    questions: DataFrame,
    answerer: Answerer | VectorAnswerer,
    answers: KeyedTable,
    retry_failed: bool = False,
    rows_per_commit: int = ROWS_PER_COMMIT,
) -> None:
    """Store `query_id`, `query`, `result`, `error` and `passages` for each unanswered question."""
    queries = questions.select("query_id", *answerer.reads).dropna(subset="query")
    should_retry = F.col("error").isNotNull() if retry_failed else None
    pending_df = filter_unprocessed(answers, queries, "query_id", should_retry)
    write = answers.merge if retry_failed else answers.append
    for batch_df in _split_into_batches(
        pending_df, answerer.slice_by, rows_per_commit, not answers.exists()
    ):
        write(answerer.answer(batch_df, "passages"))


def serve_requests(
    requests: DataFrame,
    answerer: Answerer,
    responses: KeyedTable,
    quarantine: Table,
    retry_failed: bool = False,
    rows_per_commit: int = ROWS_PER_COMMIT,
) -> None:
    """Store one response per new request. Invalid requests also go to `quarantine`."""
    validated_df = materialize(validate_requests(requests))
    quarantine.append(
        filter_unprocessed(quarantine, rejected(validated_df), "request_id")
    )
    should_retry = F.col("status") >= 500 if retry_failed else None
    pending_df = filter_unprocessed(responses, validated_df, "request_id", should_retry)
    write = responses.merge if retry_failed else responses.append
    for batch_df in _split_into_batches(
        pending_df, "request_id", rows_per_commit, not responses.exists()
    ):
        answered_df = answerer.answer(
            decode_requests(batch_df), key=["request_id", "position"]
        )
        write(encode_responses(batch_df, answered_df))


def generate_pending_answers(
    questions: DataFrame,
    add_passages: Callable[[DataFrame], DataFrame],
    generation: Generation,
    results: Table,
    rows_per_commit: int = ROWS_PER_COMMIT,
) -> None:
    """Append `query_id`, `result` and `error` for each question not yet in `results`."""
    pending_df = filter_unprocessed(results, questions, "query_id")
    results.create("query_id bigint, result string, error string")
    for batch_df in _split_into_batches(pending_df, "query_id", rows_per_commit):
        results.append(
            generation.apply(add_passages(batch_df)).select(
                "query_id", "result", "error"
            )
        )


def to_first_attempts(calls: DataFrame) -> DataFrame:
    """Convert calls with `event_id`, `query`, `outcome` and `answer` to rows for `retry_calls`."""
    error = F.when(F.col("outcome").isin(*FAILED_OUTCOMES), F.col("answer"))
    attempts = calls.withColumns({"attempts": F.lit(1), "error": error})
    return attempts.withColumnRenamed("outcome", "first_outcome")


def retry_calls(
    calls: KeyedTable,
    answerer: Answerer,
    attempt: int,
    rows_per_commit: int = ROWS_PER_COMMIT,
) -> None:
    """Retry each call that has an `error` and has been tried fewer than `attempt` times."""
    retry_df = calls.read().where(
        F.col("error").isNotNull() & (F.col("attempts") < attempt)
    )
    for batch_df in _split_into_batches(
        retry_df.drop("error"), "query", rows_per_commit
    ):
        updates = {"attempts": F.col("attempts") + 1, "answer": result_or_error()}
        calls.merge(
            answerer.answer(batch_df, key=calls.key).withColumns(updates).drop("result")
        )


def answer_with_version(
    questions: DataFrame,
    answerer: Answerer,
    version: int,
    answers: Table,
    rows_per_commit: int = ROWS_PER_COMMIT,
) -> DataFrame:
    """Store and return the answer to each distinct `query` for one version of the settings.

    Rows are tagged with the version number and settings. Stored answers matching both are reused.
    """
    settings = {
        "version": F.lit(version),
        "hits": F.lit(answerer.k),
        "max_tokens": F.lit(answerer.generation.max_tokens),
        "temperature": F.lit(float(answerer.generation.temperature)),
    }
    matches_settings = F.struct(*settings) == F.struct(
        *(v.alias(name) for name, v in settings.items())
    )
    pending_df = filter_unprocessed(
        answers, questions.select("query"), "query", ~matches_settings
    )
    for batch_df in _split_into_batches(
        pending_df, "query", rows_per_commit, not answers.exists()
    ):
        answers.append(answerer.answer_distinct(batch_df).withColumns(settings))
    return answers.read().where(matches_settings)


def with_settings(
    answerer: Answerer, k: int, max_tokens: int, temperature: float
) -> Answerer:
    """Return a copy of `answerer` with the given `k`, `max_tokens` and `temperature`."""
    generation = replace(
        answerer.generation, max_tokens=max_tokens, temperature=temperature
    )
    return replace(answerer, k=k, generation=generation)


def _split_into_batches(
    df: DataFrame, key: str, batch_size: int, yield_if_empty: bool = False
) -> Iterator[DataFrame]:
    """Split `df` into roughly equal batches, keeping rows with the same `key` together."""
    num_batches = max(ceil(df.count() / batch_size), yield_if_empty)
    if num_batches == 1:
        yield df
    elif num_batches:
        for batch_df in split_into_hash_buckets(df, [key], num_batches):
            yield batch_df.repartition(get_shuffle_partitions(df.sparkSession))
