"""Queries over the JSON requests and responses of the serving endpoint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.evaluation.answers import compare_versions
from passagework.functions.text import strip
from passagework.jobs import serving
from passagework.models.generators import ExtractiveGenerator
from passagework.operators import chat, requests
from passagework.operators.generation import DEFAULT_GENERATION_CONFIG, Generation
from passagework.plans.common import get_or_build_corpus_index
from passagework.search.answerer import Answerer
from passagework.sources.datasets import Dataset
from passagework.sources.tables import KeyedTable, Table
from passagework.sources.workspace import materialize, resolve_work_dir

# Retry with a short-context fallback model first, then with the default model.
RETRY_GENERATION_CONFIGS = (
    Generation(ExtractiveGenerator(context_words=800)),
    DEFAULT_GENERATION_CONFIG,
)


def serve_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return one JSON response per request; quarantine invalid ones with status 400."""
    data = Dataset(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    responses = KeyedTable(spark, f"{work_path}/responses", "request_id")
    quarantine = Table(spark, f"{work_path}/quarantine")
    answerer = Answerer(get_or_build_corpus_index(data, work_path))
    serving.serve_requests(data.table("api_requests"), answerer, responses, quarantine)
    return responses.read()


def validate_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write accepted and rejected requests to separate tables; return the validation results."""
    data = Dataset(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    validated = materialize(requests.validate_requests(data.table("api_requests")))
    Table(spark, f"{work_path}/accepted_requests").replace(
        requests.filter_valid_requests(validated)
    )
    Table(spark, f"{work_path}/rejected_requests").replace(requests.rejected(validated))
    return validated.select("request_id", "error", "bad_position", "records")


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid requests into one row per question, with its position in the request."""
    validated = requests.validate_requests(
        Dataset(spark, data_dir).table("api_requests")
    )
    return requests.decode_requests(validated, "client_id", "received_at")


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the endpoint request payload for each non-blank chat message."""
    return chat.encode_requests(Dataset(spark, data_dir).table("chat_events"))


def responses_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each endpoint call from the chat UI and the text shown to the user."""
    events = Dataset(spark, data_dir).table("chat_events", spread=True)
    return chat.calls(chat.with_replies(events), "outcome", "answer")


def retry_failed_answers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    retries: Sequence[Generation] = RETRY_GENERATION_CONFIGS,
) -> DataFrame:
    """Store the logged calls, then retry the remaining failures with each config in `retries`."""
    data = Dataset(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    replies = chat.with_replies(data.table("chat_events", spread=True))
    logged_calls = chat.calls(
        replies, strip("message").alias("query"), "outcome", "answer"
    )
    calls = KeyedTable(spark, f"{work_path}/calls", "event_id")
    calls.load_once(serving.to_first_attempts(logged_calls))
    index = get_or_build_corpus_index(data, work_path)
    for attempt, generation in enumerate(retries, 2):
        serving.retry_calls(calls, Answerer(index, generation), attempt)
    return calls.read().select("event_id", "first_outcome", "attempts", "answer")


def trial_answer_settings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    generation: Generation = DEFAULT_GENERATION_CONFIG,
    k: int = 8,
    max_tokens: int = 16,
    temperature: float = 0.0,
) -> DataFrame:
    """Replay all logged questions with the baseline and candidate settings; compare the answers."""
    data = Dataset(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    records = decode_requests(spark, data_dir)
    query_counts = materialize(records.groupBy("query").agg(F.count("*").alias("asks")))
    baseline = Answerer(get_or_build_corpus_index(data, work_path), generation)
    answerers = baseline, serving.with_settings(baseline, k, max_tokens, temperature)
    answers = Table(spark, f"{work_path}/answers_by_version")
    old_answers, new_answers = (
        serving.answer_with_version(query_counts, answerer, version, answers)
        for version, answerer in enumerate(answerers, 1)
    )
    return query_counts.join(compare_versions(old_answers, new_answers), "query")
