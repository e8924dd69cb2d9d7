"""Transformations on the chat event log: endpoint calls, replies and top questions.

The log contains duplicate rows, which share an `event_id`. Each function selects only the rows
and columns it needs before deduplicating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.binding import expand_struct
from passagework.functions.formatting import REFUSAL
from passagework.functions.payloads import (
    parse_reply,
    allow_duplicate_json_keys,
    build_request_json,
)
from passagework.functions.text import has_words, normalize_question, strip
from passagework.functions.times import utc_week
from passagework.operators.relational import top_n_per_key


def is_clear() -> Column:
    """Return whether an event clears its conversation."""
    return F.col("action") == "clear"


def is_call() -> Column:
    """Return whether an event sends a question to the endpoint. Blank messages do not."""
    return ~is_clear() & has_words("message")


def event_order() -> Column:
    """Return the sort key that orders events within a conversation."""
    return F.struct("sent_at", "event_id")


def with_replies(events: DataFrame) -> DataFrame:
    """Add the `outcome` of each event's call and the `answer` shown to the user."""
    reply = parse_reply(F.col("status"), F.col("body"), F.col("error"))
    return allow_duplicate_json_keys(events).select("*", expand_struct(reply))


def calls(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `event_id` and `columns` for each endpoint call, deduplicated."""
    return events.where(is_call()).select("event_id", *columns).distinct()


def encode_requests(events: DataFrame) -> DataFrame:
    """Return each call's stripped `query` and its JSON `request`, without chat history."""
    queries = calls(events, strip("message").alias("query"))
    return queries.withColumn("request", build_request_json(F.col("query")))


def get_logged_answers(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `event_id` and `columns` for each message answered with status 200 and a text.

    `columns` may reference `answer` (the reply text) and `refused` (whether it equals `REFUSAL`).
    """
    return (
        with_replies(
            events.where(F.col("message").isNotNull() & (F.col("status") == 200))
        )
        .where((F.col("outcome") == "answered") & F.col("answer").isNotNull())
        .withColumn("refused", F.col("answer") == REFUSAL)
        .select("event_id", *columns)
        .distinct()
    )


def get_non_refusal_answers(events: DataFrame) -> DataFrame:
    """Return `event_id`, `query` and `answer` for logged replies that are not refusals."""
    answers = get_logged_answers(
        events, F.col("message").alias("query"), "answer", "refused"
    )
    return answers.where(~F.col("refused")).drop("refused")


def get_weekly_top_questions(events: DataFrame, n: int = 6) -> DataFrame:
    """Return the top `n` typed questions per UTC week, ranked by distinct conversations."""
    typed_questions = calls(
        events.where(F.col("action") == "send"),
        "conv_id",
        utc_week("sent_at").alias("week"),
        normalize_question("message").alias("question"),
    )
    question_counts = typed_questions.groupBy("week", "question").agg(
        F.count_distinct("conv_id").alias("conversations"), F.count("*").alias("asks")
    )
    order = [F.desc("conversations"), F.desc("asks"), "question"]
    top_questions = top_n_per_key(question_counts, ["week"], *order, n=n)
    return top_questions.select("week", "rank", "question", "conversations", "asks")


def get_refused_questions(events: DataFrame) -> DataFrame:
    """Return refusal and conversation counts for every question refused at least once."""
    question = normalize_question("message").alias("question")
    refused = F.col("refused")
    return (
        get_logged_answers(
            events.where(is_call()), "conv_id", "sent_at", question, refused
        )
        .groupBy("question")
        .agg(
            F.count("*").alias("replies"),
            F.count_if(refused).alias("refusals"),
            F.count_distinct(F.when(refused, F.col("conv_id"))).alias("conversations"),
            F.avg(refused.cast("int")).alias("refusal_rate"),
            F.max(F.when(refused, F.col("sent_at"))).alias("last_refused_at"),
        )
        .where(F.col("refusals") > 0)
    )
