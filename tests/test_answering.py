"""Tests for answer generation, resuming interrupted jobs and chat history. Chat turns are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from passagework.functions.formatting import REFUSAL
from passagework.jobs.chat_history import ChatHistory
from passagework.jobs.serving import (
    answer_questions,
    to_first_attempts,
    generate_pending_answers,
    retry_calls,
    serve_requests,
)
from passagework.operators.generation import DEFAULT_GENERATION_CONFIG, Generation
from passagework.plans.chat_sql import UPDATED_HISTORIES
from passagework.search.answerer import Answerer, regenerate_changed_answers
from passagework.search.vector_index import VectorIndex
from passagework.sources.datasets import Dataset
from passagework.sources.tables import KeyedTable, Table
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.doubles import (
    EchoGenerator,
    at,
    make_chunks_df,
    make_change_feed_df,
    make_questions_df,
    fail_after_write,
)


@pytest.fixture
def generator(spark):
    return EchoGenerator(spark)


@pytest.fixture
def answerer(spark, tmp_path, generator):
    index = VectorIndex(spark, str(tmp_path / "index"))
    index.build(
        make_chunks_df(spark, ("a", 0, "apple pie", 0), ("b", 0, "rye bread", 0))
    )
    return Answerer(index, Generation(generator, template="{context}/{question}"), k=1)


def test_generates_once_per_distinct_question_and_records_errors_per_row(
    spark, answerer, generator, tmp_path
):
    answers = KeyedTable(spark, str(tmp_path / "answers"), "query_id")
    questions_df = make_questions_df(spark, "bread?", "poison", None, "bread?", "?")
    answer_questions(questions_df, answerer, answers)
    answer_questions(questions_df, answerer, answers)
    assert collect_sorted_rows(
        answers.read(), "query_id", "result", "error", "passages.source"
    ) == [
        (0, "512 0.1 rye bread/bread?", None, ["b"]),
        (1, None, "the model is down", ["a"]),
        (3, "512 0.1 rye bread/bread?", None, ["b"]),
        (4, "512 0.1 /?", None, []),
    ]
    assert generator.calls.value == 3


def test_empty_index_returns_refusal(spark, tmp_path):
    answerer = Answerer(VectorIndex(spark, str(tmp_path)).create())
    assert collect_sorted_rows(
        answerer.answer(make_questions_df(spark, "bread?")), "result"
    ) == [(REFUSAL,)]


def test_generation_resumes_after_last_committed_batch(
    spark, generator, tmp_path, monkeypatch
):
    results = Table(spark, str(tmp_path))
    questions_df = make_questions_df(spark, *"abcdefghijkl")

    def run_generation():
        passages = F.array(F.struct(F.lit("text").alias("content")))
        generate_pending_answers(
            questions_df,
            lambda df: df.withColumn("passages", passages),
            Generation(generator),
            results,
            rows_per_commit=4,
        )

    fail_after_write(monkeypatch)
    with pytest.raises(InterruptedError):
        run_generation()
    assert 0 < results.read().count() < 12
    run_generation()
    run_generation()
    assert collect_sorted_rows(results.read(), "query_id") == collect_sorted_rows(
        questions_df, "query_id"
    )
    assert generator.calls.value == 12


def test_serves_one_response_per_request_and_quarantines_invalid_requests(
    spark, answerer, generator, tmp_path
):
    def make_request_body(*queries):
        return json.dumps(
            {"dataframe_records": [{"query": query} for query in queries]}
        )

    bodies = [
        make_request_body("pie", "rye", "pie"),
        make_request_body("never asked", 7),
        make_request_body("pie", "poison"),
    ]
    requests_df = spark.createDataFrame(
        2 * list(enumerate(bodies)), "request_id bigint, body string"
    )
    responses = KeyedTable(spark, str(tmp_path / "good"), "request_id")
    quarantine = Table(spark, str(tmp_path / "bad"))
    serve_requests(requests_df, answerer, responses, quarantine)
    serve_requests(requests_df, answerer, responses, quarantine)

    pie_answer = '"512 0.1 apple pie/pie"'
    rye_answer = '"512 0.1 rye bread/rye"'
    assert collect_sorted_rows(responses.read()) == [
        (0, 200, 3, f'{{"predictions":[{pie_answer},{rye_answer},{pie_answer}]}}'),
        (1, 400, 0, None),
        (2, 500, 0, None),
    ]
    assert collect_sorted_rows(quarantine.read(), "body", "error") == [
        (bodies[1], "wrong_type")
    ]
    assert generator.calls.value == 3

    recovered_answerer = replace(answerer, generation=DEFAULT_GENERATION_CONFIG)
    serve_requests(
        requests_df, recovered_answerer, responses, quarantine, retry_failed=True
    )
    assert collect_sorted_rows(responses.read(), "status", "response") == [
        (200, f'{{"predictions":[{pie_answer},{rye_answer},{pie_answer}]}}'),
        (200, f'{{"predictions":["apple pie","{REFUSAL}"]}}'),
        (400, None),
    ]


def test_answering_resumes_by_batch_and_retries_only_failed_questions(
    spark, answerer, generator, tmp_path, monkeypatch
):
    answers = KeyedTable(spark, str(tmp_path / "answers"), "query_id")
    questions_df = make_questions_df(spark, "poison", *"abcdefghi")
    fail_after_write(monkeypatch)
    with pytest.raises(InterruptedError):
        answer_questions(questions_df, answerer, answers, rows_per_commit=5)
    assert 0 < answers.read().count() < 10
    answer_questions(questions_df, answerer, answers)
    answer_questions(questions_df, answerer, answers, retry_failed=True)
    assert collect_sorted_rows(answers.read(), "query_id") == collect_sorted_rows(
        questions_df, "query_id"
    )
    assert generator.calls.value == 11


def test_retries_each_failed_call_once_per_attempt(
    spark, answerer, generator, tmp_path
):
    failed_rows = [(1, "rye", "not_json", "?"), (2, "poison", "exception", "")]
    columns = ["event_id", "query", "outcome", "answer"]
    call_log_df = spark.createDataFrame(
        [(0, "pie", "answered", None), *failed_rows], columns
    )
    calls = KeyedTable(spark, str(tmp_path / "calls"), "event_id").load_once(
        to_first_attempts(call_log_df)
    )
    for attempt in (2, 2, 3):
        retry_calls(calls, answerer, attempt)
    assert collect_sorted_rows(calls.read(), "attempts", "answer", "error") == [
        (1, None, None),
        (2, "512 0.1 rye bread/rye", None),
        (3, "Unexpected error: the model is down", "the model is down"),
    ]
    assert generator.calls.value == 3


def test_regenerates_only_answers_with_changed_passages(spark, answerer, generator):
    questions_df = make_questions_df(spark, "pie", "bread")
    before_df = answerer.retrieve(questions_df)
    answerer.index.sync_feed(
        make_change_feed_df(spark, ("b", "white bread", "update", 1))
    )
    regenerated_df = regenerate_changed_answers(
        before_df, answerer.retrieve(questions_df), answerer.generation
    )
    assert collect_sorted_rows(regenerated_df) == [
        ("bread", "512 0.1 rye bread/bread", "512 0.1 white bread/bread")
    ]
    assert generator.calls.value == 2


def test_cleared_and_blank_messages_are_not_sent_to_model(
    spark, answerer, generator, tmp_path
):
    user_actions = [
        ("send", "rye"),
        ("clear", None),
        ("send", " \n"),
        ("send", " pie "),
        ("send", "poison"),
    ]
    events_df = spark.createDataFrame(
        [(event_id, 7, at(0), *event) for event_id, event in enumerate(user_actions)],
        "event_id bigint, conv_id bigint, sent_at timestamp, action string, message string",
    )
    history = ChatHistory(spark, str(tmp_path / "history"))
    history.answer_messages(events_df, answerer)
    history.answer_messages(events_df, answerer)
    assert collect_sorted_rows(history.read()) == [
        (7, 0, "user", " pie "),
        (7, 1, "assistant", "512 0.1 apple pie/pie"),
        (7, 2, "user", "poison"),
        (7, 3, "assistant", "Unexpected error: the model is down"),
    ]
    assert generator.calls.value == 2


def test_history_is_independent_of_event_batching(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    history = ChatHistory(spark, str(tmp_path)).start_from(dataset.table("chat_turns"))
    for batch_id in (2, 0, 1, 0):
        history.record_replies(
            dataset.table("chat_events").where(F.col("event_id") % 3 == batch_id)
        )
    assert_matches_sql(history.read(), UPDATED_HISTORIES, awkward_dir)


def test_writes_only_affected_conversations(spark, awkward_dir, tmp_path):
    events_df = Dataset(spark, awkward_dir).table("chat_events")
    history = ChatHistory(spark, str(tmp_path))
    turns = Table(spark, f"{tmp_path}/turns")
    history.record_replies(events_df)
    previous_version = turns.version
    conv_id = history.read().first()["conv_id"]
    history.record_replies(events_df.where(F.col("conv_id") == conv_id))
    assert set(
        collect_sorted_rows(turns.written_since(previous_version), "conv_id")
    ) == {(conv_id,)}
