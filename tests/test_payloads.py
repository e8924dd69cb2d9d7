"""Tests for request validation and response parsing. The malformed bodies are synthetic."""

import json

from pyspark.sql import functions as F

from passagework.functions.payloads import (
    validate_request,
    build_request_json,
    build_response_json,
)
from passagework.operators.chat import with_replies
from passagework.operators.requests import validate_requests

NOT_JSON = ("not_json", None, None, None)
NO_RECORDS = ("no_records", None, None, None)
EMPTY_REQUEST = '{"dataframe_records": []}'

EXPECTED_PARSE_RESULTS = {
    None: NOT_JSON,
    " ": NOT_JSON,
    "{'dataframe_records': []}": NOT_JSON,
    "\ufeff" + EMPTY_REQUEST: NOT_JSON,
    EMPTY_REQUEST + " x": NOT_JSON,
    EMPTY_REQUEST + "]": NOT_JSON,
    EMPTY_REQUEST + ', "a"': NOT_JSON,
    EMPTY_REQUEST * 2: NOT_JSON,
    '{"dataframe_records": [], "n": NaN}': NOT_JSON,
    '{"dataframe_records": [], "n": 01}': NOT_JSON,
    '{"dataframe_records": [{"query": "raw\ttab"}]}': NOT_JSON,
    "7": NO_RECORDS,
    '{"dataframe_records": null}': NO_RECORDS,
    '{"dataframe_records": [], "dataframe_records": 1}': NO_RECORDS,
    f"\n {EMPTY_REQUEST}\r\n": (None, None, 0, []),
    '{"dataframe_records": [{"query": 1, "query": "null"}]}': (None, None, 1, ["null"]),
    '{"n": 1e999, "dataframe_records": []}': (None, None, 0, []),
    '{"dataframe_records": [{"\\u0071uery": "\\ud83d\\ude42"}]}': (
        None,
        None,
        1,
        ["🙂"],
    ),
    '{"dataframe_records": [{"query": "a", "query": 1}]}': ("wrong_type", 0, 1, None),
    '{"dataframe_records": [{"query": ""}, {"query": {}}, 1]}': (
        "wrong_type",
        1,
        3,
        None,
    ),
    '{"dataframe_records": [[{"query": "a"}], {"query": 1}]}': (
        "missing_query",
        0,
        2,
        None,
    ),
}

NO_ANSWER = ("empty", "No answer returned from the endpoint.")
BAD_SHAPE = ("bad_shape", "Unexpected error: bad response")

EXPECTED_DISPLAY_RESULTS = {
    (None, '{"predictions": ["a"]}', "timed out"): (
        "exception",
        "Unexpected error: timed out",
    ),
    (503, None, None): ("http_error", "HTTP error calling endpoint: 503 — "),
    (302, "🙂" * 201, None): (
        "not_json",
        "Unexpected error: Endpoint returned non-JSON response (status 302): "
        + "🙂" * 200,
    ),
    (200, '{"predictions": ["a"], "predictions": []}', None): NO_ANSWER,
    (200, '{"Predictions": ["a"]}', None): NO_ANSWER,
    (200, '{"predictions": 1, "predictions": ["a\\n", "b"]}', None): (
        "answered",
        "a\n",
    ),
    (200, '{"predictions": [null]}', None): ("answered", None),
    (200, '{"predictions": [["a"]]}', None): BAD_SHAPE,
    (200, '{"predictions": ""}', None): BAD_SHAPE,
    (200, '"{}"', None): BAD_SHAPE,
    (200, "null", None): BAD_SHAPE,
}


def test_validates_requests_in_new_session(spark):
    requests_df = spark.newSession().createDataFrame(
        enumerate(EXPECTED_PARSE_RESULTS), ["request_id", "body"]
    )
    assert {
        row.body: row[2:] for row in validate_requests(requests_df).collect()
    } == EXPECTED_PARSE_RESULTS


def test_parses_responses_in_new_session(spark):
    responses_df = spark.newSession().createDataFrame(
        [*EXPECTED_DISPLAY_RESULTS], "status int, body string, error string"
    )
    assert {
        row[:3]: row[3:] for row in with_replies(responses_df).collect()
    } == EXPECTED_DISPLAY_RESULTS


def test_json_encoding_round_trips_special_characters(spark):
    text = '"quoted" \\ / \n\x00\x1c\x7f  🙂'
    request = build_request_json(F.lit(text))
    response = build_response_json(F.lit([text, ""]))
    decoded, encoded = (
        spark.range(1).select(validate_request(request)["queries"], response).first()
    )
    assert decoded == [text]
    expected = json.dumps(
        {"predictions": [text, ""]}, ensure_ascii=False, separators=(",", ":")
    )
    assert encoded.lower() == expected
