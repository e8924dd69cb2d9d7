"""Build, parse and validate the JSON payloads of the question-answering endpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.binding import let

# Fallback messages shown in the chat UI instead of an answer, one per failure type.
NO_ANSWER_TEXT = "No answer returned from the endpoint."
EXCEPTION_TEXT = "Unexpected error: %s"
HTTP_ERROR_TEXT = "HTTP error calling endpoint: %s — %s"
NOT_JSON_TEXT = "Unexpected error: Endpoint returned non-JSON response (status %s): %s"
BAD_SHAPE_TEXT = "Unexpected error: bad response"
MAX_BODY_PREVIEW_CHARS = 200


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Configure the session of `df` to accept duplicate JSON keys, keeping the last value.

    Spark only exposes this as a session config. Without it, such bodies are treated as invalid JSON.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_strict_json(body: Column | str) -> Column:
    """Parse `body` as a variant, returning null unless it is exactly one standard JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    body is wrapped in an array with its own hash, which it cannot contain, appended as a sentinel.
    If the second element is the sentinel, the body was a single value.
    """
    sentinel = F.md5(body)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return let(
        wrapped,
        lambda pair: F.when(
            _get_variant_field(pair, "[1]", "string") == sentinel,
            _get_variant_field(pair, "[0]"),
        ),
    )


def build_request_json(query: Column) -> Column:
    """Build the JSON request body for a single question."""
    records = F.array(F.struct(query.alias("query")))
    return F.to_json(F.struct(records.alias("dataframe_records")))


def build_response_json(answers: Column) -> Column:
    """Build the JSON response body for an array of answers."""
    return F.to_json(F.struct(answers.alias("predictions")))


def validate_request(body: Column | str) -> Column:
    """Validate a request, returning a struct of `error`, `bad_position`, `records` and `queries`.

    `error` is null for a valid request. Otherwise it is 'not_json', 'no_records', or the error of the
    first invalid record ('missing_query' or 'wrong_type'), whose zero-based index is `bad_position`.
    `records` is the record count. `queries` lists the questions and is null for invalid requests.
    """
    return let(
        parse_strict_json(body),
        lambda request: let(
            F.transform(
                _get_variant_field(request, ".dataframe_records", "array<variant>"),
                lambda record: _get_variant_field(record, ".query"),
            ),
            lambda queries: _build_validation_result(request, queries),
        ),
    )


def parse_reply(status: Column, body: Column, error: Column) -> Column:
    """Parse a reply or a failed call into a struct of `outcome` and the `answer` to display.

    `outcome` is 'exception' (no status), 'http_error', 'not_json', 'empty' (no prediction),
    'answered' (the first prediction, which may be null) or 'bad_shape' (any other JSON).
    """
    body = F.coalesce(body, F.lit(""))
    error = F.coalesce(error, F.lit(""))
    not_json_message = F.format_string(
        NOT_JSON_TEXT, status, F.substring(body, 1, MAX_BODY_PREVIEW_CHARS)
    )

    def classify_reply(reply: Column) -> Column:
        first_prediction = _get_variant_field(reply, ".predictions[0]")
        has_no_predictions = _get_variant_field(
            reply, ".predictions", "string"
        ).isNull() | (
            F.array_size(_get_variant_field(reply, ".predictions", "array<variant>"))
            == 0
        )
        is_object = reply.try_cast("map<string, variant>").isNotNull()
        return (
            F.when(reply.isNull(), _make_reply_struct("not_json", not_json_message))
            .when(
                _get_variant_type(first_prediction).isin("STRING", "VOID"),
                _make_reply_struct("answered", first_prediction.cast("string")),
            )
            .when(
                is_object & has_no_predictions,
                _make_reply_struct("empty", F.lit(NO_ANSWER_TEXT)),
            )
            .otherwise(_make_reply_struct("bad_shape", F.lit(BAD_SHAPE_TEXT)))
        )

    http_error_message = F.format_string(HTTP_ERROR_TEXT, status, body)
    return (
        F.when(
            status.isNull(),
            _make_reply_struct("exception", F.format_string(EXCEPTION_TEXT, error)),
        )
        .when(
            is_http_error(status), _make_reply_struct("http_error", http_error_message)
        )
        .otherwise(let(parse_strict_json(body), classify_reply))
    )


def is_http_error(status: Column) -> Column:
    """Return whether an HTTP status is a client (4xx) or server (5xx) error."""
    return status.between(400, 599)


def _build_validation_result(request: Column, queries: Column) -> Column:
    is_string = F.transform(
        queries, lambda query: _get_variant_type(query).eqNullSafe("STRING")
    )

    def build_result(first_invalid_index: Column) -> Column:
        error = (
            F.when(request.isNull(), "not_json")
            .when(queries.isNull(), "no_records")
            .when(first_invalid_index < 0, None)
            .when(F.get(queries, first_invalid_index).isNull(), "missing_query")
            .otherwise("wrong_type")
        )
        return F.struct(
            error.alias("error"),
            F.when(first_invalid_index >= 0, first_invalid_index).alias("bad_position"),
            F.array_size(queries).alias("records"),
            F.when(first_invalid_index < 0, queries.cast("array<string>")).alias(
                "queries"
            ),
        )

    return let((F.array_position(is_string, False) - 1).cast("int"), build_result)


def _make_reply_struct(outcome: str, answer: Column) -> Column:
    return F.struct(F.lit(outcome).alias("outcome"), answer.alias("answer"))


def _get_variant_field(
    value: Column, path: str, target_type: str = "variant"
) -> Column:
    return F.try_variant_get(value, f"${path}", target_type)


def _get_variant_type(value: Column) -> Column:
    return F.schema_of_variant(value)
