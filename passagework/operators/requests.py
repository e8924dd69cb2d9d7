"""Request validation, request decoding and response encoding for the answering endpoint.

Each request has a `request_id` and a JSON `body`. The input may contain duplicate deliveries.
"""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.binding import expand_struct
from passagework.functions.payloads import (
    validate_request,
    allow_duplicate_json_keys,
    build_response_json,
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and parse each body into `error`, `bad_position`, `records`, `queries`."""
    deduplicated_df = allow_duplicate_json_keys(requests).dropDuplicates(["request_id"])
    return deduplicated_df.select("*", expand_struct(validate_request("body")))


def filter_valid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated_df.where(F.col("error").isNull()).drop("error", "bad_position")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their body and error."""
    return validated_df.where(F.col("error").isNotNull()).drop("queries")


def decode_requests(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode valid requests into rows of `request_id`, 0-based `position`, `extra_cols`, `query`."""
    records = validated_df.select(
        "*", F.posexplode("queries").alias("position", "query")
    )
    return records.select("request_id", "position", *extra_cols, "query")


def encode_responses(validated_df: DataFrame, answers_df: DataFrame) -> DataFrame:
    """Build one response per request from its answers, preserving record order.

    `status` is 400 for an invalid request and 500 if generation failed for any of its records.
    In both cases `answers` is 0 and `response` is null.
    """
    results = answers_df.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "result")))["result"].alias(
            "results"
        ),
        F.max(F.col("result").isNull()).alias("failed"),
    )
    status = (
        F.when(F.col("error").isNotNull(), HTTPStatus.BAD_REQUEST.value)
        .when(F.col("failed"), HTTPStatus.INTERNAL_SERVER_ERROR.value)
        .otherwise(HTTPStatus.OK.value)
    )
    is_ok = status == HTTPStatus.OK.value
    return validated_df.join(results, "request_id", "left").select(
        "request_id",
        status.alias("status"),
        F.when(is_ok, F.col("records")).otherwise(0).alias("answers"),
        F.when(is_ok, build_response_json(F.coalesce("results", F.array()))).alias(
            "response"
        ),
    )
