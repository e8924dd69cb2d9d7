"""Traffic, latency and idle-period metrics for the serving endpoint, derived from the chat log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.payloads import is_http_error
from passagework.functions.text import strip
from passagework.functions.times import (
    to_microseconds,
    seconds_between,
    time_bucket,
    utc_day,
)
from passagework.operators.chat import calls, event_order

# The endpoint scales to zero once it has been idle for longer than this.
IDLE_TIMEOUT = timedelta(minutes=30)
TIMEOUT_MS = 300_000
# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def compute_cold_start_stats(
    events: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Compute latency statistics per UTC day, separately for cold starts (`cold`) and warm calls.

    Calls are bucketed by `idle_timeout` to avoid a global sort. Only the first call in a bucket
    can be a cold start, and only the previous bucket can have kept the endpoint warm for it.
    """
    call_latencies = calls(events, "sent_at", "latency_ms")
    buckets = call_latencies.groupBy(
        time_bucket("sent_at", idle_timeout).alias("slot")
    ).agg(F.min(event_order()).alias("first"), F.max("sent_at").alias("last_call"))
    previous_buckets = buckets.select(
        (F.col("slot") + 1).alias("slot"), F.col("last_call").alias("previous")
    )
    was_idle = (
        seconds_between("previous", "first.sent_at") > idle_timeout.total_seconds()
    )
    cold_starts = (
        buckets.join(previous_buckets, "slot", "left")
        .where(F.col("previous").isNull() | was_idle)
        .select("first.event_id", F.lit(True).alias("cold"))
    )
    return (
        call_latencies.join(cold_starts, "event_id", "left")
        .groupBy(
            utc_day("sent_at").alias("day"), F.col("cold").isNotNull().alias("cold")
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("latency_ms") >= TIMEOUT_MS).alias("timeouts"),
            F.avg("latency_ms").alias("mean_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )


def compute_latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per UTC day, with a rank error of at most 0.01%."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    percentiles = F.percentile_approx(
        "latency_ms", list(quantiles.values()), accuracy=10_000
    )
    return (
        events.dropna(subset="latency_ms")
        .select("event_id", utc_day("sent_at").alias("day"), "latency_ms")
        .distinct()
        .groupBy("day")
        .agg(
            F.count("*").alias("calls"),
            *(
                percentiles[i].cast("double").alias(name)
                for i, name in enumerate(quantiles)
            ),
        )
    )


def estimate_daily_distinct_usage(events: DataFrame) -> DataFrame:
    """Estimate distinct conversations, questions and rolling 7-day questions per UTC day."""
    question_hash = F.xxhash64(strip("message")).alias("text")
    distinct_calls = calls(
        events, "conv_id", utc_day("sent_at").alias("day"), question_hash
    )
    daily_stats = distinct_calls.groupBy("day").agg(
        F.count("*").alias("calls"),
        F.hll_sketch_estimate(F.hll_sketch_agg("conv_id", HLL_LG_CONFIG_K)).alias(
            "conversations"
        ),
        F.hll_sketch_agg("text", HLL_LG_CONFIG_K).alias("sketch"),
    )
    # Each day's sketch contributes to the rolling windows ending on that day and the next six.
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(6)))
    exploded = daily_stats.withColumns(
        {"questions": F.hll_sketch_estimate("sketch"), "age": day_offsets}
    )
    same_day_metrics = [
        F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)
        for name in ("calls", "conversations", "questions")
    ]
    return (
        exploded.groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            *same_day_metrics,
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("questions_7d"),
        )
        .dropna(subset="calls")
    )


def compute_hourly_health(distinct_calls: DataFrame) -> DataFrame:
    """Compute call counts, failures and latency per UTC hour. Supports streaming input."""
    hour, status = timedelta(hours=1), F.col("status")
    hour_start = F.timestamp_micros(
        time_bucket("sent_at", hour) * to_microseconds(hour)
    )
    http_errors = F.count_if(is_http_error(status))
    no_response = F.count_if(status.isNull())
    return distinct_calls.groupBy(hour_start.alias("hour_start")).agg(
        F.count("*").alias("calls"),
        http_errors.alias("http_errors"),
        no_response.alias("no_response"),
        ((http_errors + no_response) / F.count("*")).alias("failure_rate"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def aggregate_activity_buckets(
    distinct_calls: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Aggregate calls into time buckets too short for an idle timeout. Supports streaming input."""
    is_failure = F.col("status").isNull() | is_http_error(F.col("status"))
    return distinct_calls.groupBy(
        time_bucket("sent_at", idle_timeout).alias("slot")
    ).agg(
        F.min("sent_at").alias("first_call"),
        F.max("sent_at").alias("last_call"),
        F.count("*").alias("calls"),
        F.count_if(is_failure).alias("failures"),
    )


def sessionize_activity(
    buckets: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Merge the output of `aggregate_activity_buckets` into sessions split by idle timeouts.

    There is only one endpoint, so the session window has no partition key. Its input is at most
    48 rows per day with the default timeout, regardless of traffic.
    """
    gap_micros = (
        F.unix_micros("last_call")
        - F.unix_micros("first_call")
        + to_microseconds(idle_timeout)
    )
    session_window = F.session_window(
        "first_call", F.concat(gap_micros, F.lit(" microseconds"))
    )
    return (
        buckets.groupBy(session_window)
        .agg(
            F.min("first_call").alias("first_call"),
            F.max("last_call").alias("last_call"),
            F.sum("calls").alias("calls"),
            F.sum("failures").alias("failures"),
        )
        .drop("session_window")
    )
