"""DuckDB SQL that computes the final results of the queries in `plans.streams`."""

from passagework.plans.chat_sql import CALLS_SINCE_LAST_CLEAR
from passagework.plans.common_sql import (
    ENDPOINT_CALLS,
    CORPUS_ANSWERS,
    LATEST_CHUNKS,
    LATEST_CHANGES,
    VECTOR_HITS,
    slots,
)
from passagework.plans.requests_sql import VALIDATED_REQUESTS

STREAMED_INDEX = f"""
SELECT chunk_id, ingested_at, sha256(content) AS content_hash, {slots("content")} AS slots
FROM ({LATEST_CHUNKS})
"""

FEED_SYNCED_INDEX = f"""
SELECT chunk_id, commit_version, text IS NULL AS deleted, sha256(text) AS content_hash,
       {slots("text")} AS slots
FROM (SELECT *, CASE WHEN change_type <> 'delete' THEN content END AS text FROM ({LATEST_CHANGES}))
"""

STREAMED_ANSWERS = f"""
SELECT query_id, asked_at, result, array_to_string(sources, chr(10)) AS sources
FROM ({CORPUS_ANSWERS}) JOIN questions USING (query_id)
"""

CONTINUOUS_QUERY_HITS = f"SELECT query_id, rank, chunk_id, score FROM ({VECTOR_HITS})"

CONVERSATION_STATES = f"""
SELECT conv_id, clears, 2 * count(place) AS turns, min(sent_at) AS opened_at,
       max_by(message, place) AS last_message
FROM (
    SELECT conv_id, count(DISTINCT event_id) FILTER (action = 'clear') AS clears
    FROM chat_events GROUP BY conv_id
)
LEFT JOIN ({CALLS_SINCE_LAST_CLEAR}) USING (conv_id)
GROUP BY conv_id, clears
"""

REQUESTS_BY_CLIENT = f"""
SELECT timezone('UTC', received_at)::DATE AS day, client_id, count(*) AS requests,
       count(error) AS rejected,
       coalesce(sum(records) FILTER (error IS NULL), 0)::BIGINT AS questions
FROM ({VALIDATED_REQUESTS}) GROUP BY ALL
"""

HOURLY_HEALTH = f"""
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS calls,
       count(*) FILTER (status BETWEEN 400 AND 599) AS http_errors,
       count(*) FILTER (status IS NULL) AS no_response,
       (http_errors + no_response) / calls AS failure_rate,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM ({ENDPOINT_CALLS}) GROUP BY hour_start
"""

ACTIVITY_SESSIONS = f"""
SELECT min(sent_at) AS first_call, max(sent_at) AS last_call, count(*) AS calls,
       count(*) FILTER (status IS NULL OR status BETWEEN 400 AND 599) AS failures
FROM (
    SELECT *, count(*) FILTER (wakes) OVER (ORDER BY sent_at) AS period
    FROM (
        SELECT *, sent_at > lag(sent_at) OVER (ORDER BY sent_at) + INTERVAL 30 MINUTE AS wakes
        FROM ({ENDPOINT_CALLS})
    )
)
GROUP BY period
"""
