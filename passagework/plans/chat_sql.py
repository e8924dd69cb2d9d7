"""DuckDB reference queries for the exact (non-approximate) results of `plans.chat`."""

from passagework.plans.common_sql import (
    ENDPOINT_CALLS,
    LOGGED_ANSWERS,
    REFUSAL_TEXT,
    results_by_query_sql,
    strip_sql,
    words,
)
from passagework.plans.requests_sql import DISPLAYED_ANSWERS

_NORMALIZED_QUESTION = f"array_to_string({words('lower(message)')}, ' ')"

CALLS_SINCE_LAST_CLEAR = f"""
SELECT *, {strip_sql("message")} AS query,
       2 * (row_number() OVER (PARTITION BY conv_id ORDER BY sent_at, event_id) - 1) AS place
FROM ({ENDPOINT_CALLS}) call
WHERE NOT EXISTS (
    FROM chat_events clear
    WHERE clear.action = 'clear' AND clear.conv_id = call.conv_id
      AND (clear.sent_at, clear.event_id) > (call.sent_at, call.event_id)
)
"""

UPDATED_HISTORIES = f"""
WITH stored AS (FROM chat_turns ANTI JOIN (FROM chat_events WHERE action = 'clear') USING (conv_id))
SELECT conv_id, turn, role, content FROM stored
UNION ALL
SELECT conv_id, coalesce(used, 0) + place + unnest([0, 1]), unnest(['user', 'assistant']),
       unnest([message, answer])
FROM ({CALLS_SINCE_LAST_CLEAR}) JOIN ({DISPLAYED_ANSWERS}) USING (event_id)
LEFT JOIN (SELECT conv_id, max(turn) + 1 AS used FROM stored GROUP BY conv_id) USING (conv_id)
"""

ANSWERED_HISTORIES = f"""
SELECT conv_id, place + unnest([0, 1]) AS turn, unnest(['user', 'assistant']) AS role,
       unnest([message, result]) AS content
FROM ({CALLS_SINCE_LAST_CLEAR}) JOIN ({results_by_query_sql(CALLS_SINCE_LAST_CLEAR)}) USING (query)
"""

WEEKLY_TOP_QUESTIONS = f"""
SELECT week, (row_number() OVER (
           PARTITION BY week ORDER BY conversations DESC, asks DESC, question
       ))::INT AS rank, question, conversations, asks
FROM (
    SELECT date_trunc('week', timezone('UTC', sent_at))::DATE AS week, {_NORMALIZED_QUESTION} AS question,
           count(DISTINCT conv_id) AS conversations, count(*) AS asks
    FROM ({ENDPOINT_CALLS}) WHERE action = 'send' GROUP BY ALL
)
QUALIFY rank <= 6
"""

REFUSED_QUESTIONS = f"""
SELECT question, count(*) AS replies, count(*) FILTER (refused) AS refusals,
       count(DISTINCT conv_id) FILTER (refused) AS conversations,
       refusals / replies AS refusal_rate, max(sent_at) FILTER (refused) AS last_refused_at
FROM (
    SELECT *, {_NORMALIZED_QUESTION} AS question, answer = {REFUSAL_TEXT} AS refused
    FROM ({LOGGED_ANSWERS}) SEMI JOIN ({ENDPOINT_CALLS}) USING (event_id)
)
GROUP BY question HAVING refusals > 0
"""

COLD_START_STATS = f"""
SELECT timezone('UTC', sent_at)::DATE AS day, cold, count(*) AS calls,
       count(*) FILTER (latency_ms >= 300000) AS timeouts,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM (
    SELECT *, coalesce(
        sent_at > lag(sent_at) OVER (ORDER BY sent_at, event_id) + INTERVAL 30 MINUTE, true
    ) AS cold
    FROM ({ENDPOINT_CALLS})
)
GROUP BY ALL
"""
