"""DuckDB SQL equivalents of the queries in `plans.requests`.

DuckDB keeps the first of any duplicate JSON keys, so bodies containing them are tested in Python.
"""

from passagework.plans.common_sql import (
    ENDPOINT_CALLS,
    LATEST_CHUNKS,
    REFUSAL_TEXT,
    extractive_answers_sql,
    hashed_passages_sql,
    results_by_query_sql,
    strict_json_sql,
    strip_sql,
    word_count_sql,
)

VALIDATED_REQUESTS = f"""
SELECT *, (list_position([kind IS NOT DISTINCT FROM 'VARCHAR' FOR kind IN kinds], false) - 1)::INT
              AS bad_position,
       len(kinds)::INT AS records,
       CASE WHEN request IS NULL THEN 'not_json' WHEN kinds IS NULL THEN 'no_records'
            WHEN bad_position IS NULL THEN NULL
            WHEN kinds[bad_position + 1] IS NULL THEN 'missing_query' ELSE 'wrong_type' END AS error
FROM (
    SELECT *, CASE WHEN json_type(request, '$.dataframe_records') = 'ARRAY'
                   THEN json_extract(request, '$.dataframe_records[*]') END AS items,
           [json_type(item, '$.query') FOR item IN items] AS kinds
    FROM (SELECT DISTINCT *, {strict_json_sql("body")} AS request FROM api_requests)
)
"""

REQUEST_VALIDATION_RESULTS = (
    f"SELECT request_id, error, bad_position, records FROM ({VALIDATED_REQUESTS})"
)

REQUEST_RECORDS = f"""
SELECT request_id, (generate_subscripts(items, 1) - 1)::INT AS position, client_id, received_at,
       unnest(items) ->> '$.query' AS query
FROM ({VALIDATED_REQUESTS}) WHERE error IS NULL
"""

RESPONSES = f"""
SELECT request_id, CASE WHEN error IS NULL THEN 200 ELSE 400 END AS status,
       CASE WHEN error IS NULL THEN records ELSE 0 END AS answers,
       CASE WHEN error IS NULL THEN to_json({{'predictions': coalesce(results, [])}})::VARCHAR END
           AS response
FROM ({VALIDATED_REQUESTS})
LEFT JOIN (
    SELECT request_id, list(result ORDER BY position) AS results
    FROM ({REQUEST_RECORDS}) JOIN ({results_by_query_sql(REQUEST_RECORDS)}) USING (query)
    GROUP BY request_id
) USING (request_id)
"""

CHAT_REQUESTS = f"""
SELECT event_id, {strip_sql("message")} AS query,
       to_json({{'dataframe_records': [{{'query': query}}]}})::VARCHAR AS request
FROM ({ENDPOINT_CALLS})
"""

DISPLAYED_ANSWERS = f"""
SELECT event_id, outcome, CASE outcome
    WHEN 'exception' THEN 'Unexpected error: ' || coalesce(error, '')
    WHEN 'http_error' THEN 'HTTP error calling endpoint: ' || status || ' — ' || coalesce(body, '')
    WHEN 'not_json' THEN 'Unexpected error: Endpoint returned non-JSON response (status '
                         || status || '): ' || left(coalesce(body, ''), 200)
    WHEN 'empty' THEN 'No answer returned from the endpoint.'
    WHEN 'answered' THEN reply ->> '$.predictions[0]'
    ELSE 'Unexpected error: bad response' END AS answer
FROM (
    SELECT *, {strict_json_sql("body")} AS reply, CASE
        WHEN status IS NULL THEN 'exception'
        WHEN status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN reply IS NULL THEN 'not_json'
        WHEN json_type(reply) = 'OBJECT'
             AND coalesce((reply -> '$.predictions')::VARCHAR, 'null') IN ('null', '[]')
            THEN 'empty'
        WHEN json_type(reply, '$.predictions[0]') IN ('VARCHAR', 'NULL') THEN 'answered'
        ELSE 'bad_shape' END AS outcome
    FROM ({ENDPOINT_CALLS})
)
"""

RETRIED_CALLS = f"""
WITH shown AS MATERIALIZED ({DISPLAYED_ANSWERS}), failed AS MATERIALIZED (
    SELECT event_id, {strip_sql("message")} AS query FROM shown JOIN ({ENDPOINT_CALLS}) USING (event_id)
    WHERE outcome NOT IN ('empty', 'answered')
), texts AS (SELECT DISTINCT query AS query_id, query FROM failed), contexts AS (
    SELECT query_id AS query, sum({word_count_sql("content")}) AS words
    FROM ({hashed_passages_sql("FROM texts", LATEST_CHUNKS)}) GROUP BY query_id
)
SELECT event_id, outcome AS first_outcome,
       CASE WHEN query IS NULL THEN 1 WHEN words > 800 THEN 3 ELSE 2 END AS attempts,
       coalesce(result, answer) AS answer
FROM shown LEFT JOIN failed USING (event_id) LEFT JOIN contexts USING (query)
LEFT JOIN ({results_by_query_sql("FROM failed")}) USING (query)
"""

ANSWER_COMPARISON_BY_SETTING = f"""
WITH texts AS MATERIALIZED (
    SELECT query AS query_id, query, count(*) AS asks FROM ({REQUEST_RECORDS}) GROUP BY query
), hits AS MATERIALIZED ({hashed_passages_sql("FROM texts", LATEST_CHUNKS, 8)})
SELECT query, asks, old.result AS old_result, new.result AS new_result, CASE
    WHEN old.result = new.result THEN 'same' WHEN old.result = {REFUSAL_TEXT} THEN 'newly_answered'
    WHEN starts_with(old.result, new.result || ' ') THEN 'shortened' ELSE 'other' END AS change
FROM texts JOIN ({extractive_answers_sql("FROM texts", "FROM hits WHERE rank <= 4")}) old USING (query)
JOIN ({extractive_answers_sql("FROM texts", "FROM hits", 16)}) new USING (query)
"""
