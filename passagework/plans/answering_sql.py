"""DuckDB reference queries for `plans.answering`."""

from passagework.plans.common_sql import (
    NON_NULL_QUESTIONS,
    CORPUS_ANSWERS,
    LATEST_CHUNKS,
    INGESTED_CHUNKS,
    MERGED_CHUNKS,
    REFUSAL_TEXT,
    VECTOR_HITS,
    VECTOR_PASSAGES,
    answers,
    best,
    extractive_answers_sql,
    hashed_passages_sql,
    vector_scores_sql,
    word_count_sql,
)

ANSWERS_WITH_SOURCES = f"""
SELECT query_id, query, result, array_to_string(chunk_ids, chr(10)) AS chunk_ids,
       array_to_string(sources, chr(10)) AS sources
FROM ({CORPUS_ANSWERS})
"""

ANSWERS_FROM_FILES = f"""
SELECT query_id, result, array_to_string(sources, chr(10)) AS sources,
       chunk_ids[1] AS top_chunk_id, top_score
FROM ({answers(NON_NULL_QUESTIONS, INGESTED_CHUNKS)})
"""

ANSWER_REPORTS = f"""
SELECT query_id, array_to_string(
    ['Q: ' || query, '', 'A: ' || result, '', 'Sources:']
    || ['  - ' || source FOR source IN sources] || [repeat('-', 60)], chr(10)
) AS report
FROM ({CORPUS_ANSWERS})
"""

REVISED_ANSWERS = f"""
WITH old AS MATERIALIZED (
    SELECT query_id, rank, chunk_id, content FROM ({hashed_passages_sql(NON_NULL_QUESTIONS, LATEST_CHUNKS)})
), new AS MATERIALIZED (
    SELECT query_id, rank, chunk_id, content FROM ({hashed_passages_sql(NON_NULL_QUESTIONS, MERGED_CHUNKS)})
)
SELECT query_id, a.result AS old_result, b.result AS new_result,
       a.result <> b.result AS answer_changed
FROM ({extractive_answers_sql(NON_NULL_QUESTIONS, "FROM old")}) a JOIN ({extractive_answers_sql(NON_NULL_QUESTIONS, "FROM new")}) b USING (query_id)
SEMI JOIN ((FROM old EXCEPT FROM new) UNION ALL (FROM new EXCEPT FROM old)) USING (query_id)
"""

PROMPTS = rf"""
SELECT query_id, count(content)::INT AS passages,
       E'You are a helpful assistant. Answer the question using ONLY the provided context.\n'
       || 'If the answer cannot be found in the context, respond with "' || {REFUSAL_TEXT}
       || E'"\nDo not make up information.\n\nContext:\n'
       || coalesce(string_agg(content, E'\n\n' ORDER BY rank), '')
       || E'\n\nQuestion: ' || query || E'\n\nAnswer:' AS prompt
FROM ({NON_NULL_QUESTIONS}) LEFT JOIN ({VECTOR_PASSAGES}) USING (query_id)
GROUP BY query_id, query
"""

GENERATED_ANSWERS = f"""
SELECT query_id, CASE WHEN words > 2800 THEN NULL ELSE result END AS result,
       CASE WHEN words > 2800 THEN 'context_too_long' END AS error
FROM ({extractive_answers_sql(NON_NULL_QUESTIONS, VECTOR_PASSAGES)})
LEFT JOIN (
    SELECT query_id, sum({word_count_sql("content")}) AS words FROM ({VECTOR_PASSAGES}) GROUP BY ALL
) USING (query_id)
"""

CITED_SOURCES = f"""
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY min(rank)))::INT AS position,
       name AS source, min(rank) AS first_rank, count(*)::INT AS hits
FROM (SELECT *, coalesce(source, 'unknown') AS name FROM ({VECTOR_HITS}))
GROUP BY query_id, name
"""

PACKED_CONTEXTS = f"""
SELECT query_id,
       coalesce(string_agg(chunk_id, chr(10) ORDER BY rank) FILTER (fits), '') AS chunk_ids,
       coalesce(sum(words) FILTER (fits), 0)::BIGINT AS kept_words,
       coalesce(sum(words) FILTER (NOT fits), 0)::BIGINT AS dropped_words
FROM questions
LEFT JOIN (
    SELECT query_id, rank, chunk_id, {word_count_sql("content")} AS words,
           sum(words) OVER (PARTITION BY query_id ORDER BY rank) <= 2000 AS fits
    FROM ({best(vector_scores_sql(), 8)}) JOIN ({LATEST_CHUNKS}) USING (chunk_id)
) USING (query_id)
GROUP BY query_id
"""
