"""DuckDB SQL equivalents of the queries in `plans.evaluation`."""

from passagework.plans.common_sql import (
    LATEST_CHUNKS,
    IS_NONZERO_VECTOR,
    LOGGED_ANSWERS,
    REFUSAL_TEXT,
    VECTOR_HITS,
    best,
    hashed_passages_sql,
    hashed_scores_sql,
    tokens,
    vector_scores_sql,
    windows,
)

QUALITY_BY_K = f"""
WITH ks AS (SELECT unnest([1, 2, 3, 4, 8, 16]) AS k),
     per_question AS (
         SELECT k, query_id, count(*) AS relevant, count(*) FILTER (rank <= k) AS found,
                coalesce(1 / min(rank) FILTER (rank <= k), 0) AS reciprocal
         FROM (SELECT DISTINCT query_id, chunk_id FROM relevance_labels WHERE relevant = 1)
         SEMI JOIN questions USING (query_id)
         LEFT JOIN ({best(vector_scores_sql(), 16)}) USING (query_id, chunk_id), ks
         GROUP BY k, query_id
     )
SELECT k, count(query_id) AS judged, avg((found > 0)::INT) AS hit_rate,
       avg(found / relevant) AS recall, avg(reciprocal) AS mrr
FROM ks LEFT JOIN per_question USING (k) GROUP BY k
"""


def _recall_sql(size: int, overlap: int) -> str:
    chunks = f"""
    SELECT {{'doc_id': source, 'place': chunk_index::INT}} AS chunk_id, content
    FROM ({windows("SELECT doc_id AS source, text AS content FROM documents", size, overlap)})
    """
    queries = "SELECT item_id AS query_id, text AS query FROM benchmark"
    hits = best(hashed_scores_sql(queries, chunks), 4)
    return f"""
    SELECT item_id, '{size}/{overlap}' AS setting,
           (SELECT count(*) FROM documents held WHERE contains(held.text, item.text)) AS holders,
           min(rank) FILTER (contains(document.text, item.text)) AS first_rank,
           max(score) AS top_score
    FROM benchmark item
    LEFT JOIN ({hits}) hit ON query_id = item_id
    LEFT JOIN documents document ON document.doc_id = hit.chunk_id.doc_id
    GROUP BY item_id, item.text
    """


KNOWN_PASSAGE_RECALL = f"({_recall_sql(512, 64)}) UNION ALL ({_recall_sql(800, 100)})"

SOURCE_USAGE = f"""
SELECT coalesce(entry.source, 'unknown') AS source, count(DISTINCT chunk_id) AS entries,
       count(rank) AS hits, count(DISTINCT query_id) AS questions,
       count(*) FILTER (rank = 1) AS first_places, avg(score) AS mean_score
FROM chunk_vectors entry LEFT JOIN ({VECTOR_HITS}) USING (chunk_id)
GROUP BY 1
"""

COVERAGE_GAPS = f"""
SELECT query_id, query, chunk_id AS nearest_chunk_id, score
FROM questions LEFT JOIN ({best(vector_scores_sql(), 1)}) USING (query_id)
WHERE {IS_NONZERO_VECTOR} AND (score IS NULL OR score < 0.6)
"""

ANSWER_GROUNDING = f"""
WITH given AS MATERIALIZED (FROM ({LOGGED_ANSWERS}) WHERE answer <> {REFUSAL_TEXT}),
     messages AS (SELECT DISTINCT message AS query_id, message AS query FROM given),
     contexts AS (
         SELECT query_id AS message, flatten(list({tokens("content")})) AS context
         FROM ({hashed_passages_sql("FROM messages", LATEST_CHUNKS)})
         GROUP BY query_id
     )
SELECT event_id, len(claimed)::INT AS answer_tokens,
       len(list_intersect(claimed, coalesce(context, [])))::INT AS supported_tokens,
       supported_tokens / nullif(answer_tokens, 0) AS support
FROM (SELECT *, list_distinct({tokens("answer")}) AS claimed FROM given)
LEFT JOIN contexts USING (message)
"""
