"""DuckDB SQL equivalents of the queries in `plans.retrieval`."""

from passagework.plans.common_sql import (
    LATEST_CHUNKS,
    IS_NONZERO_VECTOR,
    INGESTED_CHUNKS,
    MERGED_CHUNKS,
    VECTOR_HITS,
    best,
    hashed_passages_sql,
    tokens,
    vector_scores_sql,
    word_count_sql,
)
from passagework.plans.retrieval import EXAMPLE_QUESTIONS, SMOKE_TEST_QUESTION

SMOKE_TEST_HITS = f"""
SELECT rank, chunk_id, source, content, score,
       'Score: ' || round_even(score::DECIMAL(18, 9), 4)::DECIMAL(18, 4) || ' | Source: ' || source
           || chr(10) || '  ' || left(content, 200) AS display
FROM ({hashed_passages_sql(f"SELECT 0 AS query_id, '{SMOKE_TEST_QUESTION}' AS query", LATEST_CHUNKS)})
WHERE rank <= 3
"""

_SCHEMA_EVOLVED_CHUNKS = f"""
WITH appended AS MATERIALIZED ({INGESTED_CHUNKS})
SELECT chunk_id, source, content, chunk_index, length AS file_length, modification_time
FROM (FROM appended UNION ALL BY NAME FROM ({LATEST_CHUNKS}) ANTI JOIN appended USING (chunk_id))
"""
_EXAMPLES = (
    f"SELECT query AS query_id, query FROM unnest({list(EXAMPLE_QUESTIONS)}) t(query)"
)
EXAMPLE_HITS = f"""
SELECT query_id AS query, rank, chunk_id, source, content, chunk_index, file_length,
       modification_time, score
FROM ({hashed_passages_sql(_EXAMPLES, _SCHEMA_EVOLVED_CHUNKS)})
"""

NEAREST_CHUNKS = f"""
SELECT query_id, rank, chunk_id, hit.source, content, score
FROM ({VECTOR_HITS}) hit LEFT JOIN ({LATEST_CHUNKS}) USING (chunk_id)
"""

_IN_FOLDER = "(q.folder IS NULL OR q.folder = split_part(v.chunk_id, '/', 1))"
NEAREST_IN_FOLDER = f"""
SELECT query_id, rank, chunk_id, score FROM ({best(vector_scores_sql(_IN_FOLDER), 4)})
"""

NEAREST_AS_OF = f"""
SELECT query_id, rank, chunk_id, synced_at, score
FROM ({best(vector_scores_sql("v.synced_at <= q.asked_at"), 4)})
"""

_TOP_CHUNK_PER_SOURCE = f"""
SELECT query_id, coalesce(source, 'unknown') AS name, chunk_id, score FROM ({vector_scores_sql()})
QUALIFY row_number() OVER (PARTITION BY query_id, name ORDER BY score DESC, chunk_id) = 1
"""
NEAREST_SOURCES = f"""
SELECT query_id, rank, name AS source, chunk_id, score FROM ({best(_TOP_CHUNK_PER_SOURCE, 4)})
"""

HITS_WITH_NEIGHBOURS = f"""
SELECT query_id, near.chunk_id, min(rank) AS via_rank,
       bool_or(near.chunk_id = own.chunk_id) AS is_hit, {word_count_sql("near.content")}::INT AS words
FROM ({VECTOR_HITS}) hit
JOIN ({LATEST_CHUNKS}) own ON own.chunk_id = hit.chunk_id
JOIN ({LATEST_CHUNKS}) near
  ON near.source = own.source AND abs(near.chunk_index::BIGINT - own.chunk_index::BIGINT) <= 1
GROUP BY ALL
"""

DIVERSE_HITS = f"""
WITH RECURSIVE shortlist AS MATERIALIZED (
    SELECT query_id, rank, chunk_id, score, embedding::DOUBLE[] AS vector
    FROM ({best(vector_scores_sql(), 20)}) JOIN chunk_vectors USING (chunk_id)
), picks AS (
    SELECT query_id, 1 AS rank, chunk_id, score, [chunk_id] AS ids, [vector] AS vectors
    FROM shortlist WHERE rank = 1
    UNION ALL
    SELECT s.query_id, p.rank + 1, s.chunk_id, s.score, ids || [s.chunk_id], vectors || [vector]
    FROM picks p JOIN shortlist s ON s.query_id = p.query_id AND s.chunk_id NOT IN ids
    WHERE p.rank < 4
    QUALIFY row_number() OVER (
        PARTITION BY s.query_id
        ORDER BY round(
            s.score - list_max([round(list_cosine_similarity(vector, v), 9) FOR v IN vectors]), 9
        ) DESC, s.chunk_id
    ) = 1
)
SELECT query_id, rank, chunk_id, score FROM picks
"""


def _scored_postings_sql(chunks: str) -> str:
    """Build SQL for the term frequency and BM25 score of each (chunk, token) pair."""
    return f"""
    WITH chunks AS (SELECT chunk_id, {tokens("content")} AS tokens FROM ({chunks}))
    SELECT *, ln(1 + ((SELECT count(*) FROM chunks) - df + 0.5) / (df + 0.5)) * 2.2 * tf
              / (tf + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(tokens)) FROM chunks))) AS share
    FROM (
        SELECT chunk_id, token, size, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df
        FROM (SELECT chunk_id, unnest(tokens) AS token, len(tokens) AS size FROM chunks)
        GROUP BY chunk_id, token, size
    )
    """


_BM25_SCORES = f"""
SELECT query_id, chunk_id, round(sum(share), 9) AS score
FROM (SELECT query_id, unnest(list_distinct({tokens("query")})) AS token FROM questions)
JOIN ({_scored_postings_sql(LATEST_CHUNKS)}) USING (token)
GROUP BY query_id, chunk_id
"""

SYNCED_TOKENS = f"""
SELECT token, count(*) AS chunks, sum(tf)::BIGINT AS occurrences,
       first(chunk_id ORDER BY round(share, 9) DESC, chunk_id) AS top_chunk_id,
       round(max(share), 9) AS top_score
FROM ({_scored_postings_sql(MERGED_CHUNKS)}) GROUP BY token
"""

KEYWORD_HITS = f"SELECT query_id, rank, chunk_id, score FROM ({best(_BM25_SCORES, 4)})"

_FUSED_SCORES = f"""
WITH v AS ({best(vector_scores_sql(), 20)}), k AS ({best(_BM25_SCORES, 20)})
SELECT query_id, chunk_id, v.rank AS vector_rank, k.rank AS keyword_rank,
       round(coalesce(1 / (60 + v.rank), 0) + coalesce(1 / (60 + k.rank), 0), 9) AS score
FROM v FULL JOIN k USING (query_id, chunk_id)
"""
FUSED_HITS = f"""
SELECT query_id, rank, chunk_id, vector_rank, keyword_rank, score FROM ({best(_FUSED_SCORES, 4)})
"""

QUESTION_GROUPS = f"""
WITH RECURSIVE usable AS (
    SELECT query_id, model_id, embedding::DOUBLE[] AS vector FROM questions WHERE {IS_NONZERO_VECTOR}
), links AS MATERIALIZED (
    SELECT a.query_id AS one, b.query_id AS other FROM usable a JOIN usable b USING (model_id)
    WHERE round(list_cosine_similarity(a.vector, b.vector), 9) >= 0.85
), reaches AS (
    SELECT query_id, query_id AS reached FROM questions
    UNION
    SELECT query_id, other FROM reaches JOIN links ON one = reached
)
SELECT query_id, min(reached) AS group_id, count(*) AS group_size FROM reaches GROUP BY query_id
"""
