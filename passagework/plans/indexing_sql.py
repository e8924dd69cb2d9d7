"""DuckDB SQL equivalents of the queries in `plans.indexing`."""

from passagework.plans.common_sql import (
    NON_NULL_QUESTIONS,
    LATEST_CHUNKS,
    MERGED_CHUNKS,
    best,
    hashed_scores_sql,
    slots,
    strip_sql,
    tokens,
)

INDEX_ENTRIES = f"""
SELECT chunk_id, source, sha256(content) AS content_hash, 'hash-1024' AS model_id,
       {slots("content")} AS slots
FROM ({LATEST_CHUNKS})
"""

SYNC_ACTIONS = f"""
SELECT chunk_id,
       CASE WHEN old.content IS NULL THEN 'inserted' WHEN new.content IS NULL THEN 'deleted'
            WHEN old.content = new.content THEN 'kept' ELSE 'updated' END AS action,
       sha256(new.content) AS content_hash, {slots("new.content")} AS slots
FROM ({LATEST_CHUNKS}) old FULL JOIN ({MERGED_CHUNKS}) new USING (chunk_id)
"""

MODEL_HIT_COMPARISON = f"""
SELECT query_id, old[1] AS old_top, new[1] AS new_top,
       coalesce(len(list_intersect(old, new)), 0)::INT AS shared
FROM ({NON_NULL_QUESTIONS})
LEFT JOIN (
    SELECT query_id, list(chunk_id ORDER BY rank) AS old
    FROM ({best(hashed_scores_sql(NON_NULL_QUESTIONS, LATEST_CHUNKS), 4)}) GROUP BY query_id
) USING (query_id)
LEFT JOIN (
    SELECT query_id, list(chunk_id ORDER BY rank) AS new
    FROM ({best(hashed_scores_sql(NON_NULL_QUESTIONS, LATEST_CHUNKS, 2048), 4)}) GROUP BY query_id
) USING (query_id)
"""

EMBEDDED_QUESTIONS = f"""
SELECT query_id, query, 'hash-1024' AS model_id, {slots("query")} AS slots
FROM (SELECT query_id, {strip_sql("query")} AS query FROM questions)
WHERE query <> ''
"""

_VALID_ENTRIES = (
    "FROM chunk_vectors WHERE model_id = 'emb-v2' AND embedding IS NOT NULL"
)

STATUS_BY_FOLDER = f"""
WITH keys AS (
    SELECT unnest([split_part(chunk_id, '/', 1), '/']) AS folder,
           CASE WHEN model_id IS NULL THEN 'missing' WHEN content IS NULL THEN 'orphaned'
                WHEN model_id = 'emb-v2' AND embedding IS NOT NULL
                     AND content_hash = sha256(content) THEN 'indexed'
                ELSE 'stale' END AS standing
    FROM ({LATEST_CHUNKS}) FULL JOIN chunk_vectors USING (chunk_id)
    UNION ALL
    SELECT '/', NULL
)
SELECT folder,
       count(*) FILTER (standing = 'indexed') AS indexed,
       count(*) FILTER (standing = 'missing') AS missing,
       count(*) FILTER (standing = 'stale') AS stale,
       count(*) FILTER (standing = 'orphaned') AS orphaned,
       CASE WHEN missing + stale + orphaned = 0 THEN 'ONLINE' ELSE 'PENDING' END AS state
FROM keys GROUP BY folder
"""

REPAIR_PLAN = f"""
SELECT chunk_id, CASE WHEN donor_id IS NULL THEN 'embed' ELSE 'reuse' END AS action,
       donor_id, content_hash
FROM (SELECT chunk_id, sha256(content) AS content_hash FROM ({LATEST_CHUNKS}))
ANTI JOIN ({_VALID_ENTRIES}) USING (chunk_id, content_hash)
LEFT JOIN (
    SELECT content_hash, min(chunk_id) AS donor_id FROM ({_VALID_ENTRIES}) GROUP BY ALL
) USING (content_hash)
UNION ALL
SELECT chunk_id, 'delete', NULL, NULL FROM chunk_vectors ANTI JOIN doc_chunks USING (chunk_id)
"""

REPAIRED_ENTRIES = f"""
WITH plan AS ({REPAIR_PLAN}), entries AS (
    SELECT *, list_sum(list_transform(embedding, lambda x, i: x::DOUBLE * i)) AS checksum
    FROM chunk_vectors
)
SELECT chunk_id, 'kept' AS action, source, content_hash, model_id, checksum
FROM entries ANTI JOIN plan USING (chunk_id)
UNION ALL
SELECT plan.chunk_id, action, chunk.source, plan.content_hash, 'emb-v2', coalesce(
    donor.checksum,
    list_sum([('0x' || md5(t)[:8])::BIGINT % 64 + 1 FOR t IN list_distinct({tokens("content")})]),
    0
)
FROM plan JOIN ({LATEST_CHUNKS}) chunk USING (chunk_id)
LEFT JOIN entries donor ON donor.chunk_id = donor_id
"""

DAILY_SYNC_LAG = f"""
WITH arrivals AS (
    SELECT chunk_id, sha256(content) AS content_hash, min(ingested_at) AS arrival
    FROM doc_chunks SEMI JOIN ({LATEST_CHUNKS}) USING (chunk_id, content)
    GROUP BY ALL
)
SELECT timezone('UTC', arrival)::DATE AS day, count(*) AS chunks, count(*) - count(lag) AS unsynced,
       count(*) FILTER (lag > 3600) AS over_an_hour, avg(lag) AS mean_lag_s, max(lag) AS max_lag_s
FROM (
    SELECT arrival, (epoch_us(synced_at) - epoch_us(arrival)) / 1e6 AS lag
    FROM arrivals LEFT JOIN chunk_vectors USING (chunk_id, content_hash)
)
GROUP BY ALL
"""
