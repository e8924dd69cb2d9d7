"""DuckDB reference queries for `plans.chunk_table`."""

from passagework.plans.common_sql import MERGED_CHUNKS, windows


def _latest_loads_sql(condition: str = "true") -> str:
    return f"""
    SELECT DISTINCT * FROM doc_chunks WHERE {condition}
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source)
    """


LATEST_LOADS = _latest_loads_sql()
CHUNKS_AFTER_MERGE = MERGED_CHUNKS

RECENT_PREVIEWS = """
SELECT source, chunk_index, left(content, 120) AS preview, ingested_at
FROM doc_chunks ORDER BY ingested_at DESC, chunk_id LIMIT 20
"""

SNAPSHOT_CHANGES = f"""
SELECT chunk_id,
       CASE WHEN old.content IS NULL THEN 'insert'
            WHEN new.content IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       sha256(old.content) AS old_hash, sha256(new.content) AS new_hash
FROM ({_latest_loads_sql("ingested_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'")}) old
FULL JOIN ({LATEST_LOADS}) new USING (chunk_id)
WHERE old.content IS DISTINCT FROM new.content
"""

KEY_AUDIT = f"""
SELECT source, row_count, loads, row_count - keys AS surplus_rows, conflicting_keys,
       highest + 1 - loaded AS missing_chunks, keys - loaded AS leftover_keys
FROM (
    SELECT source, count(*) AS row_count, count(DISTINCT ingested_at) AS loads,
           count(DISTINCT chunk_id) AS keys,
           count(DISTINCT chunk_id) FILTER (texts > 1) AS conflicting_keys
    FROM (SELECT *, count(DISTINCT content) OVER (PARTITION BY chunk_id) AS texts FROM doc_chunks)
    GROUP BY source
)
JOIN (
    SELECT source, count(*) AS loaded, max(chunk_index::BIGINT) AS highest
    FROM ({LATEST_LOADS}) GROUP BY source
) USING (source)
"""

_RECONSTRUCTED_DOCUMENTS = f"""
SELECT source, array_to_string(flatten(list(words[repeated + 1:] ORDER BY place)), ' ') AS content
FROM (
    SELECT source, chunk_index::BIGINT AS place, string_split(content, ' ') AS words,
           CASE WHEN lag(place) OVER (PARTITION BY source ORDER BY place) = place - 1
                THEN if(ingested_at < TIMESTAMPTZ '2025-01-27 00:00:00+00', 64, 100)
                ELSE 0 END AS repeated
    FROM ({LATEST_LOADS})
)
GROUP BY source
"""

RECHUNKED_DOCUMENTS = f"""
SELECT chunk_id, source, chunk_index, content FROM ({windows(_RECONSTRUCTED_DOCUMENTS)})
"""

VERSION_HISTORY = """
WITH steps AS (
    SELECT *, row_number() OVER in_order AS step, lead(time) OVER in_order AS next_time,
           content IS DISTINCT FROM lag(content) OVER in_order AS is_change
    FROM (
        SELECT chunk_id, 0 AS phase, epoch_us(ingested_at) AS place, ingested_at AS time, content
        FROM doc_chunks
        UNION
        SELECT chunk_id, 1, commit_version, commit_time,
               CASE WHEN change_type <> 'delete' THEN content END
        FROM chunk_feed
    )
    WINDOW in_order AS (PARTITION BY chunk_id ORDER BY phase, place)
)
SELECT chunk_id, version, sha256(content) AS content_hash,
       first(time ORDER BY step) AS valid_from, last(next_time ORDER BY step) AS valid_to
FROM (
    SELECT *, (sum(is_change::INT) OVER (PARTITION BY chunk_id ORDER BY step))::INT AS version
    FROM steps WHERE content IS NOT NULL
)
GROUP BY ALL
"""
