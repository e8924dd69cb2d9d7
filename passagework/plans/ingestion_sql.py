"""DuckDB SQL equivalents of the queries in `plans.ingestion`."""

from passagework.plans.common_sql import (
    LATEST_CHUNKS,
    EARLIEST_DOCUMENTS,
    INGESTED_CHUNKS,
    LATEST_DOCUMENTS,
    WHITESPACE_CHARS,
    decode_documents_sql,
    slots,
    windows,
    word_count_sql,
    words,
)

EARLIEST_FILE_CHUNKS = f"""
SELECT chunk_id, source, content, chunk_index FROM ({INGESTED_CHUNKS})
"""

REFRESHED_INDEX = f"""
SELECT chunk_id, source, sha256(content) AS content_hash, {slots("content")} AS slots, is_new
FROM (
    SELECT chunk_id, source, content, false AS is_new FROM ({LATEST_CHUNKS})
    UNION ALL
    SELECT chunk_id, source, content, true
    FROM ({INGESTED_CHUNKS}) ANTI JOIN doc_chunks USING (source)
)
"""

ENTRIES_AFTER_REINGEST = f"""
SELECT chunk_id,
       CASE WHEN new.content IS NULL THEN 'deleted'
            WHEN new.content = old.content THEN 'kept' ELSE 'updated' END AS action,
       sha256(new.content) AS content_hash
FROM ({windows(LATEST_DOCUMENTS, 512, 64)}) old
LEFT JOIN ({windows(LATEST_DOCUMENTS)}) new USING (chunk_id)
"""

CHUNKS_AFTER_UPSERT = f"""
SELECT chunk_id, source, content, 'untouched' AS action
FROM ({LATEST_CHUNKS}) ANTI JOIN raw_files ON path = source
UNION ALL
SELECT chunk_id, new.source, new.content,
       CASE WHEN old.content IS NULL THEN 'inserted'
            WHEN old.content = new.content THEN 'same' ELSE 'updated' END
FROM ({windows(LATEST_DOCUMENTS)}) new LEFT JOIN ({LATEST_CHUNKS}) old USING (chunk_id)
"""

SCHEMA_EVOLVED_CHUNK_TABLE = f"""
SELECT chunk_id, length(content) AS chars, length AS file_length, modification_time
FROM ({INGESTED_CHUNKS})
UNION ALL
SELECT chunk_id, length(content), NULL, NULL FROM doc_chunks
"""

DECODING_OUTCOMES = f"""
SELECT path, modification_time, len({words("text.content")}) AS words,
       encode(text.content) = file.content AS valid_utf8,
       CASE WHEN modification_time > min(modification_time) OVER (PARTITION BY path)
                THEN 'ignored_rewrite'
            WHEN words = 0 THEN 'no_words'
            WHEN valid_utf8 THEN 'ok' ELSE 'garbled' END AS outcome
FROM (SELECT DISTINCT * FROM raw_files) file
JOIN (SELECT *, source AS path FROM ({decode_documents_sql("SELECT DISTINCT * FROM raw_files")})) text
USING (path, modification_time)
"""

TEXT_COLUMN_CHUNKS = f"""
SELECT source AS doc_id, chunk_index, content AS chunk_text
FROM ({windows("SELECT doc_id AS source, text AS content FROM documents", 512, 64)})
"""

PARAGRAPH_CHUNKS = rf"""
WITH RECURSIVE paragraphs AS MATERIALIZED (
    SELECT source, unnest(parts) AS words, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT source, list_filter(
            [{words("part")} FOR part IN regexp_split_to_array(content, '\n[{WHITESPACE_CHARS}]*\n')],
            lambda part: len(part) > 0
        ) AS parts
        FROM ({EARLIEST_DOCUMENTS})
    )
), packed AS (
    SELECT source, place, 0 AS number, len(words) AS filled FROM paragraphs WHERE place = 1
    UNION ALL
    SELECT p.source, p.place, number + (filled + len(words) > 800)::INT,
           len(words) + CASE WHEN filled + len(words) > 800 THEN 0 ELSE filled END
    FROM packed JOIN paragraphs p ON p.source = packed.source AND p.place = packed.place + 1
)
SELECT source || '::' || number AS chunk_id, source, number::VARCHAR AS chunk_index,
       string_agg(array_to_string(words, ' '), ' ' ORDER BY place) AS content
FROM packed JOIN paragraphs USING (source, place)
GROUP BY source, number
"""

CHUNK_SIZES_BY_SETTING = f"""
SELECT split_part(source, '/', 1) AS folder, setting, count(DISTINCT source) AS files,
       count(*) AS chunks, sum({word_count_sql("content")})::BIGINT AS words,
       avg(length(content)) AS mean_chars, max(length(content)) AS max_chars
FROM (
    SELECT source, '800/100' AS setting, content FROM ({INGESTED_CHUNKS})
    UNION ALL
    SELECT source, '512/64', content FROM ({windows(EARLIEST_DOCUMENTS, 512, 64)})
    UNION ALL
    SELECT source, 'lines', array_to_string({words("line")}, ' ')
    FROM (SELECT source, unnest(string_split(content, chr(10))) AS line FROM ({EARLIEST_DOCUMENTS}))
)
WHERE content <> ''
GROUP BY ALL
"""
