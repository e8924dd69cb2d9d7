"""Brute-force DuckDB reference queries for testing the `queries` reports expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAPS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS size
    FROM benchmark WHERE size > 0
), windows AS (
    SELECT item, size, unnest([
        array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS passage
    FROM items
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest([
        array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS passage
    FROM docs, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT doc_id, item, unnest(range(start, start + size)) AS word
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
