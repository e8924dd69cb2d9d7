"""DuckDB SQL fragments shared by the `*_sql` modules.

These are simple, brute-force reference implementations that only run in tests.
"""

from passagework.functions.formatting import REFUSAL

# Unicode White_Space plus U+001C to U+001F, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
REFUSAL_TEXT = "'" + REFUSAL.replace("'", "''") + "'"

# On hex-encoded input, match the longest prefix of a valid UTF-8 sequence, or else a single byte.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_SEQUENCE_PATTERN = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}"
    f"|(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE})(?:{_UTF8_CONTINUATION_BYTE})?"
    f"|(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE})(?:{_UTF8_CONTINUATION_BYTE}){{0,2}}"
    "|.."
)


def words(text: str) -> str:
    """Return SQL that splits `text` on whitespace into a list of words."""
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def strip_sql(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace from `text`."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def word_count_sql(passage: str) -> str:
    """Return SQL that counts the space-separated words in `passage`."""
    return f"len(string_split({passage}, ' '))"


def tokens(text: str) -> str:
    """Return SQL that splits `text` into a list of lowercase alphanumeric tokens."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def feature_indices_sql(text: str, num_features: int = 1024) -> str:
    """Return SQL for the sorted, distinct hashed feature indices of `text`."""
    feature_index = f"('0x' || md5(token)[:8])::BIGINT % {num_features}"
    return f"list_sort(list_distinct([{feature_index} FOR token IN list_distinct({tokens(text)})]))"


def slots(text: str) -> str:
    """Return SQL for the hashed feature indices of `text` as a comma-separated string."""
    return f"array_to_string({feature_indices_sql(text)}, ',')"


def strict_json_sql(body: str) -> str:
    """Return SQL that parses `body` as strict JSON, yielding null if it is invalid.

    DuckDB's own parser would accept trailing commas, NaN and Infinity.
    """
    masked_body = rf"""regexp_replace({body}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    has_nonstandard_syntax = rf"regexp_matches({masked_body}, ',\s*[\]}}]|(?i)nan|inf')"
    return f"CASE WHEN json_valid({body}) AND NOT {has_nonstandard_syntax} THEN {body}::JSON END"


def best(scores: str, k: int, tiebreaker: str = "chunk_id") -> str:
    """Return SQL for each question's top-k rows by score, with their rank."""
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, {tiebreaker}))::INT AS rank
    FROM ({scores}) QUALIFY rank <= {k}
    """


def decode_documents_sql(files: str) -> str:
    """Return SQL that decodes files as UTF-8 documents, replacing invalid bytes with U+FFFD."""
    byte_sequences = f"regexp_extract_all(hex(content), '{_UTF8_SEQUENCE_PATTERN}')"
    decoded_chars = f"[coalesce(try(decode(unhex(piece))), chr(65533)) FOR piece IN {byte_sequences}]"
    return f"""
    SELECT path AS source, modification_time, length,
           coalesce(try(decode(content)), array_to_string({decoded_chars}, '')) AS content
    FROM ({files})
    """


def windows(documents: str, chunk_size: int = 800, overlap: int = 100) -> str:
    """Return SQL that chunks documents using a sliding window of words.

    `documents` must have `source` and `content` columns. Other columns are passed through.
    """
    stride = chunk_size - overlap
    return f"""
    SELECT source || '::' || i AS chunk_id, i::VARCHAR AS chunk_index,
           array_to_string(words[i * {stride} + 1 : i * {stride} + {chunk_size}], ' ') AS content,
           * EXCLUDE (words, i)
    FROM (
        SELECT *, unnest(range(greatest(1, ceil((len(words) - {overlap}) / {stride}))::BIGINT)) AS i
        FROM (SELECT * EXCLUDE (content), {words("content")} AS words FROM ({documents}))
        WHERE len(words) > 0
    )
    """


def vector_scores_sql(condition: str = "true") -> str:
    """Return SQL for the cosine similarity of same-model question/chunk pairs meeting `condition`."""
    return f"""
    SELECT q.query_id, v.chunk_id, v.source, v.synced_at,
           round(list_cosine_similarity(q.embedding::DOUBLE[], v.embedding::DOUBLE[]), 9) AS score
    FROM (FROM questions WHERE {IS_NONZERO_VECTOR}) q
    JOIN (FROM chunk_vectors WHERE {IS_NONZERO_VECTOR}) v ON q.model_id = v.model_id AND {condition}
    """


def hashed_scores_sql(questions: str, chunks: str, num_features: int = 1024) -> str:
    """Return SQL for the hashed-vector cosine similarity of all questions and chunks with tokens."""
    return f"""
    WITH q AS (SELECT query_id, {feature_indices_sql("query", num_features)} AS slots FROM ({questions})),
         c AS (SELECT chunk_id, {feature_indices_sql("content", num_features)} AS slots FROM ({chunks})),
         shared AS (
             SELECT query_id, chunk_id, count(*) AS n
             FROM (SELECT query_id, unnest(slots) AS slot FROM q)
             JOIN (SELECT chunk_id, unnest(slots) AS slot FROM c) USING (slot)
             GROUP BY ALL
         )
    SELECT query_id, chunk_id, round(coalesce(n, 0) / sqrt(asked * held), 9) AS score
    FROM (SELECT query_id, len(slots) AS asked FROM q WHERE len(slots) > 0)
    CROSS JOIN (SELECT chunk_id, len(slots) AS held FROM c WHERE len(slots) > 0)
    LEFT JOIN shared USING (query_id, chunk_id)
    """


def hashed_passages_sql(questions: str, chunks: str, k: int = 4) -> str:
    """Return SQL for each question's top-k chunks by hashed-vector score, with all chunk columns."""
    return f"FROM ({best(hashed_scores_sql(questions, chunks), k)}) JOIN ({chunks}) USING (chunk_id)"


def extractive_answers_sql(questions: str, passages: str, max_tokens: int = 512) -> str:
    """Return SQL that answers each question with the passage sentence sharing the most tokens.

    `result` is the refusal message if no sentence shares a token with the question.
    """
    return rf"""
    WITH sentences AS (
        SELECT query_id, rank, unnest(parts) AS sentence, generate_subscripts(parts, 1) AS place
        FROM (
            SELECT query_id, rank,
                   string_split(regexp_replace(content, '([.!?]) ', E'\\1\n', 'g'), E'\n') AS parts
            FROM ({passages})
        )
    ), quoted AS (
        SELECT query_id, array_to_string(string_split(sentence, ' ')[:{max_tokens}], ' ') AS quote,
               len(list_intersect({tokens("sentence")}, asked)) AS shared
        FROM sentences
        JOIN (SELECT query_id, {tokens("query")} AS asked FROM ({questions})) USING (query_id)
        WHERE shared > 0
        QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY shared DESC, rank, place) = 1
    )
    SELECT query_id, query, coalesce(quote, {REFUSAL_TEXT}) AS result
    FROM ({questions}) LEFT JOIN quoted USING (query_id)
    """


def answers(questions: str, chunks: str) -> str:
    """Apply `answers_from_passages_sql` to each question's top chunks by hashed-vector score."""
    return answers_from_passages_sql(questions, hashed_passages_sql(questions, chunks))


def answers_from_passages_sql(questions: str, passages: str) -> str:
    """Return SQL for each question's `result`, `chunk_ids`, distinct `sources` and `top_score`."""
    return f"""
    WITH passages AS MATERIALIZED ({passages})
    SELECT query_id, query, result, coalesce(chunk_ids, []) AS chunk_ids, top_score,
           list_filter(coalesce(cited, []), lambda s, i: list_position(cited, s) = i) AS sources
    FROM ({extractive_answers_sql(questions, "FROM passages")})
    LEFT JOIN (
        SELECT query_id, list(chunk_id ORDER BY rank) AS chunk_ids,
               list(source ORDER BY rank) AS cited, max(score) AS top_score
        FROM passages GROUP BY query_id
    ) USING (query_id)
    """


def results_by_query_sql(rows: str) -> str:
    """Return SQL for the `result` of each distinct `query` in `rows`, using the latest chunks."""
    distinct_queries = f"SELECT DISTINCT query AS query_id, query FROM ({rows})"
    return f"SELECT query, result FROM ({answers(distinct_queries, LATEST_CHUNKS)})"


IS_NONZERO_VECTOR = "(list_max(embedding) > 0 OR list_min(embedding) < 0)"

_DEDUPLICATE_FILES_TEMPLATE = (
    "FROM raw_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY {}) = 1"
)
EARLIEST_DOCUMENTS = decode_documents_sql(
    _DEDUPLICATE_FILES_TEMPLATE.format("modification_time")
)
LATEST_DOCUMENTS = decode_documents_sql(
    _DEDUPLICATE_FILES_TEMPLATE.format("modification_time DESC")
)
INGESTED_CHUNKS = windows(EARLIEST_DOCUMENTS)

LATEST_CHUNKS = """
FROM doc_chunks QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY ingested_at DESC) = 1
"""
LATEST_CHANGES = """
FROM chunk_feed QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY commit_version DESC) = 1
"""
MERGED_CHUNKS = f"""
SELECT *, NULL::BIGINT AS commit_version
FROM ({LATEST_CHUNKS}) ANTI JOIN chunk_feed USING (chunk_id)
UNION ALL
SELECT * EXCLUDE (change_type, commit_time) FROM ({LATEST_CHANGES}) WHERE change_type <> 'delete'
"""

NON_NULL_QUESTIONS = "SELECT query_id, query FROM questions WHERE query IS NOT NULL"
CORPUS_ANSWERS = answers(NON_NULL_QUESTIONS, LATEST_CHUNKS)
VECTOR_HITS = best(vector_scores_sql(), 4)
VECTOR_PASSAGES = f"""
SELECT query_id, rank, content FROM ({VECTOR_HITS}) JOIN ({LATEST_CHUNKS}) USING (chunk_id)
"""

ENDPOINT_CALLS = f"""
SELECT DISTINCT * FROM chat_events WHERE action <> 'clear' AND regexp_matches(message, '[^{WHITESPACE_CHARS}]')
"""
LOGGED_ANSWERS = f"""
SELECT DISTINCT * EXCLUDE (reply), reply ->> '$.predictions[0]' AS answer
FROM (SELECT *, {strict_json_sql("body")} AS reply FROM chat_events)
WHERE message IS NOT NULL AND status = 200 AND json_type(reply, '$.predictions[0]') = 'VARCHAR'
"""
