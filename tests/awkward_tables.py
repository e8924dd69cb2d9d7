"""Generators for a small dataset with many edge cases.

All data is synthetic, including the chat turns and the deliberately corrupted files and bodies.
Values are sampled from short lists so that duplicates, ties and boundary cases are frequent.
"""

import hashlib
import json
from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

VOCABULARY = (
    "the The rule rule. Badge badge? compliance latest café CAFÉ! Straße работа ネルモ 42 ½ x_y "
    '"quoted" back\\slash {question} {context} %s $1 🙂 zero\u200bwidth e\u0301 -'
).split(" ")
WHITESPACE_SAMPLES = [" "] * 40 + [
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2028",
    "\u3000",
    "  ",
]
SOURCE_PATHS = [
    "hr/leave.txt",
    "hr/Copy of 50% + café.md",
    "HR/leave.txt",
    "it/a::1",
    "it/～.txt",
    "it/🙂.txt",
    "legal/2025/register.txt",
    "top_level.txt",
    "unknown",
]
QUERIES = [
    None,
    "",
    " \x1c\u3000\n",
    "???",
    "\u200b",
    "nothing matches this",
    "What is the badge rule?",
    " what  is the BADGE rule?\n",
    "{context} %s $1 \\ café",
    "работа 42 🙂",
]
RESPONSE_BODIES = [
    None,
    "",
    "<html>" + "é" * 300,
    "null",
    "{}",
    '["a"]',
    "{'predictions': ['a']}",
    '{"predictions": ["a"]} trailing',
    '{"predictions": ["cut',
    '{"predictions": null}',
    '{"predictions": []}',
    '{"predictions": "a"}',
    '{"predictions": {}}',
    '{"predictions": [1]}',
    '{"predictions": [null, "a"]}',
    '{"predictions": ["..."]}',
    *['{"predictions": ["The caf\\u00e9 rule is new.", 2]}'] * 5,
    *['{"predictions": ["I don\'t have enough information to answer that."]}'] * 5,
]
MALFORMED_REQUESTS = [
    None,
    "",
    "null",
    "query=a",
    '{"dataframe_records": [],}',
    '{"dataframe_records": []}]',
    '{"dataframe_records": {"query": "a"}}',
    '{"dataframe_records": "[]"}',
    '{"Dataframe_records": []}',
    '{"dataframe_records": [{"query": "a"}, null]}',
    '{"dataframe_records": [{"query": "a"}, {"query": 7}, "b"]}',
    '{"dataframe_records": [{"Query": "a"}, {"query": null}]}',
    '{"dataframe_records": [{"query": null}]}',
]
INGESTION_TIMES = [
    datetime(2025, 1, 26, 23, 59, 59, 999999, UTC),
    datetime(2025, 1, 27, tzinfo=UTC),
    datetime(2025, 3, 1, tzinfo=UTC),
    datetime(2025, 3, 9, 20, tzinfo=UTC),
]
APRIL_START = datetime(2025, 4, 1, tzinfo=UTC)

NARROW_TYPES = {
    "embedding": pa.list_(pa.float32()),
    "relevant": pa.int32(),
    "status": pa.int32(),
    "latency_ms": pa.int32(),
}


def write_edge_case_tables(output_dir, seed=1):
    """Write every input table to `output_dir` as Parquet."""
    rng = Random(seed)
    chunks = _generate_chunks(rng)
    vectors = _generate_vector_pool(rng)
    unique_tables = {
        "chunk_vectors": _entries(rng, chunks, vectors),
        "questions": _questions(rng, vectors),
        "chat_turns": _turns(rng),
        **_generate_documents_and_benchmark(rng),
    }
    tables_with_duplicates = {
        "raw_files": _files(rng, chunks),
        "doc_chunks": chunks,
        "chunk_feed": _generate_change_feed(rng, chunks),
        "relevance_labels": _generate_labels(rng, chunks),
        "api_requests": _generate_requests(rng),
        "chat_events": _generate_events(rng),
    }
    for name, rows in (unique_tables | tables_with_duplicates).items():
        rows = rows + rng.choices(
            rows, k=len(rows) // 4 if name in tables_with_duplicates else 0
        )
        rng.shuffle(rows)
        columns = {
            c: pa.array([row[c] for row in rows], NARROW_TYPES.get(c)) for c in rows[0]
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")


def _text(rng, num_words, separators=(" ",)):
    return "".join(
        rng.choice(separators) + rng.choice(VOCABULARY) for _ in range(num_words)
    )[1:]


def _make_chunk(source, chunk_index, content, ingested_at):
    return {
        "chunk_id": f"{source}::{chunk_index}",
        "source": source,
        "content": content,
        "chunk_index": str(chunk_index),
        "ingested_at": ingested_at,
    }


def _generate_chunks(rng):
    sizes = (1, 2, 3, 5, 8, 64, 65, 100, 101, 700, 800, 800, 800)
    texts = [
        "--- ***",
        " ".join(["matches"] * 800),
        *(_text(rng, size) for size in sizes),
    ]
    return [
        _make_chunk(
            source, chunk_index, rng.choice(texts[chunk_index:][:4]), ingested_at
        )
        for source in SOURCE_PATHS
        for ingested_at in rng.sample(INGESTION_TIMES, rng.randint(1, 3))
        for chunk_index in range(rng.choice([1, 3, 13]))
        if rng.random() < 0.85
    ]


def _files(rng, chunks):
    sizes = (1, 512, 513, 800, 801, 1500, 1501)
    paragraphs = (_text(rng, size) for size in (400, 400, 1, 900, 799, 1))
    contents = [
        b"",
        " \n\x1c\u3000".encode(),
        "\ufeffThe rule.\r\n\r\nA\x00badge".encode(),
        "café Straße".encode("latin-1"),
        "the rule".encode("utf-16"),
        b"cut \xf0\x9f\x99 surrogate \xed\xa0\x80 overlong \xc0\xaf",
        "\n \t\n\n".join(paragraphs).encode(),
        *(_text(rng, size, WHITESPACE_SAMPLES).encode() for size in sizes),
    ]
    file_versions = {(f"new/{n}.txt", 2): content for n, content in enumerate(contents)}
    for path in ["new/0.txt", "new/1.txt", "new/9.txt", *SOURCE_PATHS[1:6]]:
        for day in rng.sample([-400, 0, 3, 4], 2):
            file_versions[path, day] = rng.choice(contents)
    file_versions[SOURCE_PATHS[0], 0] = chunks[0]["content"].encode()
    return [
        {
            "path": path,
            "modification_time": APRIL_START + timedelta(days=day),
            "length": len(content),
            "content": content,
        }
        for (path, day), content in file_versions.items()
    ]


def _generate_change_feed(rng, chunks):
    existing = rng.sample(list({row["chunk_id"]: row for row in chunks}.values()), 8)
    base_rows = existing + [
        _make_chunk("new/fed.txt", n, "What is the badge rule?", APRIL_START)
        for n in range(4)
    ]
    return [
        row
        | {
            "content": rng.choice([row["content"], "badge rule"]),
            "change_type": rng.choice(["insert", "update", "delete"]),
            "commit_version": version,
            "commit_time": APRIL_START + timedelta(hours=version),
        }
        for version in (0, 1, 9, 10)
        for row in rng.sample(base_rows, 7)
    ]


def _generate_vector_pool(rng):
    """Return a chain of vectors in which only adjacent ones are similar, plus edge cases.

    The edge cases are exact duplicates, a scaled copy, a zero vector and a null.
    """
    chain = [[rng.randint(-8, 8) / 8 for _ in range(64)]]
    while len(chain) < 14:
        noise = rng.choice([3, 3, 16])
        chain.append(
            [value * 0.75 + rng.randint(-noise, noise) / 8 for value in chain[-1]]
        )
    return [
        *chain,
        *[chain[0]] * 7,
        [2 * value for value in chain[1]],
        [0.0] * 64,
        None,
    ]


def _entries(rng, chunks, vectors):
    chunks_by_id = {
        row["chunk_id"]: row
        for row in [*chunks[3:], _make_chunk("gone/x.txt", 0, "x", APRIL_START)]
    }
    return [
        {
            "chunk_id": chunk_id,
            "source": rng.choice([row["source"]] * 7 + [None]),
            "embedding": rng.choice(vectors),
            "content_hash": hashlib.sha256(row["content"].encode()).hexdigest(),
            "model_id": rng.choice(["emb-v2"] * 15 + ["emb-v1"]),
            "synced_at": rng.choice(INGESTION_TIMES)
            + timedelta(hours=rng.randint(0, 1)),
        }
        for chunk_id, row in chunks_by_id.items()
    ]


def _questions(rng, vectors):
    return [
        {
            "query_id": query_id,
            "query": rng.choice(QUERIES + [_text(rng, 3)] * 12),
            "asked_at": rng.choice(INGESTION_TIMES),
            "folder": rng.choice([None, None, "hr", "HR", "it", "nowhere", ""]),
            "embedding": rng.choice(vectors),
            "model_id": rng.choice(["emb-v2"] * 8 + ["emb-v1", "emb-v0"]),
        }
        for query_id in range(-5, 45)
    ]


def _generate_labels(rng, chunks):
    return [
        {
            "query_id": rng.randint(10, 50),
            "chunk_id": rng.choice(
                [row["chunk_id"] for row in chunks] + ["never/seen::0"]
            ),
            "rater_id": 1,
            "relevant": rng.choice([1, 0, None]),
            "labeled_at": APRIL_START,
        }
        for _ in range(300)
    ]


def _generate_requests(rng):
    def make_valid_body(num_records):
        records = [
            {"lang": 1, "query": rng.choice(QUERIES[1:])} for _ in range(num_records)
        ]
        return json.dumps({"dataframe_records": records}, indent=rng.choice([None, 2]))

    return [
        {
            "request_id": request_id,
            "client_id": rng.choice([1, 2, None]),
            "received_at": rng.choice(INGESTION_TIMES),
            "body": body,
        }
        for request_id, body in enumerate(
            MALFORMED_REQUESTS + [make_valid_body(n) for n in (0, 1, 1, 2, 3, 12, 12)]
        )
    ]


def _generate_events(rng):
    half_hour = timedelta(minutes=30)
    gaps = [
        timedelta(0),
        timedelta(minutes=7),
        half_hour,
        half_hour + timedelta(microseconds=1),
    ]
    sent_at = datetime(2025, 3, 19, tzinfo=UTC)
    events = []
    for event_id in rng.sample(range(300), 300):
        sent_at += rng.choice(gaps * 6 + [timedelta(hours=13)])
        events.append(
            {
                "event_id": event_id,
                "conv_id": rng.choice([0] * 12 + list(range(1, 25))),
                "sent_at": sent_at,
                "action": rng.choice(["send"] * 9 + ["example", "clear"]),
                "message": rng.choice(QUERIES + [_text(rng, 2)] * 5),
                "status": rng.choice([200] * 12 + [None, 204, 399, 400, 599, 600]),
                "body": rng.choice(RESPONSE_BODIES),
                "error": rng.choice([None, "timed out: 100%s"]),
                "latency_ms": rng.choice([None, 5, 80, 299_999, 300_000]),
                "logged_at": sent_at + timedelta(days=rng.randint(0, 3)),
            }
        )
    return events


def _turns(rng):
    return [
        {
            "conv_id": conv_id,
            "turn": turn,
            "role": "user",
            "content": rng.choice(QUERIES),
        }
        for conv_id in range(0, 30, 2)
        for turn in rng.sample(range(20), 3)
    ]


def _generate_documents_and_benchmark(rng):
    texts = [
        _text(rng, size, WHITESPACE_SAMPLES)
        for size in (1, 9, 448, 512, 513, 961, 5000)
    ]
    documents = [None, "", " \n", *texts, *texts[1:4]]
    passages = [
        None,
        "",
        "???",
        "absent",
        *(t[a:b] for t in texts for a, b in ((0, 9), (3, 40))),
    ]
    return {
        "documents": [{"doc_id": n, "text": text} for n, text in enumerate(documents)],
        "benchmark": [{"item_id": n, "text": text} for n, text in enumerate(passages)],
    }
