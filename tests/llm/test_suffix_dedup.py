"""Tests for sharded suffix-array deduplication, checked against a set of previously seen substrings."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passagework.llm import queries
from passagework.llm.suffix_buckets import compute_bucket_pointers
from passagework.llm.suffix_dedup import SuffixDedup
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    add_invalid_key_rows,
)


def brute_force_dedup(rows, min_bytes):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"ab" * 9, b"\xff" * 7]), min_size=1),
    st.integers(1, 50),
)
def test_bucket_pointers_follow_lexicographic_order(parts, depth):
    data = b"".join(parts)
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), depth)[
        : len(windows)
    ]
    ranks = np.unique(pointers, return_inverse=True)[1]
    assert ranks.tolist() == list(map(sorted(set(windows)).index, windows))


@pytest.mark.parametrize(
    "rules", [SuffixDedup(100, 400), SuffixDedup(11, 100), SuffixDedup(1)]
)
def test_removes_exactly_the_bytes_of_duplicate_substrings(spark, as_if_huge, rules):
    rng = random.Random(0)
    passage = generate_text(0, 60)
    long_text = generate_text(1, 12_000)
    texts = [
        f"{generate_text(n, n % 7)}{passage}{generate_text(-n, n % 5)}"
        for n in range(40)
    ]
    texts += [apply_random_edits(passage, n, rng) for n in range(6)]
    texts += [
        long_text,
        f"{long_text[:50_000]}#{long_text}",
        "ab" * 40_000,
        "y" * 100,
        "z" * 101,
        *EDGE_CASE_TEXTS,
    ]
    # The third text is the first two concatenated; matches must not span a document boundary.
    texts += [
        generate_text(99, 20)[:40],
        generate_text(99, 20)[40:80],
        generate_text(99, 20)[:80],
    ]
    rows = list(enumerate(texts, -3))
    deduped_df = rules.apply(
        documents(spark, add_invalid_key_rows(rows)[::-1], "id", "data", "spans")
    )
    assert collect_sorted_rows(deduped_df) == list(
        brute_force_dedup(rows, rules.min_bytes)
    )


def test_empty_input_returns_no_rows(spark):
    assert SuffixDedup().apply(documents(spark, [])).collect() == []


def test_repeated_bytes_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    assert collect_sorted_rows(queries.repeated_bytes(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(
            zip(*table.to_pydict().values()), 100
        )
    ]
