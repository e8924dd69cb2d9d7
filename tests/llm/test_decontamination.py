"""Tests for join-based decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from passagework.llm import queries
from passagework.llm.decontamination import Decontamination
from passagework.llm.queries_sql import BENCHMARK_OVERLAPS
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_invalid_key_rows,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_decontaminate(rows, items, ngram_size):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    for doc_id, text in sorted(rows):
        words = split_words(text)
        hit_positions = set()
        matched_items = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_items.update(item_ids - {None})
        yield doc_id, len(words), sorted(hit_positions), sorted(map(str, matched_items))


def benchmark(spark, items):
    return documents(spark, items, "window", "item").withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.mark.parametrize(
    "huge, rules", [(False, Decontamination()), (True, Decontamination(6, 2))]
)
def test_overlaps_match_brute_force(spark, request, huge, rules):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(0)
    repetitive_texts = [
        " ".join(rng.choices(["a", "B,"], k=rng.randint(5, 30))) for _ in range(50)
    ]
    passage = generate_text(1, 25)
    items = [
        *enumerate(
            [
                *repetitive_texts[:8],
                passage,
                passage,
                "One",
                "one... TWO",
                "été",
                "?!",
                None,
            ],
            2,
        )
    ]
    items += [items[0], (None, "it s done")]
    contaminated_texts = [
        passage,
        passage[:90],
        f"{generate_text(2, 40_000)} {passage[40:]}",
        passage.upper(),
    ]
    rows = list(enumerate([*contaminated_texts, *repetitive_texts, *EDGE_CASE_TEXTS]))
    docs = documents(spark, add_invalid_key_rows(rows), "words", "position", "items")
    overlaps = rules.overlaps(docs, benchmark(spark, items))
    assert collect_sorted_rows(overlaps) == list(
        brute_force_decontaminate(rows, items, rules.window_words)
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "one")]), ([(1, "one")], [])])
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    overlaps = Decontamination().overlaps(
        documents(spark, rows), benchmark(spark, items)
    )
    assert collect_sorted_rows(overlaps) == [(1, 1, [], [])] * len(rows)


def test_report_matches_reference_sql(spark, sample_dir):
    report = queries.benchmark_overlaps(spark, sample_dir)
    assert_matches_sql(report, BENCHMARK_OVERLAPS, sample_dir)
