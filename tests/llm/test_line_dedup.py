"""Tests for the edit-distance join, checked against brute-force Levenshtein over all line pairs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from passagework.llm.edit_distance import (
    banded_edit_distance,
    may_be_within_distance,
    parity_sketch,
    probe_keys,
    recut_keys,
    recut_probe_keys,
    segment_keys,
)
from passagework.llm.line_dedup import LineDedup
from passagework.llm.segment_join import SegmentJoin
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    add_invalid_key_rows,
)


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def are_duplicates(left, right, rules):
    if left == right or min(len(left), len(right)) < rules.min_chars:
        return left == right
    has_similar_length = abs(len(left) - len(right)) <= rules.max_distance
    return has_similar_length and distance(left, right) <= rules.max_distance


def brute_force_dedup(rows, rules):
    seen_lines = set()
    for doc_id, text in sorted(rows):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            if line.isspace() or not any(
                are_duplicates(line, other, rules) for other in seen_lines
            ):
                kept_lines.append(line)
            if line.strip():
                seen_lines.add(line)
        yield doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines)


def generate_near_duplicate_documents(doc_indices):
    rng = random.Random(0)
    base_lines = [
        *(generate_text(seed, 1 + seed % 5) for seed in range(12)),
        "ab" * 11,
        " " * 22,
        "",
    ]
    docs = (
        [
            apply_random_edits(rng.choice(base_lines), rng.randint(0, 3), rng)
            for _ in "123"
        ]
        for _ in doc_indices
    )
    return ["\n".join(lines) for lines in docs]


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_distance_is_exact_and_filters_have_no_false_negatives(spark, limit):
    rng = random.Random(limit)
    texts = ["".join(rng.choices("abé😀", k=rng.randint(0, 90))) for _ in range(1500)]
    pairs = [
        sorted((text, apply_random_edits(text, rng.randint(0, 8), rng)), key=len)
        for text in texts
    ]
    short, long = F.col("short"), F.col("long")
    pairs_df = spark.createDataFrame(pairs, "short string, long string")
    exact_distance = F.levenshtein(short, long)
    is_incorrect = banded_edit_distance(short, long, limit) != F.least(
        exact_distance, F.lit(limit + 1)
    )
    is_asymmetric = banded_edit_distance(short, long, limit) != banded_edit_distance(
        long, short, limit
    )
    assert pairs_df.where(is_incorrect | is_asymmetric).collect() == []

    join_keys = segment_keys(short, F.length(short), limit), probe_keys(
        long, F.length(long), limit
    )
    is_candidate = F.arrays_overlap(*join_keys) & may_be_within_distance(
        parity_sketch(short), parity_sketch(long), limit
    )
    near_duplicates_df = pairs_df.where(
        (exact_distance <= limit) & (F.length(short) > limit)
    )
    assert set(collect_sorted_rows(near_duplicates_df, is_candidate)) == {(True,)}


@pytest.mark.parametrize("limit", [0, 2, 3])
def test_any_segment_boundaries_match_shorter_and_longer_near_duplicates(spark, limit):
    rng, rows = random.Random(limit), []
    for _ in range(2000):
        indexed_text = "".join(rng.choices("abcdé😀", k=rng.randint(7, 30)))
        boundaries = [
            0,
            *sorted(rng.choices(range(len(indexed_text) + 1), k=limit)),
            len(indexed_text),
        ]
        rows.append(
            (indexed_text, apply_random_edits(indexed_text, limit, rng), boundaries)
        )
    pairs_df = spark.createDataFrame(
        rows, "held string, asking string, borders array<int>"
    )
    key, indexed_text, probe_text, boundaries = F.lit(7), *map(F.col, pairs_df.columns)
    probes = probe_keys(probe_text, F.length(probe_text), limit, longer_too=True)
    even_split_matches = F.arrays_overlap(
        segment_keys(indexed_text, F.length(indexed_text), limit), probes
    )
    resplit_keys = recut_keys(key, indexed_text, boundaries, limit), recut_probe_keys(
        key, probe_text, boundaries, limit
    )
    assert set(
        collect_sorted_rows(
            pairs_df, even_split_matches, F.arrays_overlap(*resplit_keys)
        )
    ) == {(True, True)}


def test_templated_lines_avoid_quadratic_candidate_pairs(spark, monkeypatch):
    rng = random.Random(0)
    candidate_counts = []
    original_candidates = SegmentJoin._candidates
    numbers = [f"{rng.randrange(10**5):05}" for _ in range(400)]
    order_lines = [f"Your order {number} has left our warehouse" for number in numbers]
    near_duplicate_lines = [
        f"This entry is filed under {chr(0x4E00 + n)} in the index" for n in range(2000)
    ]

    def spy_candidates(*args):
        pairs_df = original_candidates(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(SegmentJoin, "_candidates", spy_candidates)
    lines = [*order_lines, *near_duplicate_lines]
    deduped_df = LineDedup(crowd_rows=8).apply(documents(spark, enumerate(lines)))
    kept_order_ids = [
        n
        for n, number in enumerate(numbers)
        if all(distance(number, x) > 2 for x in numbers[:n])
    ]
    assert [doc_id for doc_id, text, _ in collect_sorted_rows(deduped_df) if text] == [
        *kept_order_ids,
        len(order_lines),
    ]
    assert len(candidate_counts) > 1 and sum(candidate_counts) < 20 * len(lines)


def test_removes_only_near_duplicates_of_earlier_lines(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr("passagework.llm.segment_join.SHARES_PER_BLOCK", 1)
    rows = list(
        enumerate(
            [
                *generate_near_duplicate_documents(range(70)),
                *EDGE_CASE_TEXTS,
                "one\none",
            ],
            -5,
        )
    )
    rules = LineDedup(max_distance=2, min_chars=8, crowd_rows=2)
    docs_df = documents(
        spark, add_invalid_key_rows(rows)[::-1], "id", "kept", "n_lines_removed", "row"
    )
    deduped_df = rules.apply(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(*row, "extra") for row in brute_force_dedup(rows, rules)]
    assert (
        collect_sorted_rows(deduped_df, "doc_id", "text", "n_lines_removed", "kept")
        == expected
    )


def test_links_returns_all_near_duplicate_pairs_of_distinct_lines(spark, monkeypatch):
    monkeypatch.setattr("passagework.llm.segment_join.SHARES_PER_BLOCK", 1)
    lines = sorted(
        {
            line
            for text in generate_near_duplicate_documents(range(40))
            for line in text.split("\n")
        }
    )
    rules = LineDedup(3, min_chars=6, crowd_rows=2)
    rows = [row for row in enumerate(lines) if row[1].strip()]
    duplicate_pairs = (
        (a, b) for a, b in combinations(rows, 2) if are_duplicates(a[1], b[1], rules)
    )
    expected = [(a[0], b[0], distance(a[1], b[1])) for a, b in duplicate_pairs]
    links_df = rules.links(documents(spark, rows))
    assert (
        collect_sorted_rows(links_df, "earlier.id", "later.id", "distance")
        == expected
        != []
    )


def test_compares_long_lines_and_documents_without_truncation(spark, capsys):
    line = generate_text(0, 30_000)
    numbers = "\n".join(map(str, range(50_000)))
    texts = [line, f"#{line}#", f"#{line}###", f"{numbers}\n7"]
    deduped_df = LineDedup().apply(
        documents(spark, enumerate([*texts, f"§{line[:-4]}"]))
    )
    assert [text for _, text, _ in collect_sorted_rows(deduped_df)] == [
        line,
        "",
        "",
        numbers,
        f"§{line[:-4]}",
    ]
    deduped_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert LineDedup().apply(documents(spark, [])).collect() == []
