"""Tests for SimHash fingerprints and groups, checked against an all-pairs Python reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from passagework.llm import queries
from passagework.llm.bk_tree import BkTree
from passagework.llm.simhash import SimHash
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    add_invalid_key_rows,
)


def fingerprint(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42) for i in starts],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_dedup(rows, rules):
    fingerprints = {
        doc_id: fingerprint(text, rules.shingle_words) for doc_id, text in rows
    }
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= rules.max_distance
    )
    return sorted(
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in find_connected_components(fingerprints, edges).items()
    )


@pytest.mark.parametrize("radius", [0, 2, 63])
def test_bk_tree_search_matches_linear_scan(radius):
    rng = np.random.default_rng(radius)
    bit_flips = np.bitwise_xor.reduce(1 << rng.integers(56, 64, (300, 3)), axis=1)
    fingerprints = (
        rng.choice([0, -1, *rng.integers(-(2**63), 2**63, 5)], 300) ^ bit_flips
    )
    tree, member_indices = BkTree.of(fingerprints[:200])
    query_indices, match_indices = tree.within(fingerprints, radius)
    distances = np.bitwise_count(
        (fingerprints[:, None] ^ fingerprints[:200]).view(np.uint64)
    )
    assert sorted(zip(query_indices, member_indices[match_indices])) == list(
        zip(*np.nonzero(distances <= radius))
    )


@pytest.mark.parametrize("rules", [SimHash(3, 2, tree_size=4), SimHash(1, 0)])
def test_groups_are_connected_components_of_near_duplicate_pairs(
    spark, as_if_huge, rules
):
    rng = random.Random(0)
    edit_chain = [generate_text(0, 900)]
    while len(edit_chain) < 60:
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    texts = [
        *edit_chain,
        *[generate_text(1, 30)] * 30,
        *EDGE_CASE_TEXTS,
        "a b c d",
        generate_text(2, 70_000),
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    groups_df = rules.groups(
        documents(spark, add_invalid_key_rows(rows), "fingerprint", "id", "node")
    )
    actual = [
        (doc_id, bits % 2**64, root)
        for doc_id, bits, root in collect_sorted_rows(groups_df)
    ]
    assert actual == brute_force_dedup(rows, rules)


def test_empty_input_returns_no_rows(spark):
    assert SimHash().groups(documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = brute_force_dedup(zip(*table.to_pydict().values()), SimHash(3, 2))
    expected_hex = [(doc_id, f"{bits:016x}", root) for doc_id, bits, root in expected]
    assert (
        collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == expected_hex
    )
