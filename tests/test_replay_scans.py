"""Tests for point-in-time retrieval with more questions than fit in a single index scan."""

from datetime import UTC, datetime

import pytest

from passagework.search.blocks import BlockJoinSpec
from passagework.search.exact import retrieve_as_of
from tests.comparing import collect_sorted_rows

QUESTION_SCHEMA = (
    "query_id bigint, embedding array<float>, model_id string, asked_at timestamp"
)
ENTRY_SCHEMA = (
    "chunk_id string, embedding array<float>, model_id string, synced_at timestamp"
)


def at(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


def asked(count):
    return [(n, [1.0, n / 9], "m", at(n)) for n in range(count)]


@pytest.fixture
def replay(spark):
    valid_rows = [(f"a::{n}", [1.0, n / 3], "m", at(3 * n)) for n in range(30)]
    edge_cases = [
        ("b", None, "m", at(0)),
        ("c", [0.0, 0.0], "m", at(0)),
        ("d", [1.0, 0.5], "m", None),
    ]
    entries_df = spark.createDataFrame(
        [*valid_rows, valid_rows[5], *edge_cases], ENTRY_SCHEMA
    ).repartition(3)
    return lambda rows: collect_sorted_rows(
        retrieve_as_of(spark.createDataFrame(rows, QUESTION_SCHEMA), entries_df)
    )


@pytest.fixture
def searches(monkeypatch):
    """Record (question count, scan count, query_id type, entries shuffled) for each search."""
    calls = []
    original_in_scans = BlockJoinSpec.in_scans

    def spy_in_scans(join_spec, questions, entries, scans):
        has_shuffle = (
            "Exchange" in entries._jdf.queryExecution().executedPlan().toString()
        )
        calls.append(
            (questions.count(), scans, dict(questions.dtypes)["query_id"], has_shuffle)
        )
        return original_in_scans(join_spec, questions, entries, scans)

    monkeypatch.setattr(BlockJoinSpec, "in_scans", spy_in_scans)
    return calls


def test_multiple_scans_do_not_shuffle_entries_or_merge_questions(
    replay, searches, configure
):
    edge_cases = [
        (-1, None, "m", at(9)),
        (-2, [], "m", at(9)),
        (-3, [1.0, 2.0], None, None),
    ]
    single_scan_hits = replay(asked(100) + edge_cases)
    configure({"spark.passagework.blockRows": "8"})
    assert replay(asked(100) + edge_cases) == single_scan_hits
    assert searches[-1] == (101, 2, "bigint", False)
    assert replay([]) == []


def test_duplicate_questions_with_same_timestamp_are_searched_once(
    replay, searches, configure
):
    configure({"spark.passagework.blockRows": "8"})
    assert len(replay([(n, [1.0, 2.0], "m", at(50)) for n in range(100)])) == 4 * 100
    assert [search[:2] for search in searches] == [(1, 1)]


@pytest.mark.parametrize("query_id", [-1, None])
def test_questions_with_duplicate_ids_are_ranked_separately(
    replay, configure, query_id
):
    configure({"spark.passagework.blockRows": "8"})
    duplicate_id_rows = [(query_id, [1.0, slope], "m", at(50)) for slope in (0.0, 5.0)]
    ranks = [
        row[1] for row in replay(asked(100) + duplicate_id_rows) if row[0] == query_id
    ]
    assert ranks == [1, 1, 2, 2, 3, 3, 4, 4]
