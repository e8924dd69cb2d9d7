"""Tests for the Bloom filter's false negative and false positive rates."""

from passagework.llm.bloom_filter import flag_possible_matches


def test_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr("passagework.llm.bloom_filter.ADDRESS_BITS", 10)
    matches = flag_possible_matches(
        spark.range(104_000), spark.range(4000), "id"
    ).where("is_possible")
    assert matches.columns == ["id", "is_possible"]
    assert matches.where("id < 4000").count() == 4000
    assert 0 < matches.where("id >= 4000").count() < 1000


def test_empty_filter_matches_nothing(spark):
    flagged = flag_possible_matches(spark.range(3), spark.range(0), "id")
    assert [row.is_possible for row in flagged.collect()] == [False] * 3
