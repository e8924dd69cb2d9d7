"""Test that point-in-time answering searches only chunk versions visible to a question batch."""

from passagework.streaming import live
from passagework.streaming.batches import MicroBatch


def test_prunes_versions_outside_batch_time_range(spark, tmp_path, monkeypatch):
    # Synthetic test passages and questions.
    chunks = spark.range(50, numPartitions=1).selectExpr(
        "'a::0' AS chunk_id",
        "'a' AS source",
        "concat('badge rule ', id) AS content",
        "timestamp_seconds(10 * id) AS ingested_at",
    )
    questions = spark.range(2, numPartitions=1).selectExpr(
        "id AS query_id",
        "'badge' AS query",
        "timestamp_seconds(200 + 10 * id) AS asked_at",
    )
    answerer = live.PointInTimeAnswerer(spark, str(tmp_path))
    answerer.versions.create(answerer._embedded(chunks).schema)
    answerer._index(MicroBatch(chunks, 50, "stream", 0))
    entry_counts, nearest = [], live.nearest

    def spy_nearest(queries, entries, ranking):
        entry_counts.append(entries.count())
        return nearest(queries, entries, ranking)

    monkeypatch.setattr(live, "nearest", spy_nearest)
    results = answerer._answered(questions).select("query_id", "result").collect()
    assert sorted(results) == [(0, "badge rule 20"), (1, "badge rule 21")]
    assert entry_counts == [2]
