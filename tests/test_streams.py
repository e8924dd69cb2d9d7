"""Tests that streams match the batch result regardless of arrival order, batching and restarts."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from passagework.plans import streams, streams_sql
from passagework.plans.requests_sql import VALIDATED_REQUESTS
from passagework.sources.tables import Table
from tests.comparing import assert_matches_sql
from tests.doubles import fail_after_write

# Maps each query to (source table, SQL for the expected final result, writes per micro-batch).
STREAM_CASES = {
    streams.sync_continuous: ("doc_chunks", streams_sql.STREAMED_INDEX, 1),
    streams.sync_feed_stream: ("chunk_feed", streams_sql.FEED_SYNCED_INDEX, 1),
    streams.answer_stream: ("questions", streams_sql.STREAMED_ANSWERS, 2),
    streams.standing_questions_stream: (
        "chunk_vectors",
        streams_sql.CONTINUOUS_QUERY_HITS,
        1,
    ),
    streams.chat_history_stream: ("chat_events", streams_sql.CONVERSATION_STATES, 2),
    streams.request_rejects_stream: ("api_requests", streams_sql.REQUESTS_BY_CLIENT, 2),
    streams.endpoint_health_stream: ("chat_events", streams_sql.HOURLY_HEALTH, 1),
    streams.endpoint_busy_periods_stream: (
        "chat_events",
        streams_sql.ACTIVITY_SESSIONS,
        1,
    ),
}

QUARANTINE_CASES = {
    streams.answer_stream: (
        "questions_without_text",
        "SELECT query_id, query, asked_at FROM questions WHERE query IS NULL",
    ),
    streams.request_rejects_stream: (
        "requests/quarantine",
        "SELECT request_id, client_id, received_at, body, error, bad_position, records "
        f"FROM ({VALIDATED_REQUESTS}) WHERE error IS NOT NULL",
    ),
}


@pytest.mark.parametrize("query", STREAM_CASES, ids=lambda query: query.__name__)
def test_stream_recovers_from_failure_after_each_write(
    spark, awkward_dir, tmp_path, query
):
    table_name, expected_sql, writes_per_batch = STREAM_CASES[query]
    data_dir = tmp_path / "data"
    work_dir = tmp_path / "work"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    (data_dir / f"{table_name}.parquet").mkdir()
    source_rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")

    for batch_index in range(3):
        pq.write_table(
            source_rows[batch_index::3],
            data_dir / f"{table_name}.parquet" / f"{batch_index}.parquet",
        )
        if 0 < batch_index <= writes_per_batch:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                fail_after_write(patch, batch_index)
                query(spark, str(data_dir), str(work_dir))
        result_df = query(spark, str(data_dir), str(work_dir))

    assert_matches_sql(result_df, expected_sql, awkward_dir)
    if query in QUARANTINE_CASES:
        quarantine_dir, quarantine_sql = QUARANTINE_CASES[query]
        assert_matches_sql(
            Table(spark, str(work_dir / quarantine_dir)).read(),
            quarantine_sql,
            awkward_dir,
        )
    if table_name in ("chat_events", "api_requests"):
        assert any(work_dir.rglob("*.changelog")), "the ids should be kept in RocksDB"
