"""Compare every query that has an exact result with its brute-force reference SQL."""

import pytest

from passagework.plans import (
    answering,
    answering_sql,
    chat,
    chat_sql,
    chunk_table,
    chunk_table_sql,
    evaluation,
    evaluation_sql,
    indexing,
    indexing_sql,
    ingestion,
    ingestion_sql,
    requests,
    requests_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    ingestion.ingest_documents: ingestion_sql.EARLIEST_FILE_CHUNKS,
    ingestion.hourly_refresh: ingestion_sql.REFRESHED_INDEX,
    ingestion.reingest_with_new_settings: ingestion_sql.ENTRIES_AFTER_REINGEST,
    ingestion.upsert_rewritten_files: ingestion_sql.CHUNKS_AFTER_UPSERT,
    ingestion.append_evolving_schema: ingestion_sql.SCHEMA_EVOLVED_CHUNK_TABLE,
    ingestion.file_decode_audit: ingestion_sql.DECODING_OUTCOMES,
    ingestion.chunk_text_column: ingestion_sql.TEXT_COLUMN_CHUNKS,
    ingestion.chunk_with_custom_splitter: ingestion_sql.PARAGRAPH_CHUNKS,
    ingestion.compare_chunk_settings: ingestion_sql.CHUNK_SIZES_BY_SETTING,
    chunk_table.preview_recent_chunks: chunk_table_sql.RECENT_PREVIEWS,
    chunk_table.chunk_changes: chunk_table_sql.SNAPSHOT_CHANGES,
    chunk_table.audit_chunk_table: chunk_table_sql.KEY_AUDIT,
    chunk_table.compact_chunk_table: chunk_table_sql.LATEST_LOADS,
    chunk_table.merge_change_feed: chunk_table_sql.CHUNKS_AFTER_MERGE,
    chunk_table.rechunk_stored_documents: chunk_table_sql.RECHUNKED_DOCUMENTS,
    chunk_table.chunk_version_history: chunk_table_sql.VERSION_HISTORY,
    indexing.build_vector_index: indexing_sql.INDEX_ENTRIES,
    indexing.sync_vector_index: indexing_sql.SYNC_ACTIONS,
    indexing.switch_embedding_model: indexing_sql.MODEL_HIT_COMPARISON,
    indexing.embed_questions: indexing_sql.EMBEDDED_QUESTIONS,
    indexing.index_status: indexing_sql.STATUS_BY_FOLDER,
    indexing.reconcile_index: indexing_sql.REPAIR_PLAN,
    indexing.repair_index: indexing_sql.REPAIRED_ENTRIES,
    indexing.index_sync_lag: indexing_sql.DAILY_SYNC_LAG,
    answering.answer_with_sources: answering_sql.ANSWERS_WITH_SOURCES,
    answering.files_to_answers: answering_sql.ANSWERS_FROM_FILES,
    answering.answer_reports: answering_sql.ANSWER_REPORTS,
    answering.answers_affected_by_changes: answering_sql.REVISED_ANSWERS,
    answering.render_prompts: answering_sql.PROMPTS,
    answering.generate_answers: answering_sql.GENERATED_ANSWERS,
    answering.cited_sources: answering_sql.CITED_SOURCES,
    answering.fit_context_to_budget: answering_sql.PACKED_CONTEXTS,
    requests.serve_requests: requests_sql.RESPONSES,
    requests.validate_requests: requests_sql.REQUEST_VALIDATION_RESULTS,
    requests.decode_requests: requests_sql.REQUEST_RECORDS,
    requests.encode_requests: requests_sql.CHAT_REQUESTS,
    requests.responses_to_answers: requests_sql.DISPLAYED_ANSWERS,
    requests.retry_failed_answers: requests_sql.RETRIED_CALLS,
    requests.trial_answer_settings: requests_sql.ANSWER_COMPARISON_BY_SETTING,
    chat.chat_sessions: chat_sql.UPDATED_HISTORIES,
    chat.answer_chat_messages: chat_sql.ANSWERED_HISTORIES,
    chat.frequent_questions: chat_sql.WEEKLY_TOP_QUESTIONS,
    chat.refused_questions: chat_sql.REFUSED_QUESTIONS,
    chat.cold_start_report: chat_sql.COLD_START_STATS,
    evaluation.retrieval_quality_by_k: evaluation_sql.QUALITY_BY_K,
    evaluation.chunk_settings_recall: evaluation_sql.KNOWN_PASSAGE_RECALL,
    evaluation.source_usage: evaluation_sql.SOURCE_USAGE,
    evaluation.coverage_gaps: evaluation_sql.COVERAGE_GAPS,
    evaluation.answer_grounding_audit: evaluation_sql.ANSWER_GROUNDING,
    streams.sync_continuous: streams_sql.STREAMED_INDEX,
    streams.sync_feed_stream: streams_sql.FEED_SYNCED_INDEX,
    streams.answer_stream: streams_sql.STREAMED_ANSWERS,
    streams.standing_questions_stream: streams_sql.CONTINUOUS_QUERY_HITS,
    streams.chat_history_stream: streams_sql.CONVERSATION_STATES,
    streams.request_rejects_stream: streams_sql.REQUESTS_BY_CLIENT,
    streams.endpoint_health_stream: streams_sql.HOURLY_HEALTH,
    streams.endpoint_busy_periods_stream: streams_sql.ACTIVITY_SESSIONS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_reference_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), REFERENCE_SQL_BY_QUERY[query], sample_dir
    )


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_matches_reference_sql_on_edge_case_data(spark, awkward_dir, query):
    assert_matches_sql(
        query(spark, awkward_dir), REFERENCE_SQL_BY_QUERY[query], awkward_dir
    )


@pytest.mark.parametrize(
    "query",
    [ingestion.append_evolving_schema, indexing.switch_embedding_model],
    ids=lambda query: query.__name__,
)
def test_rerun_in_same_work_dir_is_idempotent(spark, awkward_dir, tmp_path, query):
    query(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)),
        REFERENCE_SQL_BY_QUERY[query],
        awkward_dir,
    )
