"""Tests for ingesting files from disk: reruns, failure recovery and scheduled refresh."""

import os

import pytest
from pyspark.errors import PythonException, StreamingQueryException

from passagework.functions.chunking import ChunkSettings
from passagework.jobs.application import Application
from passagework.jobs.index_upkeep import StaleIndexError
from passagework.sources.datasets import SCHEMAS, Dataset
from passagework.sources.files import (
    DEFAULT_TEMP_FILE_PATTERN,
    scan_hidden_files,
    scan_files,
)
from passagework.streaming.ingestion import FileIngestionStream
from tests.comparing import collect_sorted_rows
from tests.doubles import CountingEmbedder, at, make_questions_df, fail_after_write


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing (é) 5%"
    (folder / "year=2025").mkdir(parents=True)
    (folder / "a.txt").write_text("one two three four five")
    return folder


@pytest.fixture
def files(spark, landing):
    return scan_files(spark, str(landing), streaming=True)


@pytest.fixture
def app(spark, tmp_path):
    output = str(tmp_path / "output")
    embedder = CountingEmbedder(spark)
    return Application(spark, output, settings=ChunkSettings(3, 1), embedder=embedder)


FIRST_CHUNKS = [("a.txt::0", "one two three"), ("a.txt::1", "three four five")]


def stored(app):
    return collect_sorted_rows(app.chunks.read(), "chunk_id", "content")


def test_scan_is_recursive_and_returns_unescaped_relative_paths(spark, landing):
    (landing / "year=2025" / "50%20 + café.gz").write_bytes(b"not zipped\r\n\xff")
    (landing / "empty.txt").touch()
    assert collect_sorted_rows(scan_files(spark, str(landing)), "path", "content") == [
        ("a.txt", b"one two three four five"),
        ("year=2025/50%20 + café.gz", b"not zipped\r\n\xff"),
    ]


def test_reads_hidden_files_and_skips_temp_files(spark, app, landing):
    expected_paths = [
        "_archive/b.txt",
        "_top",
        "a.txt",
        "hr/.notes é%20.txt",
        "hr/_index.txt",
        "hr/_x=1",
    ]
    for path in [*expected_paths, "hr/_metadata", "hr/c.txt.part", "hr/.d.tmp"]:
        (landing / path).parent.mkdir(exist_ok=True)
        (landing / path).write_text(path)
    (landing / "_empty").touch()
    expected_paths = sorted([*expected_paths, "hr/_metadata"])
    scanned = scan_files(spark, str(landing), unfinished=DEFAULT_TEMP_FILE_PATTERN)
    assert collect_sorted_rows(scanned, "path", "content") == [
        (path, path.encode()) for path in expected_paths
    ]

    stream = scan_files(
        spark, str(landing), streaming=True, unfinished=DEFAULT_TEMP_FILE_PATTERN
    )
    app.ingestion.run(
        stream, scan_hidden_files(spark, str(landing), DEFAULT_TEMP_FILE_PATTERN)
    )
    assert stored(app) == [(f"{path}::0", path) for path in expected_paths]


def test_backlog_commits_incrementally_and_keeps_earliest_delivery(
    spark, app, tmp_path, monkeypatch
):
    batches = [
        [("a", 2, "rewritten"), ("b", 0, "b"), ("b", 0, "b")],
        [("a", 1, "first")],
    ]
    for batch in batches:
        rows = [
            (path, at(hour), len(text), text.encode()) for path, hour, text in batch
        ]
        deliveries = spark.createDataFrame(rows, SCHEMAS["raw_files"]).coalesce(1)
        deliveries.write.parquet(f"{tmp_path}/raw_files.parquet", mode="append")
    backlog = Dataset(spark, str(tmp_path)).deliveries(batch_bytes=1)
    fail_after_write(monkeypatch)
    with pytest.raises(StreamingQueryException):
        app.ingestion.run(backlog)
    assert stored(app) == [("b::0", "b")]
    app.ingestion.run(backlog)
    assert stored(app) == [("a::0", "first"), ("b::0", "b")]


def test_rerun_ingests_only_new_files_regardless_of_mtime(app, landing, files):
    app.ingestion.run(files)
    app.ingestion.run(files)
    assert stored(app) == FIRST_CHUNKS
    assert app.chunks.read().select("ingested_at").distinct().count() == 1

    (landing / "a.txt").write_text("rewritten")
    (landing / "year=2025" / "b 1%.txt").write_text("late")
    os.utime(landing / "year=2025" / "b 1%.txt", (1e9, 1e9))
    app.ingestion.run(files)
    assert stored(app) == [*FIRST_CHUNKS, ("year=2025/b 1%.txt::0", "late")]


def test_failure_before_checkpoint_commit_creates_no_duplicates(
    app, files, monkeypatch
):
    fail_after_write(monkeypatch)
    with pytest.raises(StreamingQueryException):
        app.ingestion.run(files)
    app.ingestion.run(files)
    assert stored(app) == FIRST_CHUNKS


def test_restarts_after_crash_during_first_offset_write(app, files, tmp_path):
    offsets = tmp_path / "output" / "progress" / "stream" / "offsets"
    offsets.mkdir(parents=True)
    (offsets / ".0.unfinished.tmp").touch()
    app.ingestion.run(files)
    assert stored(app) == FIRST_CHUNKS


def test_lost_checkpoint_creates_no_duplicates(app, files, tmp_path):
    app.ingestion.run(files)
    FileIngestionStream(app.chunks, str(tmp_path / "other_progress")).run(files)
    assert stored(app) == FIRST_CHUNKS


def test_streaming_ingestion_picks_up_new_files_and_resumes(app, landing, files):
    query = app.ingestion.start(files, every="50 milliseconds")
    try:
        query.processAllAvailable()
        (landing / "_uploading").write_text("b")
        (landing / "_uploading").rename(landing / "b.txt")
        query.processAllAvailable()
    finally:
        query.stop()
    assert stored(app) == [*FIRST_CHUNKS, ("b.txt::0", "b")]
    (landing / "c.txt").write_text("c")
    app.ingestion.run(files)
    assert stored(app) == [*FIRST_CHUNKS, ("b.txt::0", "b"), ("c.txt::0", "c")]


def test_streaming_sync_indexes_appended_chunks(app, landing, files):
    app.ingestion.run(files)
    query = app.start_syncing(every="50 milliseconds")
    try:
        query.processAllAvailable()
        (landing / "b.txt").write_text("b")
        app.ingestion.run(files)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(app.index.entries(), "chunk_id", "content") == [
        *FIRST_CHUNKS,
        ("b.txt::0", "b"),
    ]
    assert app.index.embedder.take_count() == 3


def test_sync_detects_index_drift_and_full_sync_repairs_it(app, files):
    app.refresh(files)
    app.index.table.replace(app.index.entries().limit(1))
    with pytest.raises(StaleIndexError, match="missing=1"):
        app.sync()
    app.sync(full=True)
    assert (
        collect_sorted_rows(app.index.entries(), "chunk_id", "content") == FIRST_CHUNKS
    )


def test_refresh_detects_chunks_missing_from_index(app, landing, files, monkeypatch):
    app.refresh(files)
    (landing / "b.txt").write_text("b")
    monkeypatch.setattr(app.index, "add_chunks", lambda *_, **__: None)
    with pytest.raises(StaleIndexError):
        app.refresh(files)


def test_refresh_embeds_only_new_chunks(app, landing, files):
    app.refresh(files)
    assert app.index.embedder.take_count() == 2
    commits = app.chunks.version, app.index.table.latest()
    app.refresh(files)
    assert (app.chunks.version, app.index.table.latest()) == commits

    (landing / "b.txt").write_text("b")
    app.ingestion.run(files)
    app.refresh(files)
    assert app.index.embedder.take_count() == 1
    assert collect_sorted_rows(app.index.entries(), "chunk_id", "content") == stored(
        app
    )


def test_refresh_does_not_sync_after_failed_ingestion(app, files, monkeypatch):
    fail_after_write(monkeypatch)
    with pytest.raises(StreamingQueryException):
        app.refresh(files)
    assert not app.index.is_ready()


def test_answer_fails_when_index_build_is_incomplete(spark, app, landing, files):
    (landing / "b.txt").write_text("poison")
    with pytest.raises(PythonException):
        app.run(files, make_questions_df(spark, "two?"))
    with pytest.raises(FileNotFoundError):
        app.answer(make_questions_df(spark, "two?"))
