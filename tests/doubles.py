"""Test data builders, and test doubles for call counting and fault injection."""

import sys
from datetime import UTC, datetime, timedelta

from pyspark import cloudpickle

from passagework.models.embedders import HashingEmbedder
from passagework.sources.catalog import CatalogTable
from passagework.sources.datasets import SCHEMAS
from passagework.sources.tables import KeyedTable, Table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def at(hours):
    """Return the timestamp `hours` hours after 2025-04-01 00:00 UTC."""
    return datetime(2025, 4, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_chunks_df(spark, *rows):
    """Build a chunks DataFrame from (source, chunk index, content, hour) tuples."""
    records = [
        (f"{s}::{n}", s, content, str(n), at(hour)) for s, n, content, hour in rows
    ]
    return spark.createDataFrame(records, SCHEMAS["doc_chunks"])


def make_change_feed_df(spark, *rows):
    """Build a change feed for chunk index 0 from (source, content, change type, version) tuples."""
    records = [
        (f"{s}::0", s, content, "0", at(v), change_type, v, at(v))
        for s, content, change_type, v in rows
    ]
    return spark.createDataFrame(records, SCHEMAS["chunk_feed"])


def make_questions_df(spark, *texts):
    """Build a questions DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "query_id bigint, query string"
    )


class CountingEmbedder(HashingEmbedder):
    """Counts the texts it embeds, and raises on the text 'poison'."""

    def __init__(self, spark, width=1024):
        super().__init__(width)
        self._embedded = spark.sparkContext.accumulator(0)

    def embed(self, texts):
        if "poison" in texts:
            raise RuntimeError("the embedder is down")
        self._embedded.add(len(texts))
        return super().embed(texts)

    def take_count(self):
        """Return the number of texts embedded since the last call and reset the counter."""
        count, self._embedded.value = self._embedded.value, 0
        return count


class EchoGenerator:
    """Echoes its arguments, and raises on the question 'poison'."""

    def __init__(self, spark):
        self.calls = spark.sparkContext.accumulator(0)

    def generate(self, prompt, max_tokens, temperature):
        self.calls.add(1)
        if prompt.question == "poison":
            raise RuntimeError("the model is down")
        return f"{max_tokens} {temperature} {prompt.text}"


def fail_after_write(monkeypatch, nth_write=1):
    """Simulate a single crash right after the nth write, counted across all tables, commits."""
    writes = []

    def inject_failure(write):
        def write_then_fail(table, rows, **properties):
            write(table, rows, **properties)
            writes.append(table)
            if len(writes) == nth_write:
                raise InterruptedError("stopped by the test")

        return write_then_fail

    monkeypatch.setattr(Table, "append", inject_failure(Table.append))
    monkeypatch.setattr(Table, "overwrite", inject_failure(Table.overwrite))
    monkeypatch.setattr(CatalogTable, "append", inject_failure(CatalogTable.append))
    monkeypatch.setattr(KeyedTable, "merge", inject_failure(KeyedTable.merge))
