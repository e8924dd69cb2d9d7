"""Tests that a splitter UDF processes long documents in small batches."""

import tracemalloc

from passagework.operators.documents import explode_chunks, make_udf_chunker
from passagework.session import PYTHON_BATCH_BYTES_CONF, limit_arrow_batch_size
from tests.comparing import collect_sorted_rows


def test_chunks_do_not_accumulate_in_python_memory(spark):
    def report_memory(text):
        tracemalloc.start()
        chunks = [{"chunk_text": text.upper(), "chunk_index": "0"}]
        if text.startswith("199 "):
            chunks[0]["chunk_index"] = str(tracemalloc.get_traced_memory()[0])
            tracemalloc.stop()
        return chunks

    content_expr = "concat(id, repeat(' word', 40000)) AS content"
    documents_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) AS source", content_expr
    )
    memory_samples = collect_sorted_rows(
        explode_chunks(documents_df, make_udf_chunker(report_memory)), "chunk_index"
    )
    assert len(memory_samples) == 200
    assert 0 < max(int(size) for (size,) in memory_samples) < 25 << 20


def test_configured_batch_size_is_not_overridden(spark, configure):
    configure({PYTHON_BATCH_BYTES_CONF: "12345"})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(PYTHON_BATCH_BYTES_CONF) == "12345"
