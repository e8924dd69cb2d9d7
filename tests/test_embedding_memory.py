"""Test that long texts are passed to the embedder in size-limited batches."""

import numpy as np
from pyspark.sql import functions as F

from passagework.operators.embedding import embed
from tests.comparing import collect_sorted_rows


def test_embedding_batch_size_is_bounded_in_bytes(spark):
    class BatchSizeEmbedder:
        model_id, sparse = "measuring", False

        def embed(self, texts):
            return np.array([[int(text[:3]), sum(map(len, texts))] for text in texts])

    content = "concat(id + 100, repeat(' word', 10000)) AS content"
    texts = spark.range(200, numPartitions=1).selectExpr("id", content)
    embedded = embed(texts, BatchSizeEmbedder())
    rows = collect_sorted_rows(
        embedded, "id", F.col("embedding")[0], F.col("embedding")[1]
    )
    assert [(key, prefix) for key, prefix, _ in rows] == [
        (n, n + 100) for n in range(200)
    ]
    assert max(batch_bytes for _, _, batch_bytes in rows) < 2 << 20
