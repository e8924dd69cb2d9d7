"""Embed text columns with a pluggable model."""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.text import has_words, strip
from passagework.functions.vectors import DENSE_TYPE, SPARSE_TYPE
from passagework.models.embedders import Embedder
from passagework.models.matrices import dense_column, sparse_column
from passagework.models.portions import split_texts_by_bytes
from passagework.session import limit_arrow_batch_size

EMBEDDING_BATCH_SIZE = 4096


def embed(df: DataFrame, embedder: Embedder, text_column: str = "content") -> DataFrame:
    """Add the `embedding` of a text column and the embedder's `model_id`.

    Null texts get a null vector and are never sent to the model. Texts are deduplicated within
    each batch, and each model call is limited by both text count and size in bytes.
    """
    to_column = sparse_column if embedder.sparse else dense_column

    @F.arrow_udf(SPARSE_TYPE if embedder.sparse else DENSE_TYPE)
    def embed_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        text_slices = split_texts_by_bytes(encoded.dictionary)
        batches = (
            batch
            for text_slice in text_slices
            for batch in batched(text_slice.to_pylist(), EMBEDDING_BATCH_SIZE)
        )
        vectors = [to_column(np.asarray(embedder.embed(batch))) for batch in batches]
        return pa.concat_arrays([to_column(np.empty((0, 0))), *vectors]).take(
            encoded.indices
        )

    limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not rerun it for each downstream vector filter.
    embedding = embed_batch.asNondeterministic()(text_column)
    return df.withColumns(
        {"embedding": embedding, "model_id": F.lit(embedder.model_id)}
    )


def clean_questions(questions: DataFrame) -> DataFrame:
    """Drop questions whose `query` is null or blank, and strip whitespace from the rest."""
    return questions.where(has_words("query")).withColumn("query", strip("query"))
