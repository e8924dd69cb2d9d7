"""An offline embedder distilled from a hosted model, using texts and their embeddings.

A token's vector is the mean embedding of the texts that contain it. It is weighted by its squared
distance from the global mean, so uninformative tokens contribute almost nothing.
A text's embedding is the sum of its token vectors. Tokens are hashed into a fixed number of
slots (the hashing trick), which bounds the model size without dropping any token.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.vectors import (
    DENSE_TYPE,
    dot,
    aggregate_per_dimension,
    l2_normalize,
)
from passagework.models.matrices import to_matrix, unit_rows
from passagework.models.tokens import token_set
from passagework.sources.tables import Table
from passagework.sources.workspace import materialize

# The model is shipped to every task, so limit the slot count to fit this many values (256 MB).
MAX_MODEL_VALUES = 1 << 26


class TokenEmbedder:
    """An `Embedder` that sums stored token vectors. `used_slots` must be in ascending order."""

    sparse = False

    def __init__(
        self, model_id: str, slots: int, used_slots: np.ndarray, vectors: np.ndarray
    ) -> None:
        self.model_id = model_id
        self._slots = slots
        self._used = np.append(used_slots, slots)
        self._vectors = vectors

    @classmethod
    def load(cls, table: Table) -> TokenEmbedder:
        """Load a model saved by `train_token_embedder`."""
        model = table.read().toArrow().sort_by("slot")
        properties = table.properties
        vectors = (
            to_matrix(model["vector"])
            if len(model)
            else np.empty((0, properties["width"]))
        )
        return cls(
            properties["model_id"],
            properties["slots"],
            model["slot"].to_numpy(),
            vectors,
        )

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return one unit vector per text, or a zero vector if all of its tokens are unseen."""
        return unit_rows(np.array([self._sum(text) for text in texts]), np.float32)

    def _sum(self, text: str) -> np.ndarray:
        slots = _hash_token_indices(text, self._slots)
        row_indices = np.searchsorted(self._used, slots)
        return self._vectors[row_indices[self._used[row_indices] == slots]].sum(axis=0)


def train_token_embedder(
    examples: DataFrame, width: int, table: Table, model_id: str
) -> TokenEmbedder:
    """Train a token embedder and save it to `table`.

    `examples` should be stored or cached, with `content` and a non-null, non-zero `embedding`.
    """
    slots = MAX_MODEL_VALUES // width

    @F.arrow_udf("array<int>")
    def hash_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_hash_token_indices(t, slots) for t in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    normalized_df = examples.select(
        "content", l2_normalize("embedding").alias("direction")
    )
    mean_values = normalized_df.agg(
        aggregate_per_dimension("avg", "direction", width)
    ).first()[0]
    global_mean = F.lit([value or 0.0 for value in mean_values])
    text_count = F.col("texts")

    def smoothed_offset(total: Column, mean: Column) -> Column:
        """Return the offset from the mean, adding one average text to shrink rare tokens."""
        return (total - text_count * mean) / (text_count + 1)

    vector = F.zip_with(
        "offset", global_mean, lambda offset, mean: (mean + offset) * F.col("weight")
    )
    model_df = (
        materialize(
            normalized_df.select(hash_tokens("content").alias("slots"), "direction")
        )
        .select(F.explode("slots").alias("slot"), "direction")
        .groupBy("slot")
        .agg(
            F.count("*").alias("texts"),
            aggregate_per_dimension("sum", "direction", width).alias("total"),
        )
        .withColumn("offset", F.zip_with("total", global_mean, smoothed_offset))
        .withColumn("weight", dot("offset", "offset"))
        .select("slot", vector.cast(DENSE_TYPE).alias("vector"))
    )
    table.overwrite(model_df, model_id=model_id, width=width, slots=slots)
    return TokenEmbedder.load(table)


def _hash_token_indices(text: str, slots: int) -> list[int]:
    return sorted({crc32(token.encode()) % slots for token in token_set(text)})
