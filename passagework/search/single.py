"""Search for a single query string and join the hits with selected chunk table columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.operators.chunk_table import get_latest_chunks
from passagework.search.cell_index import IVFIndex
from passagework.search.inverted import SlotIndex
from passagework.search.vector_index import VectorIndex

_HIT_SCHEMA = pa.schema(
    {"rank": pa.int32(), "chunk_id": pa.string(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SingleSearch:
    """Searches a vector `index` and looks up the hits in its chunk table.

    `shortcut` is an optional secondary index, kept in sync with `index`, that avoids a full scan.
    Without one, every vector is scanned.
    """

    index: VectorIndex
    chunks: DataFrame
    shortcut: IVFIndex | SlotIndex | None = None

    def search(
        self,
        query: str,
        columns: Sequence[str] = ("source", "content"),
        num_results: int = 3,
    ) -> DataFrame:
        """Return the top chunks with `rank`, `chunk_id`, the requested `columns` and `score`.

        Column names are deduplicated, and their values come from each chunk's latest row.
        """
        if num_results < 1:
            raise ValueError(f"num_results must be at least 1, got {num_results}")
        if missing := [name for name in columns if name not in self.chunks.columns]:
            raise ValueError(f"the chunk table has no column {', '.join(missing)}")
        extra_cols = [name for name in dict.fromkeys(columns) if name != "chunk_id"]
        hits = self._nearest(query, num_results)
        ranked = [
            dict(zip(_HIT_SCHEMA.names, (rank, *hit)))
            for rank, hit in enumerate(hits, 1)
        ]
        hits_df = self.chunks.sparkSession.createDataFrame(
            pa.Table.from_pylist(ranked, _HIT_SCHEMA)
        )
        latest_df = get_latest_chunks(
            self.chunks.where(F.col("chunk_id").isin([key for key, _ in hits]))
        )
        output_cols = [
            hits_df["rank"],
            "chunk_id",
            *(latest_df[name] for name in extra_cols),
            hits_df["score"],
        ]
        return hits_df.join(latest_df, "chunk_id", "left").select(output_cols)

    def _nearest(self, query: str, k: int) -> list[tuple[str, float]]:
        query_df = self.chunks.sparkSession.range(1, numPartitions=1).toDF("query_id")
        query_df = query_df.withColumn("query", F.lit(query))
        if isinstance(self.shortcut, SlotIndex):
            self.index.check_model()
            return self.shortcut.nearest(
                np.asarray(self.index.embedder.embed([query]))[0], k
            )
        if self.shortcut:
            hits_df = self.shortcut.search(self.index.embed_questions(query_df), k)
        else:
            hits_df = self.index.search(query_df, k)
        return [(hit.chunk_id, hit.score) for hit in hits_df.orderBy("rank").take(k)]
