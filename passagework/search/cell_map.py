"""Lightweight IVF metadata that tasks use to route each question to its nearest cells."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.vectors import SCORE_DECIMALS
from passagework.models.matrices import (
    ArrowColumn,
    split_row_blocks,
    to_matrix,
    unit_rows,
)
from passagework.search.grid import ID_BYTES, GridJoin

# The metadata is sent to every task, so the number of (model, cell) pairs is capped.
MAX_METADATA_ROWS = 1 << 20

# Slightly larger than the maximum error from rounding a cosine to SCORE_DECIMALS.
_ROUNDING_TOLERANCE = 0.501 / 10**SCORE_DECIMALS


@dataclass(frozen=True)
class IVFMetadata:
    """Normalized centroids (`centres`) and statistics per non-empty model and cell (`cells`).

    Each row of `cells` has `model_id`, `cell`, the number of `entries`, their `sole_source` if they
    all share one, and the cell's `shard`. Cells are packed into a few shards of about `shard_size`
    entries, so a question is shuffled once per shard rather than once per probed cell.
    """

    centres: np.ndarray
    cells: pd.DataFrame
    shard_size: int

    @classmethod
    def of(cls, entries: DataFrame, centroids: np.ndarray) -> IVFMetadata:
        """Build the metadata from cell-assigned `entries` without reading their vectors."""
        sole_source = F.when(F.min("source") == F.max("source"), F.min("source"))
        cell_stats = entries.groupBy("model_id", "cell").agg(
            F.count("*").alias("entries"), sole_source.alias("sole_source")
        )
        cells = (
            cell_stats.limit(MAX_METADATA_ROWS + 1)
            .toArrow()
            .to_pandas()
            .sort_values("cell")
        )
        if len(cells) > MAX_METADATA_ROWS:
            raise ValueError(
                "too many models share this index; build one index per model"
            )
        spark = entries.sparkSession
        cell_sizes = cells.groupby("cell")["entries"].sum()
        num_bytes = int(cell_sizes.sum()) * (4 * centroids.shape[1] + ID_BYTES)
        shard_size = max(
            ceil(cell_sizes.sum() / GridJoin.of(spark, num_bytes, num_bytes).shards), 1
        )
        shard_by_cell = (cell_sizes.cumsum() - cell_sizes) // shard_size
        cells = cells.assign(shard=cells["cell"].map(shard_by_cell))
        return cls(centroids.astype(np.float32), cells, shard_size)

    def route(self, excluded_source: Column, probes: Column) -> Column:
        """Route a question to its `probes` nearest cells, returning one struct per target `shard`.

        Each struct counts the `entries` in the shard's probed cells. A list of those cells would
        grow with the index, so they are identified by the distance threshold `reach` instead.
        Cells with no entries for the question's model, or only entries from `excluded_source`,
        are skipped.
        """

        @F.arrow_udf("array<struct<shard: bigint, reach: double, entries: bigint>>")
        def route(
            vectors: pa.Array, models: pa.Array, excluded: pa.Array, n: pa.Array
        ) -> pa.Array:
            empty_batch = tuple(np.empty(0, dtype) for dtype in (int, int, float, int))
            batches = [
                empty_batch,
                *self._visits(vectors, models, excluded, np.asarray(n)),
            ]
            question_rows, *fields = map(np.concatenate, zip(*batches))
            order = np.argsort(question_rows, kind="stable")
            offsets = np.searchsorted(question_rows[order], np.arange(len(vectors) + 1))
            structs = pa.StructArray.from_arrays(fields, ["shard", "reach", "entries"])
            return pa.ListArray.from_arrays(offsets, structs.take(order))

        return route("embedding", "model_id", excluded_source, probes)

    def only(self, cell_ids: np.ndarray) -> IVFMetadata:
        """Return the metadata filtered to `cell_ids`."""
        return replace(self, cells=self.cells[self.cells["cell"].isin(cell_ids)])

    def reached(self, questions: pa.Table) -> pa.Array:
        """Return the ids of the cells within each question's `reach` distance threshold.

        Cells that contain only the question's `avoided` source are excluded.
        """
        thresholds = np.asarray(questions["reach"])
        cell_ids = self.cells["cell"].to_numpy(np.int32)
        cell_lists = [pa.array([[]], pa.list_(pa.int32()))]
        list_indices = np.zeros(len(thresholds), int)
        num_lists = 1
        routing_cols = questions.select(["embedding", "model_id", "avoided"]).columns
        for rows, cell_rows, distances in self._farness(*routing_cols):
            is_probed = _within(distances, thresholds[rows])
            offsets = np.append(0, np.cumsum(np.count_nonzero(is_probed, axis=1)))
            columns = np.flatnonzero(is_probed) % len(cell_rows)
            cell_lists.append(
                pa.ListArray.from_arrays(offsets, cell_ids[cell_rows][columns])
            )
            list_indices[rows], num_lists = num_lists + np.arange(
                len(rows)
            ), num_lists + len(rows)
        return pa.concat_arrays(cell_lists).take(list_indices)

    def _visits(
        self,
        vectors: pa.Array,
        models: pa.Array,
        excluded: pa.Array,
        probes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (question row, shard, distance threshold, entry count) arrays per question block."""
        shards, sizes = (
            self.cells[name].to_numpy(np.int64) for name in ("shard", "entries")
        )
        for rows, cell_rows, distances in self._farness(vectors, models, excluded):
            kth = np.minimum(probes[rows], len(cell_rows)) - 1
            thresholds = np.partition(distances, np.unique(kth))[
                np.arange(len(rows)), kth
            ]
            # Round so that floating-point noise, which depends on the other rows in the matrix
            # product, cannot flip a near tie.
            thresholds = np.round(thresholds, SCORE_DECIMALS)
            starts = np.flatnonzero(np.diff(shards[cell_rows], prepend=-1))
            counts = np.add.reduceat(
                _within(distances, thresholds) * sizes[cell_rows], starts, axis=1
            )
            row, column = np.nonzero(counts)
            yield rows[row], shards[cell_rows[starts[column]]], thresholds[row], counts[
                row, column
            ]

    def _farness(
        self, vectors: ArrowColumn, models: ArrowColumn, excluded: ArrowColumn
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of question row indices, their model's row indices in `cells`, and distances.

        Distance is the negated cosine similarity to the centroid. It is infinite for a cell that
        contains only the excluded source.
        """
        vectors = to_matrix(vectors)
        models = np.asarray(models)
        source_codes, sources = pd.factorize(self.cells["sole_source"])
        excluded_codes = sources.get_indexer(excluded.to_pandas())
        for model, cell_rows in self.cells.groupby("model_id").indices.items():
            question_rows = np.flatnonzero(models == model)
            cell_sources = source_codes[cell_rows]
            centroids = self.centres[self.cells["cell"].to_numpy()[cell_rows]].astype(
                np.float64
            )
            for block in split_row_blocks(len(question_rows), len(cell_rows)):
                rows = question_rows[block]
                distances = -unit_rows(vectors[rows]) @ centroids.T
                distances[
                    (cell_sources >= 0) & (cell_sources == excluded_codes[rows, None])
                ] = np.inf
                yield rows, cell_rows, distances


def _within(distances: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return distances < thresholds[:, None] + _ROUNDING_TOLERANCE
