"""K-means clustering of dense vectors into index cells by direction (Lloyd, 1982).

Indexes need thousands of clusters. Assigning a batch to that many with one matrix multiplication
is far faster than the row-by-row distance computation in `pyspark.ml.clustering.KMeans`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.vectors import get_vector_dimension
from passagework.models.matrices import (
    dense_column,
    split_row_blocks,
    to_matrix,
    unit_rows,
)

# Centroids are broadcast to every task, so they are limited to this many values (256 MB).
MAX_CENTROID_VALUES = 1 << 25
# Training has converged once at most this fraction of the vectors would be reassigned.
CONVERGENCE_THRESHOLD = 0.03
SEED = 7


@dataclass(frozen=True)
class KMeansResult:
    """A fitted k-means model.

    Attributes:
        guides: centroids used for assignment; a unit vector belongs to the nearest one.
        centres: mean of the vectors assigned to each cluster.
    """

    guides: np.ndarray
    centres: np.ndarray

    def membership(self, embedding: Column | str) -> Column:
        """Return a struct of the assigned `cell` and the squared `distance` to its mean."""

        @F.arrow_udf("struct<cell: int, distance: double>")
        def assign_cluster(vectors: pa.Array) -> pa.Array:
            unit_vectors = unit_rows(to_matrix(vectors))
            labels = _nearest(unit_vectors, self.guides)
            distances = np.square(unit_vectors - self.centres[labels]).sum(axis=1)
            return pa.StructArray.from_arrays([labels, distances], ["cell", "distance"])

        return assign_cluster(embedding)

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the `cell` id and `centre` of each cluster."""
        cluster_ids = np.arange(len(self.centres), dtype=np.int32)
        table = pa.table({"cell": cluster_ids, "centre": dense_column(self.centres)})
        return spark.createDataFrame(table).coalesce(1)


def train_kmeans(
    vectors: DataFrame, num_rows: int, cells: int, iterations: int = 30
) -> KMeansResult:
    """Fit at most `cells` clusters to `num_rows` materialized rows with a valid `embedding`.

    Training stops on convergence or after `iterations` passes. Empty clusters are dropped.
    """
    prev_centroids = centroids = _sample_initial_centroids(vectors, num_rows, cells)
    for iteration in range(iterations if num_rows else 0):
        sums, counts, reassigned = _compute_cluster_stats(
            vectors, centroids, prev_centroids
        )
        if iteration and reassigned.sum() <= CONVERGENCE_THRESHOLD * num_rows:
            break
        prev_centroids = centroids[counts > 0]
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return KMeansResult(prev_centroids, centroids)


def _sample_initial_centroids(
    vectors: DataFrame, num_rows: int, cells: int
) -> np.ndarray:
    """Randomly sample distinct vectors, since duplicates would seed the same cluster."""
    if not num_rows:
        return np.empty((0, 0))
    if cells > (max_cells := MAX_CENTROID_VALUES // get_vector_dimension(vectors)):
        raise ValueError(
            f"{cells} centres of this width are too large to broadcast; {max_cells} fit"
        )
    sampled = (
        vectors.select("embedding")
        .sample(min((4 * cells + 100) / num_rows, 1.0), SEED)
        .distinct()
    )
    return unit_rows(
        to_matrix(sampled.orderBy(F.xxhash64("embedding")).limit(cells).toArrow()[0])
    )


def _compute_cluster_stats(
    vectors: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cluster's vector sum, size and number of vectors reassigned to it."""
    shape = (len(centroids), centroids.shape[1] + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros(shape)
        for batch in batches:
            unit_vectors = unit_rows(to_matrix(batch["embedding"]))
            labels = _nearest(unit_vectors, centroids)
            is_reassigned = labels != _nearest(unit_vectors, prev_centroids)
            np.add.at(
                stats,
                labels,
                np.column_stack([unit_vectors, np.ones(len(labels)), is_reassigned]),
            )
        flat_indices = np.flatnonzero(stats)
        yield pa.record_batch(
            {"place": flat_indices, "value": stats.flat[flat_indices]}
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        aggregate_partition, "place bigint, value double"
    )
    flat_indices, values = partial_sums.groupBy("place").sum("value").toArrow().columns
    totals = np.zeros(shape)
    totals.flat[np.asarray(flat_indices)] = values
    return totals[:, :-2], totals[:, -2], totals[:, -1]


def _nearest(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    blocks = split_row_blocks(len(unit_vectors), len(centroids))
    labels = [
        (unit_vectors[block] @ centroids.T - half_sq_norms).argmax(axis=1)
        for block in blocks
    ]
    return np.concatenate(labels).astype(np.int32)
