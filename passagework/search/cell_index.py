"""Approximate nearest neighbour search with an inverted file (IVF) index (Jegou et al., 2011).

The n dense vectors are clustered into about 2 * sqrt(n) cells, and each question is compared only
with the entries in the cells whose centroids are nearest to it.
"""

from __future__ import annotations

import logging
import uuid
from math import ceil, sqrt
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.vectors import is_nonzero_vector
from passagework.models.matrices import to_matrix, unit_rows
from passagework.search.cell_search import IVFSearcher
from passagework.search.clustering import KMeansResult, train_kmeans
from passagework.search.ranking import DEFAULT_K, RankingSpec
from passagework.sources.tables import DELETED_COLUMN, KeyedTable, Table
from passagework.sources.workspace import materialize, materialize_as_parquet

log = logging.getLogger(__name__)

CELLS_PER_SQRT_ROWS = 2
TRAINING_ITERATIONS = 10


class IVFIndex:
    """Persists the centroids and each entry's `chunk_id`, `source`, `model_id`, vector and cell.

    `probes` is the number of cells searched per question and defaults to a fixed fraction of the
    cells. A question's hits never depend on the other questions. `cells` overrides the number of
    cells, and `training_passes` caps the k-means iterations over all vectors. Several models can
    share an index if their vectors have the same dimension; vectors from different models are
    never compared.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        probes: int | None = None,
        cells: int | None = None,
        training_passes: int = TRAINING_ITERATIONS,
    ) -> None:
        self.probes = probes
        self._cells = cells
        self._training_passes = training_passes
        self._spark = spark
        self._path = path
        self._entries = KeyedTable(spark, f"{path}/entries", "chunk_id", large=True)

    def build(self, entries: DataFrame) -> IVFIndex:
        """Train the centroids and assign all entries to cells, unless the index already exists."""
        if not self._entries.exists():
            self.rebuild(entries)
        return self

    def rebuild(self, entries: DataFrame, **properties: Any) -> None:
        """Retrain the centroids and reassign all entries, publishing both atomically."""
        projected = entries.select("chunk_id", "source", "model_id", "embedding")
        valid_entries = materialize(projected.where(is_nonzero_vector("embedding")))
        num_entries = valid_entries.count()
        num_cells = self._cells or ceil(CELLS_PER_SQRT_ROWS * sqrt(num_entries))
        kmeans = train_kmeans(
            valid_entries, num_entries, num_cells, self._training_passes
        )
        centroids_dir = f"centres-{uuid.uuid4().hex}"
        Table(self._spark, f"{self._path}/{centroids_dir}").replace(
            kmeans.centre_table(self._spark)
        )
        assigned = _assign_to_cells(
            valid_entries, unit_rows(kmeans.centres.astype(np.float32))
        )
        self._entries.overwrite(assigned, centres=centroids_dir, **properties)

    def update(self, added: DataFrame, removed: DataFrame, **properties: Any) -> None:
        """Upsert `added` and delete `removed` by `chunk_id` in one commit. Deletes take precedence.

        The centroids are not retrained unless the index was built without any entries.
        """
        is_valid = is_nonzero_vector("embedding").eqNullSafe(True)
        deleted_ids = (
            removed.select("chunk_id")
            .union(added.where(~is_valid).select("chunk_id"))
            .distinct()
        )
        upserts = added.where(is_valid).join(deleted_ids, "chunk_id", "left_anti")
        if not len(centroids := self._centres()):
            self.rebuild(upserts, **properties)
            return
        deletes = deleted_ids.withColumn(DELETED_COLUMN, F.lit(True))
        changes = _assign_to_cells(upserts, centroids).unionByName(
            deletes, allowMissingColumns=True
        )
        self._entries.merge(changes, **properties)

    def follow(self, source: KeyedTable) -> None:
        """Sync incrementally from a `VectorIndex` table, rebuilding if that table was rewritten."""
        synced_version = self._entries.properties.get("source_version")
        latest_version = source.version
        changes = source.written_since(synced_version)
        if changes is None:
            self.rebuild(source.read(), source_version=latest_version)
        elif synced_version != latest_version:
            self.update(
                changes, changes.where(DELETED_COLUMN), source_version=latest_version
            )

    def compact(self, **properties: Any) -> None:
        """Compact all updates into one part sorted by cell, without retraining."""
        self._entries.replace(
            _range_partition_by_cell(self._entries.read()), **properties
        )

    def entries(self) -> DataFrame:
        """Return the indexed entries with their cell assignments."""
        return self._entries.read()

    def search(
        self, questions: DataFrame, k: int = DEFAULT_K, *extra_cols: str
    ) -> DataFrame:
        """Return the approximate top k per question, with exact cosine scores and `extra_cols`."""
        return self._hits(questions, RankingSpec(k, carry=extra_cols))

    def related(self, k: int = DEFAULT_K) -> DataFrame:
        """Return each entry's k approximate nearest neighbours (`related_id`) in other sources."""
        questions = self.entries().withColumnRenamed("chunk_id", "query_id")
        hits = self._hits(questions, RankingSpec(k, different="source"))
        return hits.toDF("chunk_id", "rank", "related_id", "score")

    def open(self, ranking: RankingSpec) -> IVFSearcher:
        """Return a searcher over the current snapshot of the index."""
        return IVFSearcher(self.entries(), self._centres(), ranking)

    def _hits(self, questions: DataFrame, ranking: RankingSpec) -> DataFrame:
        searcher = self.open(ranking)
        probes = self.probes or searcher.default_probes
        log.info(
            "Visiting %d of %d cells per question", probes, len(searcher.map.centres)
        )
        return searcher.hits(searcher.route(questions, F.lit(probes)))

    def _centres(self) -> np.ndarray:
        centroids = Table(
            self._spark, f"{self._path}/{self._entries.properties['centres']}"
        ).read()
        return unit_rows(to_matrix(centroids.toArrow().sort_by("cell")["centre"]))


def _assign_to_cells(entries: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each entry to the `cell` of its nearest centroid."""
    cell = (
        KMeansResult(centroids, centroids).membership("embedding")["cell"].alias("cell")
    )
    assigned = entries.select("chunk_id", "source", "model_id", "embedding", cell)
    return _range_partition_by_cell(materialize_as_parquet(assigned))


def _range_partition_by_cell(entries: DataFrame) -> DataFrame:
    """Range-partition by cell to enable data skipping, and by `chunk_id` to split skewed cells."""
    return entries.repartitionByRange("cell", "chunk_id").sortWithinPartitions("cell")
