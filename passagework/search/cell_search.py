"""IVF search, split into routing and scoring stages that can be measured separately."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagework.functions.vectors import is_nonzero_vector
from passagework.models.matrices import to_matrix
from passagework.operators.relational import top_n_per_key
from passagework.search.blocks import ScanKernel
from passagework.search.cell_map import IVFMetadata
from passagework.search.grid import GridJoin
from passagework.search.ranking import RankingSpec
from passagework.search.scorers import dense_cosine
from passagework.session import get_task_slots
from passagework.sources.workspace import materialize

# By default each question probes this fraction of the cells, and at least MIN_PROBES.
DEFAULT_PROBE_FRACTION = 0.15
MIN_PROBES = 20
# Cells larger than this multiple of the mean size are checked for duplicate vectors.
CELL_SKEW_FACTOR = 16
# Maximum number of probed cells to push down as a filter, letting the scan skip other row groups.
MAX_PUSHDOWN_CELLS = 10_000
# Batches of up to this many questions have their cells resolved up front and share one bucket.
SMALL_QUERY_BATCH_SIZE = 256


class IVFSearcher:
    """Searches a snapshot of an IVF index according to a `RankingSpec`."""

    def __init__(
        self, entries: DataFrame, centres: np.ndarray, ranking: RankingSpec
    ) -> None:
        self._ranking = ranking
        self._entries = entries
        self._avoided = (
            F.col("source") if ranking.different else F.lit(None).cast("string")
        )
        self.map = IVFMetadata.of(entries, centres)
        sizes = self.map.cells.groupby("cell")["entries"].sum()
        if skewed_cells := sizes.index[
            sizes > CELL_SKEW_FACTOR * sizes.mean()
        ].tolist():
            self._entries = self._without_surplus_copies(skewed_cells)
            self.map = IVFMetadata.of(self._entries, centres)

    @property
    def default_probes(self) -> int:
        """Default cells to probe per question. A fixed count would lose recall as the index grows."""
        return max(ceil(DEFAULT_PROBE_FRACTION * len(self.map.centres)), MIN_PROBES)

    def route(self, questions: DataFrame, probes: Column) -> DataFrame:
        """Return the questions with a nonzero embedding and their `route` (see `IVFMetadata.route`).

        At least k cells are probed, each containing a candidate, so a question gets k hits
        whenever the index has that many candidates for it.
        """
        valid_questions = questions.where(is_nonzero_vector("embedding"))
        route = self._route(probes).alias("route")
        return materialize(
            valid_questions.select(*self._ranking.question_columns, route)
        )

    def route_efforts(
        self, questions: DataFrame, probe_counts: Sequence[int]
    ) -> DataFrame:
        """Like `route` for the largest of `probe_counts`, with statistics for each probe count.

        `reaches` holds the distance thresholds and `pairs` the candidate counts. The largest route
        is a superset of the others, so one shuffle of the questions serves all probe counts.
        """
        routes = F.array(
            *(self._route(F.lit(probes)) for probes in probe_counts)
        ).alias("routes")
        columns = self._ranking.question_columns
        routed = questions.where(is_nonzero_vector("embedding")).select(
            *columns, routes
        )

        def count_candidates(route: Column) -> Column:
            return F.aggregate(
                route["entries"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
            )

        return materialize(
            routed.select(
                *columns,
                F.col("routes")[probe_counts.index(max(probe_counts))].alias("route"),
                F.transform("routes", lambda route: F.get(route, 0)["reach"]).alias(
                    "reaches"
                ),
                F.transform("routes", count_candidates).alias("pairs"),
            )
        )

    def hits(self, routed: DataFrame) -> DataFrame:
        """Return the top-k entries from each question's probed cells."""
        return self._ranking.best(self._meet(routed, *self._sweep(routed)))

    def scores_by_effort(self, routed: DataFrame) -> DataFrame:
        """Return `query_id`, `effort` and `score` for the top-k hits at each probe count.

        `routed` must come from `route_efforts`. `effort` is the probe count's 1-based position.
        """
        search_cells = self._sweep(routed)[0]

        def scan_kernel(
            questions: pa.Table, blocks: Iterable[pa.Table]
        ) -> Iterator[pa.Table]:
            blocks = list(blocks)
            base_questions = questions.drop_columns(["reach", "reaches"])
            for effort, thresholds in enumerate(to_matrix(questions["reaches"]).T, 1):
                for hits in search_cells(
                    base_questions.append_column("reach", [thresholds]), blocks
                ):
                    efforts = np.full(hits.num_rows, effort, np.int32)
                    yield hits.select(["query_id", "score"]).add_column(
                        1, "effort", [efforts]
                    )

        schema = StructType([routed.schema["query_id"]]).add("effort", "integer")
        scores = self._meet(routed, scan_kernel, schema.add("score", "double"))
        top_k = top_n_per_key(
            scores, ["query_id", "effort"], F.desc("score"), n=self._ranking.k
        )
        return top_k.drop("rank")

    def _route(self, probes: Column) -> Column:
        return self.map.route(self._avoided, F.greatest(probes, F.lit(self._ranking.k)))

    def _sweep(self, routed: DataFrame) -> tuple[ScanKernel, StructType]:
        """Return a kernel that searches the cells within each question's `reach`, and its schema."""
        ranking = replace(self._ranking, among="cell")
        metadata = self.map
        join_spec = ranking.comparison(routed, self._entries, dense_cosine)

        def scan_kernel(
            questions: pa.Table, blocks: Iterable[pa.Table]
        ) -> Iterator[pa.Table]:
            if blocks := list(blocks):
                local_metadata = metadata.only(
                    np.unique(pa.concat_tables(blocks)["cell"])
                )
                with_cells = questions.append_column(
                    "cell", local_metadata.reached(questions)
                )
                yield from join_spec.sweep(with_cells, blocks)

        return scan_kernel, join_spec.schema

    def _meet(
        self, routed: DataFrame, scan_kernel: ScanKernel, schema: StructType
    ) -> DataFrame:
        """Co-partition the questions with the shards they are routed to and apply `scan_kernel`."""
        ranking = replace(self._ranking, among="cell")
        metadata = self.map
        routed = routed.withColumn("avoided", self._avoided)
        shard_queries = routed.select("*", F.inline("route")).drop("route", "entries")
        entries = self._entries.select(ranking.entry_columns)
        by_shard, by_cell, total_splits = self._pieces()
        num_query_buckets = max(get_task_slots(routed.sparkSession) // total_splits, 1)
        if (probed_cells := self._cells_of_few(routed)) is not None:
            num_query_buckets = 1
            if len(probed_cells) <= min(MAX_PUSHDOWN_CELLS, len(metadata.centres) / 2):
                entries = entries.where(F.col("cell").isin(probed_cells))

        def assign_splits(
            df: DataFrame, lookup: pa.Table, key: str, split_id: Column
        ) -> DataFrame:
            joined = df.join(F.broadcast(df.sparkSession.createDataFrame(lookup)), key)
            return joined.withColumn("shard", split_id).drop("first_piece", "pieces")

        start = F.col("first_piece")
        count = F.col("pieces")
        return GridJoin(num_query_buckets, total_splits).meet(
            assign_splits(
                shard_queries,
                by_shard,
                "shard",
                F.explode(F.sequence(start, start + count - 1)),
            ),
            assign_splits(
                entries, by_cell, "cell", start + F.pmod(F.hash(*ranking.key), count)
            ),
            ["query_id"],
            scan_kernel,
            schema,
            right_order="cell",
        )

    def _pieces(self) -> tuple[pa.Table, pa.Table, int]:
        """Return lookup tables of split ranges by shard and by cell, and the total split count.

        A shard that contains an oversized cell is divided into several splits to reduce skew.
        """
        cells = self.map.cells
        sizes = cells.groupby("shard", as_index=False)["entries"].sum()
        splits = np.maximum(np.round(sizes["entries"] / self.map.shard_size), 1)
        by_shard = sizes[["shard"]].assign(
            pieces=splits, first_piece=splits.cumsum() - splits
        )
        by_cell = (
            cells[["cell", "shard"]]
            .drop_duplicates()
            .merge(by_shard)
            .drop(columns="shard")
        )
        total_splits = max(int(splits.sum()), 1)
        return (
            pa.table(by_shard.astype("int32")),
            pa.table(by_cell.astype("int32")),
            total_splits,
        )

    def _cells_of_few(self, routed: DataFrame) -> list[int] | None:
        """Return all probed cell ids, or None for more than `SMALL_QUERY_BATCH_SIZE` questions."""
        threshold = F.get("route", 0)["reach"].alias("reach")
        queries = routed.select("embedding", "model_id", "avoided", threshold).dropna(
            subset="reach"
        )
        batch = queries.limit(SMALL_QUERY_BATCH_SIZE + 1).toArrow()
        if batch.num_rows > SMALL_QUERY_BATCH_SIZE:
            return None
        return self.map.reached(batch).flatten().unique().to_pylist()

    def _without_surplus_copies(self, cell_ids: list[int]) -> DataFrame:
        """Drop duplicate vectors in `cell_ids` that would always lose the tie-break to smaller ids."""
        dedup_key = ["model_id", "embedding"]
        ranking = self._ranking
        skewed = self._entries.where(F.col("cell").isin(cell_ids))
        if ranking.different:
            skewed = top_n_per_key(
                skewed, [*dedup_key, ranking.different], "chunk_id", n=ranking.k
            )
        pruned = top_n_per_key(
            skewed, dedup_key, "chunk_id", n=ranking.useful_copies
        ).drop("rank")
        return self._entries.where(~F.col("cell").isin(cell_ids)).unionByName(
            materialize(pruned)
        )
