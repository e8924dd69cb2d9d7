"""Entry filtering and top-k selection for search.

Each task emits at most k candidates per question, which are merged with a window function.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagework.functions.vectors import estimate_vector_bytes
from passagework.operators.relational import salted_lookup_join, top_n_per_key
from passagework.search.blocks import BlockJoinSpec, count_required_blocks
from passagework.search.leaders import HIT_BYTES
from passagework.search.scorers import ScorerFactory
from passagework.search.top_k import BlockTopK
from passagework.sources.workspace import (
    materialize_if_repartitioned,
    materialize_as_parquet,
)

DEFAULT_K = 4
# Above this fraction of distinct questions, deduplication is not worth the extra shuffles.
DISTINCT_RATIO_THRESHOLD = 0.9


@dataclass(frozen=True)
class RankingSpec:
    """Search filters and ranking options. Both sides need an `embedding`; questions a `query_id`.

    Attributes:
        k: maximum number of hits per question.
        key: entry id columns. Ties in score are broken by ascending key.
        carry: additional entry columns to return with each hit.
        same: columns where the entry must equal the question; a null in the question matches all.
        among: column where the entry's value must be in the question's list; dense vectors only.
        different: column where the entry must differ from the question.
        up_to: numeric column where the entry must be less than or equal to the question.
        before: with `up_to`, numeric column where the entry must be greater than the question.
        one_per: `carry` column to deduplicate hits on, keeping the top-scoring entry per value.
    """

    k: int = DEFAULT_K
    key: tuple[str, ...] = ("chunk_id",)
    carry: tuple[str, ...] = ()
    same: tuple[str, ...] = ("model_id",)
    among: str | None = None
    different: str | None = None
    up_to: str | None = None
    before: str | None = None
    one_per: str | None = None

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"k must be at least 1, got {self.k}")
        if (
            sum(
                option is not None
                for option in (self.different, self.up_to, self.one_per)
            )
            > 1
        ):
            raise ValueError("choose at most one of different, up_to and one_per")
        if self.one_per and self.one_per not in self.carry:
            raise ValueError(f"one_per column {self.one_per} must be carried")

    @property
    def question_columns(self) -> list[str]:
        """Question columns required by the search."""
        return ["query_id", *self._shared_columns]

    @property
    def entry_columns(self) -> list[Column | str]:
        """Entry columns required by the search."""
        names = dict.fromkeys([*self.key, *self.carry, *self._shared_columns])
        return [*names, F.xxhash64("embedding").alias("fingerprint")]

    @property
    def useful_copies(self) -> int:
        """Number of duplicates of a vector that can be hits; `different` may exclude up to k."""
        return 2 * self.k if self.different else self.k

    def search_all(
        self, questions: DataFrame, entries: DataFrame, scorer: ScorerFactory
    ) -> DataFrame:
        """Score every question against every entry, and return the hits.

        Each block of questions requires a scan of the entries, so if they span multiple blocks,
        questions that differ only by id are deduplicated before searching. Duplicates are rare
        with `up_to`, so in that case a distinct count first checks whether this is worthwhile.
        """
        questions = questions.select(self.question_columns)
        entries = entries.select(self.entry_columns)
        row_bytes = estimate_vector_bytes(questions) + self.k * HIT_BYTES

        def run_search(queries: DataFrame, num_scans: int) -> DataFrame:
            join_spec = replace(
                self.comparison(queries, entries, scorer), finish=self.best
            )
            return join_spec.in_scans(queries, entries, num_scans)

        if (num_scans := count_required_blocks(questions, row_bytes)) <= 1:
            return run_search(questions, 1)
        if self.up_to:
            entries = materialize_if_repartitioned(entries)
            if self._need_no_merging(questions):
                return run_search(questions, num_scans)
        digest = F.unhex(F.sha2(F.to_json(F.struct(*self._shared_columns)), 256))
        query_digests = materialize_as_parquet(
            questions.select("query_id", digest.alias("_asked"))
        )
        deduplicated = materialize_as_parquet(
            questions.withColumn("query_id", digest).dropDuplicates(["query_id"])
        )
        hits = run_search(deduplicated, count_required_blocks(deduplicated, row_bytes))
        hits_by_digest = hits.withColumnRenamed("query_id", "_asked")
        return salted_lookup_join(
            query_digests, hits_by_digest, "_asked", ["query_id"], "inner"
        ).select(hits.columns)

    def comparison(
        self, questions: DataFrame, entries: DataFrame, scorer: ScorerFactory
    ) -> BlockJoinSpec:
        """Build the block join that generates candidates for these DataFrames."""
        output_fields = [
            questions.schema["query_id"],
            *entries.select(*self.key, *self.carry).schema,
        ]
        schema = StructType(output_fields).add("score", "double")
        kernel = BlockTopK(self, scorer)
        return BlockJoinSpec(kernel, schema, ["query_id"], self.key, kernel.sweep)

    def best(self, candidates: DataFrame) -> DataFrame:
        """Merge candidates into the top k hits per question.

        Returns `query_id`, a 1-based `rank`, the `key` and `carry` columns, and `score`.
        """
        order = [F.desc("score"), *self.key]
        if self.one_per:
            candidates = top_n_per_key(
                candidates, ["query_id", self.one_per], *order, n=1
            )
        hits = top_n_per_key(candidates, ["query_id"], *order, n=self.k)
        return hits.select("query_id", "rank", *self.key, *self.carry, "score")

    def _need_no_merging(self, questions: DataFrame) -> bool:
        """Return whether duplicates are rare and ids are unique, since hits are ranked per id."""
        distinct_ids, distinct_queries = map(
            F.count_distinct, ("query_id", F.xxhash64(*self._shared_columns))
        )
        num_rows = F.count("*")
        return questions.agg(
            (distinct_ids == num_rows)
            & (distinct_queries > DISTINCT_RATIO_THRESHOLD * num_rows)
        ).first()[0]

    @property
    def _shared_columns(self) -> list[str]:
        filter_columns = filter(
            None, (self.among, self.different, self.up_to, self.before)
        )
        return ["embedding", *self.same, *filter_columns]
