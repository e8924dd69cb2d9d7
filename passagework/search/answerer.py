"""Question answering: embed, retrieve, prompt, generate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.formatting import distinct_sources
from passagework.functions.payloads import EXCEPTION_TEXT
from passagework.operators.generation import DEFAULT_GENERATION_CONFIG, Generation
from passagework.operators.passages import join_chunk_columns, with_passages
from passagework.operators.relational import salted_lookup_join
from passagework.search.cell_index import IVFIndex
from passagework.search.exact import nearest
from passagework.search.ranking import DEFAULT_K, RankingSpec
from passagework.search.vector_index import VectorIndex
from passagework.sources.workspace import materialize


@dataclass(frozen=True)
class Answerer:
    """Answers the `query` column of any table from an index.

    Each distinct text is searched for and answered once. That saves model calls, and equal
    questions get equal answers even from a generator that samples. The search is exact, unless
    `cells` that follow the index are given.
    """

    index: VectorIndex
    generation: Generation = DEFAULT_GENERATION_CONFIG
    k: int = DEFAULT_K
    cells: IVFIndex | None = None

    # The columns that it reads of a question, and the one whose values should share a commit.
    reads: ClassVar = ("query",)
    slice_by: ClassVar = "query"

    def retrieve(self, questions: DataFrame) -> DataFrame:
        """Each distinct non-null `query` with its `passages`.

        A passage has `rank`, `chunk_id`, `source`, `content` and `score`.
        """
        texts = questions.select("query").dropna().distinct()
        keyed = texts.withColumn("query_id", F.unhex(F.sha2("query", 256)))
        asked = materialize(self.index.embed_questions(keyed))
        entries = self.index.entries()
        if self.cells:
            hits = self.cells.search(asked, self.k)
        else:
            hits = nearest(asked, entries, RankingSpec(self.k))
        fetched = join_chunk_columns(hits, entries, "source", "content").dropna(
            subset="content"
        )
        found = with_passages(asked, fetched, "chunk_id", "source", "content", "score")
        return found.select("query", "passages")

    def answer(
        self,
        questions: DataFrame,
        *details: Column | str,
        key: Sequence[str] = ("query_id",),
    ) -> DataFrame:
        """The rows with a non-null `query`, plus its `result` or the generator's `error`.

        `key` tells the rows apart. `details` are further columns made from the `passages`.
        `questions` is read several times, so it should be stored or cached.
        """
        answers = materialize(self.answer_distinct(questions, *details))
        return salted_lookup_join(questions, answers, "query", key, "inner")

    def answer_distinct(
        self, questions: DataFrame, *details: Column | str
    ) -> DataFrame:
        """One such row for each distinct `query`. Every action on it calls the generator."""
        generated = self.generation.apply(self.retrieve(questions))
        return generated.select("query", "result", "error", *details)


@dataclass(frozen=True)
class VectorAnswerer:
    """Like `Answerer`, for questions that bring their `embedding` and `model_id` along.

    It searches stored `cells` and takes the texts from the append-only `chunks`. A hit whose chunk
    is gone is still listed, with null `content`, but does not reach the generator.
    """

    cells: IVFIndex
    chunks: DataFrame
    generation: Generation = DEFAULT_GENERATION_CONFIG
    k: int = DEFAULT_K

    reads: ClassVar = ("query", "embedding", "model_id")
    slice_by: ClassVar = "query_id"

    def answer(self, questions: DataFrame, *details: Column | str) -> DataFrame:
        """The rows with a non-null `query`, with its `result` or `error` in place of its vector."""
        asked = questions.dropna(subset="query")
        texts = asked.drop("embedding", "model_id")
        hits = self.cells.search(asked, self.k, "source")
        fetched = join_chunk_columns(hits, self.chunks, "content", newest=True)
        found = with_passages(texts, fetched, "chunk_id", "source", "content", "score")
        return self.generation.apply(found).select(
            *texts.columns, "result", "error", *details
        )


def distinct_passage_sources() -> Column:
    """The distinct sources of an answer's `passages`, in the order first retrieved."""
    return distinct_sources(F.col("passages.source"))


def result_or_error() -> Column:
    """What a user is shown: the result, or else why there is none."""
    return F.coalesce("result", F.format_string(EXCEPTION_TEXT, "error"))


def regenerate_changed_answers(
    before: DataFrame, after: DataFrame, generation: Generation
) -> DataFrame:
    """`old_result` and `new_result` of each `query` whose passages differ between two retrievals.

    The generator sees no other query.
    """

    def evidence(passages: str) -> Column:
        return F.transform(passages, lambda p: F.struct(p["chunk_id"], p["content"]))

    both = before.toDF("query", "old").join(after.toDF("query", "new"), "query")
    affected = both.where(evidence("old") != evidence("new"))
    generated = generation.apply(
        affected.unpivot("query", ["old", "new"], "corpus", "passages")
    )
    results = (
        generated.groupBy("query").pivot("corpus", ["old", "new"]).agg(F.max("result"))
    )
    return materialize(results.toDF("query", "old_result", "new_result"))
