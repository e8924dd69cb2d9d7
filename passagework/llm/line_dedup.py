"""Corpus-wide line deduplication, by exact match or within a small edit distance.

Near-duplicates are found by a segment-partition similarity join, using only DataFrame operations:

1. Each line is split into `max_distance + 1` segments and indexed by its length and each segment.
   Each line then probes the index with a few substrings. Only hashes are shuffled and the index has
   one row per key, so this finds the lines that have a candidate match without generating pairs.
2. Those lines are deduplicated and joined on the same keys by `SegmentJoin`, which avoids
   generating all pairs among the variants of one line.
3. The remaining candidate pairs are verified with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.binding import let
from passagework.llm.corpus import deduplicate_by_id
from passagework.llm.edit_distance import MAX_DISTANCE, probe_keys, segment_keys
from passagework.llm.segment_join import SegmentJoin
from passagework.operators.relational import LookupTable, salted_lookup_join
from passagework.session import get_shuffle_partitions
from passagework.sources.workspace import materialize_as_parquet

# A segment is a hot key if its lines would fill at least this many shuffle partitions.
HOT_PARTITIONS = 2


def is_blank(text: Column) -> Column:
    """Return whether a text is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


@dataclass(frozen=True)
class LineDedup:
    """Exact and near-duplicate removal for lines, which are delimited by line feeds.

    Attributes:
        max_distance: maximum character edit distance at which two lines count as duplicates.
        min_chars: lines shorter than this are only matched exactly, since any two short lines are
            within a few edits of each other.
        crowd_rows: an index key with more lines than this is split. Affects performance only.
    """

    max_distance: int = 2
    min_chars: int = 20
    crowd_rows: int = 64

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= min(MAX_DISTANCE, self.min_chars - 1):
            raise ValueError(
                f"max_distance must be 0 to {MAX_DISTANCE} and below min_chars"
            )
        if self.crowd_rows < 1:
            raise ValueError(f"crowd_rows must be positive, got {self.crowd_rows}")

    def apply(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Remove lines that duplicate an earlier line in the corpus and add `n_lines_removed`.

        Lines are ordered by document id, then line number. Each is compared against all earlier
        input lines, so no two retained lines are duplicates. Blank lines are always kept, and null
        and empty texts are unchanged. Lines of any length are compared in full; exact duplicates
        are detected by a 128-bit hash. Rows with a null id are dropped, and for duplicate ids the
        row with the greatest text is kept. Other columns pass through, and an existing
        `n_lines_removed` is overwritten. Empty input gives empty output.
        """
        docs = deduplicate_by_id(docs, id_col, text_col)
        lines = _lines(docs, id_col, text_col)
        line = F.col("line")
        by_hash = lines.groupBy(
            F.xxhash64(line),
            F.xxhash64(F.lit(1), line),
            F.when(is_blank(line), F.col("place")),
        )
        first_occurrences = by_hash.agg(F.min("place").alias("first")).select("first")
        near_duplicates = self._join(lines).repeats().toDF("first")
        retained_lines = (
            first_occurrences.join(near_duplicates, "first", "left_anti")
            .groupBy(F.col("first.id").alias("id"))
            .agg(F.sort_array(F.collect_list("first.line_no")).alias("kept"))
        )

        def rebuild_text(doc_lines: Column) -> Column:
            line_numbers = F.coalesce("kept", F.array().cast("array<int>"))
            text = F.array_join(
                F.transform(line_numbers, lambda line_no: doc_lines[line_no]), "\n"
            )
            n_removed = F.size(doc_lines) - F.size(line_numbers)
            return F.when(
                doc_lines.isNotNull(),
                F.struct(text.alias("text"), n_removed.alias("removed")),
            )

        rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
        result = let(F.split(F.col("row")[text_col], "\n"), rebuild_text).alias(
            "result"
        )
        joined = rows.join(materialize_as_parquet(retained_lines), "id", "left").select(
            "row", result
        )
        n_removed = F.coalesce("result.removed", F.lit(0)).cast("bigint")
        row = F.col("row").withField(text_col, F.col("result.text"))
        return joined.select(
            F.inline(F.array(row.withField("n_lines_removed", n_removed)))
        )

    def links(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return all near-duplicate pairs of distinct lines: `earlier`, `later` and `distance`.

        A line is identified by its first occurrence, as a struct of `id` and zero-based `line_no`.
        The pair count is quadratic in the number of variants of a line; `apply` avoids
        enumerating these pairs.
        """
        return self._join(
            _lines(deduplicate_by_id(docs, id_col, text_col), id_col, text_col)
        ).links()

    def _join(self, lines: DataFrame) -> SegmentJoin:
        non_blank = lines.where(~is_blank(F.col("line"))).withColumn(
            "length", F.length("line")
        )
        candidates = self._with_candidates(
            non_blank.where(F.col("length") >= self.min_chars)
        )
        return SegmentJoin(candidates, self.max_distance, self.crowd_rows)

    def _with_candidates(self, lines: DataFrame) -> DataFrame:
        """Return the distinct lines that match, or are matched by, another line in the index."""
        lines = lines.withColumn("hash", F.xxhash64("line"))
        sole_line_hash = F.when(F.min("hash") == F.max("hash"), F.min("hash")).alias(
            "sole_line"
        )
        by_segment = self._keyed(lines, segment_keys).groupBy("key")
        index = materialize_as_parquet(
            by_segment.agg(sole_line_hash, F.count("*").alias("lines"))
        )
        index_hits = _look_up(self._keyed(lines, probe_keys), index)
        # A key shared by several lines has a null `sole_line`; each of them hits it with its own probe.
        matches = index_hits.where(~F.col("hash").eqNullSafe(F.col("sole_line")))
        matched_hash = F.explode(F.array_compact(F.array("hash", "sole_line"))).alias(
            "hash"
        )
        candidate_hashes = LookupTable(
            materialize_as_parquet(matches.select(matched_hash).distinct()), "hash", 32
        )
        by_line = candidate_hashes.join(lines, ["place"], "left_semi").groupBy(
            "hash", "length", "line"
        )
        return by_line.agg(F.min("place").alias("place")).drop("hash")

    def _keyed(
        self, lines: DataFrame, keys_fn: Callable[[Column, Column, int], Column]
    ) -> DataFrame:
        key = F.explode(keys_fn(F.col("line"), F.col("length"), self.max_distance))
        return lines.select(key.alias("key"), "hash", "place")


def _look_up(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join on `key`, salting only if a segment is hot, as salting costs an extra scan of the texts."""
    max_key_fraction = index.agg(F.max("lines") / F.sum("lines")).first()[0] or 0
    if max_key_fraction * get_shuffle_partitions(index.sparkSession) < HOT_PARTITIONS:
        return probes.join(index, "key")
    return salted_lookup_join(probes, index, "key", ["place"], "inner")


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Explode documents into one row per `line`, with `place` as the corpus-wide sort key."""
    numbered_lines = F.posexplode(F.split(F.make_valid_utf8(text_col), "\n")).alias(
        "line_no", "line"
    )
    lines = docs.select(F.col(id_col).alias("id"), numbered_lines)
    return lines.select(F.struct("id", "line_no").alias("place"), "line")
