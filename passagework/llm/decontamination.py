"""Detect benchmark passages in documents with a prefix-filtered set containment join.

Each window of a benchmark item is a set of positional word shingles, all of which a document must
contain. With shingles ordered by ascending corpus frequency, full containment reduces the required
prefix to a single shingle, so the rarest one is the join key. Length and positional filters prune
the candidates, and the rest are verified against the document shingle by shingle.

The corpus is scanned once, using only DataFrame operations, and only occurrences of benchmark
shingles are kept. If the benchmark is too large to broadcast, a fixed-size Bloom filter prunes the
document shingles before the shuffle, and frequent shingles are salted. Shingles are compared as
strings, so hash collisions cannot cause false matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.llm.bloom_filter import flag_possible_matches
from passagework.llm.corpus import split_lowercase_words, deduplicate_by_id
from passagework.operators.relational import LookupTable
from passagework.sources.workspace import materialize_as_parquet

# All non-alphanumeric ASCII characters.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


@dataclass(frozen=True)
class Decontamination:
    """Detects documents that contain part of a benchmark item.

    Attributes:
        window_words: Number of consecutive item words per window. A shorter item forms a single
            window, and an item with no words has none.
        shingle_words: Number of words per shingle in the join. Affects performance only.
    """

    window_words: int = 10
    shingle_words: int = 4

    def __post_init__(self) -> None:
        if min(self.window_words, self.shingle_words) < 1:
            raise ValueError(f"windows and shingles need at least one word, got {self}")

    def overlaps(
        self,
        docs_df: DataFrame,
        benchmark_df: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return one row per document with its id, `n_words`, `hit_words` and `items`.

        `hit_words` holds the zero-based positions of the words covered by any matching window, and
        `items` holds the `item_id`s of those windows, sorted as strings. Texts are never truncated,
        and a null text has no words. An item with a null id contributes to `hit_words` but not to
        `items`, and a duplicate item is listed once. Documents with a null id are dropped, and the
        greatest text is kept for a duplicate id. Other columns are ignored. An empty corpus returns
        no rows, and an empty benchmark produces no hits.
        """
        texts_df = deduplicate_by_id(
            docs_df.select(id_col, text_col).toDF("id", "text"), "id", "text"
        )
        windows_df = materialize_as_parquet(self._windows(benchmark_df))
        shingles_df = materialize_as_parquet(self._places(texts_df, windows_df))
        shared_df = shingles_df.where("is_shared")
        occurrences_df = _find_window_occurrences(
            _find_shared_runs(shared_df),
            materialize_as_parquet(_build_prefix_index(windows_df, shared_df)),
        )

        positions = F.sequence(
            "start", F.col("start") + F.size("window") + F.col("width") - 2
        )
        hits_df = (
            LookupTable(windows_df, "window", _estimate_shingle_bytes("window"))
            .join(occurrences_df, ["id", "start"])
            .groupBy("id")
            .agg(
                F.sort_array(
                    F.array_distinct(F.flatten(F.collect_set(positions)))
                ).alias("hit_words"),
                F.sort_array(F.collect_set("item")).alias("items"),
            )
        )
        word_counts_df = shingles_df.where("is_first").select(
            "id", F.col("n_words").cast("bigint")
        )
        return word_counts_df.join(hits_df, "id", "left").select(
            F.col("id").alias(id_col),
            "n_words",
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("hit_words", "items")
            ),
        )

    def _windows(self, benchmark_df: DataFrame) -> DataFrame:
        """Return each distinct `item` and `window`, an array of shingles of `width` words."""
        words = split_lowercase_words("text", SEPARATORS).alias("words")
        items_df = benchmark_df.select(
            F.col("item_id").cast("string").alias("item"), words
        )
        window_length = F.least(F.size("words"), F.lit(self.window_words))
        width = F.least(window_length, F.lit(self.shingle_words))
        starts = F.explode(F.sequence(F.lit(1), F.size("words") - window_length + 1))
        window = F.transform(
            F.sequence("start", F.col("start") + window_length - width),
            lambda pos: F.array_join(F.slice("words", pos, width), " "),
        )
        exploded_df = items_df.where(F.size("words") > 0).withColumn("start", starts)
        return exploded_df.select(
            "item", width.alias("width"), window.alias("window")
        ).distinct()

    def _places(self, texts_df: DataFrame, windows_df: DataFrame) -> DataFrame:
        """Return occurrences of benchmark shingles, plus the first shingle of each document."""
        benchmark_shingles_df = windows_df.select("width", F.explode("window")).toDF(
            "known_width", "shingle"
        )
        lookup = LookupTable(
            materialize_as_parquet(benchmark_shingles_df.distinct()),
            "shingle",
            F.octet_length("shingle") + 64,
        )
        widths = sorted(windows_df.agg(F.collect_set("width")).first()[0]) or [
            self.shingle_words
        ]

        def build_shingle(width: int) -> Column:
            words = (
                F.get("words", F.col("position") + offset) for offset in range(width)
            )
            return F.struct(
                F.lit(width).alias("width"), F.concat_ws(" ", *words).alias("shingle")
            )

        tokenized_df = texts_df.select(
            "id", split_lowercase_words("text", SEPARATORS).alias("words")
        )
        words_df = tokenized_df.select(
            "id", "words", F.posexplode_outer("words").alias("position", "word")
        )
        shingles_df = words_df.select(
            "id",
            F.size("words").alias("n_words"),
            "position",
            F.inline(F.array(*map(build_shingle, widths))),
        )
        is_first = (F.coalesce("position", F.lit(0)) == 0) & (
            F.col("width") == widths[0]
        )
        shingles_df = shingles_df.withColumn("is_first", is_first)
        if not lookup.is_small:
            flagged_df = flag_possible_matches(shingles_df, lookup.table, "shingle")
            shingles_df = materialize_as_parquet(
                flagged_df.where("is_possible OR is_first").drop("is_possible")
            )
        # A shingle truncated by the end of the text must not match a shorter benchmark shingle.
        is_shared = F.col("width") == F.col("known_width")
        joined_df = lookup.join(shingles_df, ["id", "position"], "left").withColumn(
            "is_shared", is_shared
        )
        return joined_df.where("is_shared OR is_first").drop("known_width")


def _build_prefix_index(windows_df: DataFrame, shared_df: DataFrame) -> DataFrame:
    """Return each `window` that could match, its rarest `shingle` and that shingle's `offset`."""
    frequencies_df = shared_df.groupBy("shingle").count()
    distinct_df = windows_df.select("window").distinct()
    shingles_df = distinct_df.select(
        "window", F.posexplode("window").alias("offset", "shingle")
    )
    counts_df = shingles_df.join(frequencies_df, "shingle", "left").fillna({"count": 0})
    rarest = F.min(F.struct("count", "shingle", "offset")).alias("rarest")
    prefixes_df = counts_df.groupBy("window").agg(rarest).where("rarest.count > 0")
    return prefixes_df.select("window", "rarest.shingle", "rarest.offset")


def _find_shared_runs(shared_df: DataFrame) -> DataFrame:
    """Return each maximal `run` of consecutive shared shingles and its starting word position."""
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy("width", "position")
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("position", "shingle")))
    return (
        shared_df.withColumn("gap", F.col("position") - row_number)
        .groupBy("id", "width", "gap")
        .agg(
            F.min("position").alias("run_start"),
            sorted_shingles["shingle"].alias("run"),
        )
    )


def _find_window_occurrences(runs_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return the document `id`, `window` and `start` word position of each window occurrence."""
    max_window_size = prefixes_df.agg(F.max(F.size("window"))).first()[0] or 1
    pos = F.col("at")
    offset = F.col("offset")
    window_size = F.size("window")
    context_start = F.greatest(pos - max_window_size + 1, F.lit(0))
    probes_df = runs_df.select("*", F.posexplode("run").alias("at", "shingle")).select(
        "id",
        "shingle",
        "at",
        "run_start",
        F.size("run").alias("run_size"),
        F.slice("run", context_start + 1, 2 * max_window_size - 1).alias("context"),
    )
    length_filter = F.col("run_size") >= window_size
    position_filter = (pos >= offset) & (
        F.col("run_size") - pos >= window_size - offset
    )
    is_match = F.slice(
        "context", pos - offset - context_start + 1, window_size
    ) == F.col("window")
    candidates_df = LookupTable(
        prefixes_df, "shingle", _estimate_shingle_bytes("window")
    ).join(probes_df, ["id", "at"])
    verified_df = candidates_df.where(F.when(length_filter & position_filter, is_match))
    return verified_df.select(
        "id", "window", (F.col("run_start") + pos - offset).alias("start")
    )


def _estimate_shingle_bytes(shingles_col: str) -> Column:
    return (
        F.octet_length(F.array_join(shingles_col, "")) + 16 * F.size(shingles_col) + 128
    )
