"""Segment-based edit-distance self-join of distinct lines, using only DataFrame operations.

Templated lines such as "Order 12345 has been shipped" have equal-length segments in common, and
comparing all their pairs would be quadratic. Two optimizations handle these skewed join keys
without changing the result:

- Lines under a skewed key are resegmented at boundaries that spread their entropy evenly across
  the segments. This separates dissimilar lines.
- One match with an earlier line is enough to mark a line as a near duplicate. Each line therefore
  probes a key in rounds of increasing size and stops after its first match. This quickly resolves
  lines with many matches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.llm.corpus import SkewedKeys
from passagework.llm.edit_distance import (
    banded_edit_distance,
    may_be_within_distance,
    parity_sketch,
    probe_keys,
    recut_keys,
    recut_probe_keys,
    segment_keys,
)
from passagework.operators.relational import LookupTable, salted_lookup_join
from passagework.sources.workspace import materialize_as_parquet

# A key's lines are hashed into buckets (`share`). Bucket coverage grows by this factor per round.
ROUND_GROWTH = 16
# Maximum number of a key's buckets that a probe is compared against in one task.
SHARES_PER_BLOCK = 64


class SegmentJoin:
    """An index of distinct lines (`place`, `line`, `length`) for matching each to earlier lines.

    A key with more than `crowd_rows` lines is considered skewed and is split into hash buckets
    (the `share` column) of about that size.
    """

    def __init__(self, lines: DataFrame, max_distance: int, crowd_rows: int) -> None:
        line, length = F.col("line"), F.col("length")
        self._max_distance = max_distance
        self._distance = banded_edit_distance(F.col("earlier_line"), line, max_distance)
        self._lines = materialize_as_parquet(
            lines.withColumn("sketch", parity_sketch(line))
        )
        self._texts = self._lines.select("place", "line")

        index = self._keyed(segment_keys(line, length, max_distance))
        probes = self._keyed(probe_keys(line, length, max_distance, longer_too=True))
        skewed_keys = SkewedKeys(index, "key", crowd_rows)
        if skewed_keys.exist():
            boundaries = self._even_borders(_in_shares(index, skewed_keys))
            index = materialize_as_parquet(self._recut(index, boundaries, recut_keys))
            probes = self._recut(probes, boundaries, recut_probe_keys)
            skewed_keys = SkewedKeys(index, "key", crowd_rows)
        self._index = _in_shares(index, skewed_keys)
        self._probes = skewed_keys.with_parts(probes)
        self._shares = skewed_keys.most_parts

    def links(self) -> DataFrame:
        """Return all pairs within `max_distance` as `earlier`, `later` and `distance`."""
        pairs = self._candidates(self._probes, range(self._shares))
        pairs = pairs.join(self._texts.toDF("later", "line"), "later")
        distance = F.explode(F.array(self._distance)).alias("distance")
        scored_pairs = pairs.select("earlier", "later", distance)
        return scored_pairs.where(F.col("distance") <= self._max_distance)

    def repeats(self) -> DataFrame:
        """Return the `place` of each line matching an earlier one, without listing all pairs."""
        is_match = (F.col("place") == F.col("later")) & (
            self._distance <= self._max_distance
        )
        probes = self._probes
        buckets = range(1)
        round_matches = []
        while True:
            matched = self._texts.join(
                self._candidates(probes, buckets), is_match, "left_semi"
            )
            round_matches.append(materialize_as_parquet(matched.select("place")))
            if buckets.stop >= self._shares:
                return reduce(DataFrame.union, round_matches)
            buckets = range(buckets.stop, buckets.stop * ROUND_GROWTH)
            pending = probes.where(F.col("parts") > buckets.start)
            probes = materialize_as_parquet(
                pending.join(round_matches[-1], "place", "left_anti")
            )

    def _keyed(self, keys: Column) -> DataFrame:
        return self._lines.select(F.explode(keys).alias("key"), "place", "sketch")

    def _even_borders(self, index: DataFrame) -> LookupTable:
        """Compute segment boundaries for each skewed key from per-position collision entropy.

        Any boundaries find all matches, so sampling one bucket of the key's lines is sufficient.
        """
        sample = index.where("parts > 1 AND share = 0").select("key", "place")
        sample = sample.join(self._lines, "place").repartition("key")
        exploded_chars = F.posexplode(F.split("line", "")).alias("at", "character")
        characters = sample.select("key", "length", exploded_chars)
        counts = characters.groupBy(characters.columns).count()
        count = F.col("count")
        entropy = F.log(F.sum(count) ** 2 / F.sum(count**2)).alias("entropy")
        key_window = Window.partitionBy("key")
        num_segments = self._max_distance + 1
        entropy_cols = {
            "before": F.sum("entropy").over(key_window.orderBy("at"))
            - F.col("entropy") / 2,
            "each": F.sum("entropy").over(key_window) / num_segments,
        }
        positions = (
            counts.groupBy("key", "length", "at").agg(entropy).withColumns(entropy_cols)
        )
        split_points = (
            F.count_if(F.col("before") < n * F.col("each"))
            for n in range(1, num_segments)
        )
        boundaries = (
            F.array(F.lit(0), *split_points, "length")
            .cast("array<int>")
            .alias("borders")
        )
        table = materialize_as_parquet(
            positions.groupBy("key", "length").agg(boundaries).drop("length")
        )
        return LookupTable(table, "key", 64 + 4 * num_segments)

    def _recut(
        self, df: DataFrame, boundaries: LookupTable, key_fn: Callable[..., Column]
    ) -> DataFrame:
        """Replace each skewed key with the keys that `key_fn` generates for its new segments."""
        joined = boundaries.join(df, ["place"], "left")
        skewed = joined.where("borders IS NOT NULL").join(self._texts, "place")
        refined_keys = key_fn(
            F.col("key"), F.col("line"), F.col("borders"), self._max_distance
        )
        resegmented = skewed.withColumn("key", F.explode(refined_keys)).where(
            "key IS NOT NULL"
        )
        non_skewed = joined.where("borders IS NULL")
        return non_skewed.select(df.columns).union(resegmented.select(df.columns))

    def _candidates(self, probes: DataFrame, buckets: range) -> DataFrame:
        """Return candidate (`earlier`, `later`) pairs in `buckets`, with the earlier line's text.

        Comparing sketches in the join condition prunes most variants of a long line before they
        become output rows.
        """
        last_bucket = F.least("parts", F.lit(buckets.stop)) - 1
        blocks = F.explode(
            F.sequence(_block_of(F.lit(buckets.start)), _block_of(last_bucket))
        )
        probe_side = probes.withColumn("block", blocks)
        index_side = self._index.where(
            F.col("share").between(buckets.start, buckets.stop - 1)
        )
        index_side = index_side.withColumn("block", _block_of(F.col("share")))
        columns = F.xxhash64("key", "block"), "place", "sketch"
        probe_side = probe_side.select(*columns).toDF("block", "later", "sketch")
        index_side = index_side.select(*columns).toDF(
            "block", "earlier", "earlier_sketch"
        )

        sketch_filter = may_be_within_distance(
            F.col("sketch"), F.col("earlier_sketch"), self._max_distance
        )
        joined = salted_lookup_join(probe_side, index_side, "block", ["later"], "inner")
        joined = joined.where((F.col("earlier") < F.col("later")) & sketch_filter)
        pairs = materialize_as_parquet(joined.select("earlier", "later").distinct())
        texts = self._texts.toDF("earlier", "earlier_line")
        return salted_lookup_join(pairs, texts, "earlier", ["later"], "inner")


def _in_shares(index: DataFrame, skewed_keys: SkewedKeys) -> DataFrame:
    """Assign each index row to a hash bucket (`share`) within its key.

    The hash depends only on the line, so a line in an early bucket of one key is in an early
    bucket of all its keys. This reduces the number of candidate pairs.
    """
    line_hash = F.shiftrightunsigned(F.xxhash64("place"), 32)
    return skewed_keys.with_parts(index).withColumn(
        "share", F.shiftright(line_hash * F.col("parts"), 32)
    )


def _block_of(bucket: Column) -> Column:
    return F.floor(bucket / SHARES_PER_BLOCK)
