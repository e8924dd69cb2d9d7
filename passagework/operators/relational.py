"""Relational operators that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.session import get_shuffle_partitions

# Maximum number of keys to push down as an IN filter, which lets Parquet scans skip pages.
MAX_PUSHDOWN_KEYS = 32
# Maximum number of 8-byte key hashes to broadcast when prefiltering a scan.
MAX_BROADCAST_KEYS = 2_000_000
# Any key outside this top set has under 0.4% of the rows; AQE handles the remaining skew.
MAX_HOT_KEYS = 256
# Default size limit for broadcasting a table. Override per session with BROADCAST_THRESHOLD_CONF.
BROADCAST_THRESHOLD_BYTES = 32 << 20
BROADCAST_THRESHOLD_CONF = "spark.passagework.broadcastBytes"


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    *order: Column | str,
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `n` rows for each key, with a 1-based rank column.

    Spark applies the limit before the shuffle, so a hot key shuffles at most `n` rows
    per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank, row_number).where(F.col(rank) <= n)


def first_per_key(
    rows: DataFrame, key: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_key(rows, key, *order, n=1, rank="_position").drop("_position")


@dataclass(frozen=True)
class KeySkewProfile:
    """A table's row count and the number of salt buckets per hot key, indexed by key hash."""

    rows: int
    salts: dict[int, int]


def profile_key_skew(rows: DataFrame, key: str) -> KeySkewProfile:
    """Find keys that would fill at least half a shuffle partition, using a one-pass sketch."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_hashes = rows.select(F.xxhash64(key).alias("key_hash")).coalesce(num_partitions)
    sketch = F.expr(f"approx_top_k(key_hash, {MAX_HOT_KEYS}, {4 * MAX_HOT_KEYS})")
    row_count, top_keys = key_hashes.agg(F.count("*"), sketch).first()
    fill_ratios = {
        key_hash: count * num_partitions / row_count
        for key_hash, count in top_keys
        if count > 1
    }
    return KeySkewProfile(
        row_count,
        {
            key_hash: ceil(4 * ratio)
            for key_hash, ratio in fill_ratios.items()
            if ratio >= 0.5
        },
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "left",
    profile: KeySkewProfile | None = None,
) -> DataFrame:
    """Join `rows` to `lookup_df` (one row per key), salting hot keys to spread them across tasks.

    The salt is derived from `salt_cols`, and only the lookup rows for hot keys are replicated.
    If `rows` is expensive to compute, pass the `profile` of a table with the same skew.
    """
    salt_counts = (profile or profile_key_skew(rows, key)).salts
    if not salt_counts:
        return rows.join(lookup_df, key, how)
    hot_key_hashes = F.lit(list(salt_counts)).cast("array<bigint>")
    salt_count_map = F.map_from_arrays(
        hot_key_hashes, F.lit(list(salt_counts.values()))
    )
    num_salts = F.coalesce(salt_count_map[F.xxhash64(key)], F.lit(1))
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*salt_cols), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def is_broadcastable(rows: DataFrame, row_bytes: Column | int) -> bool:
    """Return whether the total size of materialized `rows` is within the broadcast threshold."""
    threshold = int(
        rows.sparkSession.conf.get(
            BROADCAST_THRESHOLD_CONF, str(BROADCAST_THRESHOLD_BYTES)
        )
    )
    return (rows.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= threshold


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to materialized `rows` if their measured size is within the threshold."""
    return F.broadcast(rows) if is_broadcastable(rows, row_bytes) else rows


class LookupTable:
    """A materialized table joined on `key`, using a broadcast join if small or else a salted join."""

    def __init__(self, table: DataFrame, key: str, row_bytes: Column | int) -> None:
        self.table, self.key = table, key
        self.is_small = is_broadcastable(table, row_bytes)

    def join(
        self, rows: DataFrame, salt_cols: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to the table. If the table is large, `rows` is read twice to find hot keys."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.key, how)
        return salted_lookup_join(rows, self.table, self.key, salt_cols, how)


def prefilter_by_keys(
    table: DataFrame,
    keys_df: DataFrame,
    key: str,
    profile: KeySkewProfile | None = None,
) -> DataFrame:
    """Drop rows of a large `table` that cannot match `keys_df`, to reduce a join's shuffle.

    This is only an optimization: unmatched rows may remain, and nothing is filtered if `keys_df`
    is too large to broadcast its key hashes. `keys_df` is read twice, so materialize or cache it.
    """
    row_count = profile.rows if profile else keys_df.count()
    if row_count <= MAX_PUSHDOWN_KEYS:
        return table.where(
            F.col(key).isin(keys_df.select(key).toArrow()[key].unique().to_pylist())
        )
    if row_count > MAX_BROADCAST_KEYS:
        return table
    key_hashes = keys_df.select(F.xxhash64(key).alias("_wanted"))
    return table.join(
        F.broadcast(key_hashes), F.xxhash64(key) == F.col("_wanted"), "left_semi"
    )


def anti_join_by_key(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the materialized or cached `rows` whose key is not in a possibly much larger `table`."""
    return rows.join(
        prefilter_by_keys(table.select(key), rows, key).distinct(), key, "left_anti"
    )
