"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) as a broadcast table of 64-bit words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The table has at most 2^20 rows of two longs, regardless of the number of keys. The false positive
# rate is about 1 in 5,000 with a million keys, and 1 in 17 with ten million.
ADDRESS_BITS = 20
BITS_PER_KEY = 4


def flag_possible_matches(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Add `is_possible`, false only if a row's key is not in `keys_df`. Does not shuffle `df`."""
    key_hash = F.xxhash64(key_col)
    address = F.shiftrightunsigned(key_hash, 64 - ADDRESS_BITS)
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (_bit_mask(key_hash, i) for i in range(BITS_PER_KEY)),
    )
    bloom_df = keys_df.groupBy(address.alias("_address")).agg(
        F.bit_or(mask).alias("_word")
    )
    joined_df = df.join(F.broadcast(bloom_df), address == F.col("_address"), "left")
    is_possible = F.col("_word").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.withColumn("is_possible", is_possible).drop("_address", "_word")


def _bit_mask(key_hash: Column, hash_index: int) -> Column:
    bit_position = F.shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
