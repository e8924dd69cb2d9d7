"""Corpus table loading and preprocessing steps shared by several operators."""

from __future__ import annotations

from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.operators.relational import LookupTable, first_per_key
from passagework.session import get_task_slots
from passagework.sources.filesystem import MetadataStore
from passagework.sources.workspace import materialize_as_parquet

# Below this many bytes per core, Spark creates fewer input splits than there are cores.
MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning it only if it is too small to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    num_cores = get_task_slots(spark)
    if MetadataStore(spark, path).size_in_bytes() < num_cores * MIN_SPLIT_BYTES:
        return df.repartition(num_cores, df.columns[0])
    return df


def deduplicate_by_id(rows: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `value_col` for each id.

    The id column is checked for duplicates first, so full rows are not shuffled if ids are unique.
    """
    rows = rows.where(F.col(id_col).isNotNull())
    if rows.groupBy(id_col).count().where("count > 1").count() == 0:
        return rows
    return first_per_key(rows, [id_col], F.desc(value_col), F.to_json(F.struct("*")))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def split_lowercase_words(text: Column | str, separators: str) -> Column:
    """Split text into words on any character in `separators`, lowercasing only A-Z.

    A single `translate` followed by a split on spaces is several times faster than a regex.
    """
    normalized = F.translate(
        F.coalesce(text, F.lit("")),
        ascii_uppercase + separators,
        ascii_lowercase + " " * len(separators),
    )
    return F.array_remove(F.split(normalized, " "), "")


class SkewedKeys:
    """Key values whose total `weight` (by default, their row count) exceeds `part_size`."""

    def __init__(
        self, rows: DataFrame, key: str, part_size: int, weight: Column | int = 1
    ) -> None:
        num_parts = F.ceil(F.sum(F.lit(weight)) / part_size).cast("int").alias("parts")
        self._parts = LookupTable(
            materialize_as_parquet(rows.groupBy(key).agg(num_parts).where("parts > 1")),
            key,
            32,
        )

    @cached_property
    def most_parts(self) -> int:
        """The number of parts for the most skewed key, or 1 if no key is skewed."""
        return self._parts.table.agg(F.max("parts")).first()[0] or 1

    def exist(self) -> bool:
        """Return whether any key is skewed."""
        return self.most_parts > 1

    def with_parts(self, rows: DataFrame) -> DataFrame:
        """Add `parts`, the number of parts to split each key's rows into (1 unless skewed)."""
        return self._parts.join(rows, rows.columns, "left").fillna({"parts": 1})
