"""Parquet tables with atomic overwrites and upserts by key, which Spark's built-in tables lack.

Every write goes to a new `part=...` directory and becomes visible only once a versioned JSON
commit references it. Commits also record the job's progress, keeping data and progress consistent.
Files are never overwritten or deleted, so a DataFrame is a stable snapshot of the version it was
read from. If two writers commit concurrently, one fails.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from passagework.operators.relational import first_per_key
from passagework.sources.filesystem import CommitLog

DELETED_COLUMN = "deleted"
# Optional flag on a change row indicating whether its key exists, so the merge can skip a lookup.
IS_STORED_COLUMN = "is_stored"


class ConcurrentWriteError(RuntimeError):
    """Raised when replacing a table that has been modified since it was read."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    `parts` lists its data directories, oldest first. `merged` maps each delta part (one that
    updates or deletes rows of earlier parts) to its row count.
    """

    number: int = 0
    parts: list[str] = field(default_factory=list)
    merged: dict[str, int] = field(default_factory=dict)
    columns: list[dict[str, Any]] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The table schema at this version."""
        return StructType.fromJson({"fields": self.columns})


class Table:
    """A versioned table that supports appends and overwrites.

    Keyword arguments to a write are stored in `properties` and persist until a write updates them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._journal = CommitLog(spark, f"{path}/commits")
        self._version_read: int | None = None

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if the table does not exist."""
        return self._journal.last_number()

    def latest(self) -> Commit:
        """Return the latest commit."""
        return self._commit_numbered(self.version)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version > 0

    @property
    def properties(self) -> dict[str, Any]:
        """Metadata recorded by writers, such as their progress."""
        return self.latest().properties

    def create(self, schema: StructType | str, **properties: Any) -> Self:
        """Create an empty table if it does not exist."""
        if not self.exists():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._commit(Commit(columns=_schema_to_json_fields(schema)), properties)
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        commit = self._for_reading()
        if commit.merged:
            raise ValueError(f"{self.path} holds upserts; read it as a KeyedTable")
        return self._scan(commit, commit.parts).drop("part")

    def written_since(self, version: int | None) -> DataFrame | None:
        """Return the rows written after `version`.

        Returns None if `version` is None or the table has since been rewritten.
        """
        if version is None:
            return None
        base_commit = self._commit_numbered(version)
        commit = self._existing()
        if commit.parts[: len(base_commit.parts)] != base_commit.parts:
            return None
        return self._net_rows(commit, commit.parts[len(base_commit.parts) :])

    def append(self, rows: DataFrame, **properties: Any) -> None:
        """Append rows to the table."""
        self._commit(self._with_part(self.latest(), rows), properties)

    def overwrite(self, rows: DataFrame, **properties: Any) -> None:
        """Atomically overwrite the table with `rows`, regardless of its current contents."""
        truncated = replace(self.latest(), parts=[], merged={}, columns=[])
        self._commit(self._with_part(truncated, rows), properties)
        self._version_read = None

    def replace(self, rows: DataFrame, **properties: Any) -> None:
        """Overwrite the table, failing if it has changed since it was last read.

        Use this when `rows` may be derived from the table itself.
        """
        if self._version_read not in (None, self.version):
            raise ConcurrentWriteError(f"{self.path} was written to after it was read")
        self.overwrite(rows, **properties)

    def load_once(self, rows: DataFrame) -> Self:
        """Write `rows` as the initial load. Does nothing if the table already exists."""
        if not self.exists():
            self.replace(rows)
        return self

    def _commit_numbered(self, version: int) -> Commit:
        return Commit(**self._journal.read(version)) if version else Commit()

    def _existing(self) -> Commit:
        commit = self.latest()
        if not commit.number:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return commit

    def _for_reading(self) -> Commit:
        commit = self._existing()
        self._version_read = commit.number
        return commit

    def _scan(self, commit: Commit, parts: Sequence[str]) -> DataFrame:
        schema = commit.schema.add("part", "string")
        if not parts:
            # The limit tells the optimizer that joins with this table can be skipped.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/part={part}" for part in parts))

    def _net_rows(self, commit: Commit, parts: Sequence[str]) -> DataFrame:
        return self._scan(commit, parts).drop("part")

    def _with_part(self, snapshot: Commit, rows: DataFrame) -> Commit:
        """Write `rows` as a new part and return the updated, uncommitted snapshot.

        Part names sort in commit order and never collide with those of failed attempts.
        """
        new_columns = get_new_columns(
            snapshot.schema, rows.drop(IS_STORED_COLUMN).schema
        )
        columns = _schema_to_json_fields(StructType([*snapshot.schema, *new_columns]))
        part = f"{snapshot.number + 1:010d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.path}/part={part}")
        return replace(snapshot, parts=[*snapshot.parts, part], columns=columns)

    def _commit(self, snapshot: Commit, properties: dict[str, Any]) -> None:
        commit = replace(
            snapshot,
            number=snapshot.number + 1,
            properties=snapshot.properties | properties,
        )
        self._journal.add(commit.number, asdict(commit))


class KeyedTable(Table):
    """A merge-on-read table with one row per key, updated through `merge`.

    A merge writes only the changed rows, and reads apply them over the base rows until `compact`
    rewrites the table. Compaction runs automatically after `MAX_MERGES` merges, unless `large`
    marks the table as too big to rewrite inline. `written_since` returns the latest change per key.
    """

    MAX_MERGES = 48
    # Broadcast up to this many changed keys to avoid shuffling the table on read.
    MAX_BROADCAST_CHANGES = 1_000_000

    def __init__(
        self, spark: SparkSession, path: str, *key: str, large: bool = False
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self._large = large

    def merge(self, changes_df: DataFrame, **properties: Any) -> None:
        """Upsert `changes_df`, which must have at most one row per key.

        A row whose `deleted` column is true deletes its key.
        """
        if not self._large and len(self.latest().merged) >= self.MAX_MERGES:
            self.compact()
        snapshot = self._with_part(self.latest(), changes_df)
        *existing_parts, new_part = snapshot.parts
        if IS_STORED_COLUMN in changes_df.columns:
            written_df = self.spark.read.schema(changes_df.schema).parquet(
                f"{self.path}/part={new_part}"
            )
            row_count, has_existing_keys = written_df.agg(
                F.count("*"), F.max(IS_STORED_COLUMN)
            ).first()
        else:
            row_count = (
                self._scan(snapshot, [new_part]).count() if existing_parts else 0
            )
            matched_df = self._join_keys(
                snapshot, existing_parts, {new_part: row_count}, "left_semi"
            )
            has_existing_keys = row_count and not matched_df.isEmpty()
        # An insert-only part, such as one from newly ingested files, adds no merge cost on read.
        if has_existing_keys:
            snapshot = replace(snapshot, merged=snapshot.merged | {new_part: row_count})
        self._commit(snapshot, properties)

    def compact(self, **properties: Any) -> None:
        """Rewrite the table as a single part."""
        self.replace(self.read_with_deleted(), **properties)

    def read(self) -> DataFrame:
        """Read the current snapshot, excluding deleted rows."""
        return (
            self.read_with_deleted().where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        )

    def read_with_deleted(self) -> DataFrame:
        """Return the latest row for each key, including tombstones, with a `deleted` flag."""
        commit = self._for_reading()
        base_parts = [part for part in commit.parts if part not in commit.merged]
        if not commit.merged:
            return _with_deleted_flag(self._scan(commit, base_parts))
        unchanged_df = self._join_keys(commit, base_parts, commit.merged, "left_anti")
        return _with_deleted_flag(unchanged_df).unionByName(
            self._net_rows(commit, list(commit.merged))
        )

    def _join_keys(
        self,
        commit: Commit,
        parts: Sequence[str],
        delta_row_counts: dict[str, int],
        how: str,
    ) -> DataFrame:
        keys_df = self._scan(commit, list(delta_row_counts)).select(
            F.struct(*self.key).alias("changed")
        )
        if sum(delta_row_counts.values()) <= self.MAX_BROADCAST_CHANGES:
            keys_df = F.broadcast(keys_df)
        return self._scan(commit, parts).join(
            keys_df, F.struct(*self.key) == F.col("changed"), how
        )

    def _net_rows(self, commit: Commit, parts: Sequence[str]) -> DataFrame:
        df = self._scan(commit, parts)
        return _with_deleted_flag(
            first_per_key(df, self.key, F.desc("part")) if parts[1:] else df
        )


def get_new_columns(
    table_schema: StructType, incoming_schema: StructType
) -> list[StructField]:
    """Return the incoming columns missing from the table. Raises TypeError on a type mismatch."""
    table_types = {
        column.name: column.dataType.simpleString() for column in table_schema
    }
    for column in incoming_schema:
        incoming_type = column.dataType.simpleString()
        if table_types.get(column.name, incoming_type) != incoming_type:
            raise TypeError(
                f"column {column.name} is stored as {table_types[column.name]}, not {incoming_type}"
            )
    return [column for column in incoming_schema if column.name not in table_types]


def _with_deleted_flag(rows: DataFrame) -> DataFrame:
    is_deleted = (
        F.col(DELETED_COLUMN).eqNullSafe(True)
        if DELETED_COLUMN in rows.columns
        else F.lit(False)
    )
    return rows.withColumn(DELETED_COLUMN, is_deleted).drop("part")


def _schema_to_json_fields(schema: StructType) -> list[dict[str, Any]]:
    return schema.toNullable().jsonValue()["fields"]
