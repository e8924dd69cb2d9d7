"""A standard Spark catalog table that is loaded incrementally and can be queried by name."""

from __future__ import annotations

import uuid
from hashlib import sha256
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagework.sources.files import MAX_FILE_AGE_OPTIONS
from passagework.sources.filesystem import MetadataStore
from passagework.sources.tables import ConcurrentWriteError, get_new_columns

LOAD_COLUMN = "load"
# Marks a full load, which supersedes all earlier loads.
FULL_LOAD_SUFFIX = "-full"


class CatalogTable:
    """A Parquet table in Spark's catalog, partitioned by `load`.

    Spark inserts each load atomically as a new partition, and schema evolution uses ALTER TABLE.
    The table is external, so it is re-registered from `path` if it is missing from the session's
    catalog. If `name` is omitted, the table gets a dedicated namespace. `schema` is the initial
    schema of a new table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, name: str | None = None
    ) -> None:
        self.spark = spark
        self.path = MetadataStore(spark, path).qualified_path
        self.name = (
            name or f"passagework_{sha256(self.path.encode()).hexdigest()[:16]}.rows"
        )
        self._schema = schema
        self._identifier = ".".join(
            f"`{part.replace('`', '``')}`" for part in self.name.split(".")
        )
        self._version_read: int | None = None

    def create(self) -> Self:
        """Create the namespace and the table if they are not in the catalog."""
        if self.spark.catalog.tableExists(self._identifier):
            return self
        if namespace := self._identifier.rpartition(".")[0]:
            namespace_location = _sql_string_literal(self.path.rpartition("/")[0])
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {namespace_location}"
            )
        table_dir = MetadataStore(self.spark, self.path).make()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._identifier} ({self._schema}, {LOAD_COLUMN} STRING) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({LOAD_COLUMN}) "
            f"LOCATION {_sql_string_literal(self.path)}"
        )
        if table_dir.has_any(f"{LOAD_COLUMN}=", ".parquet"):
            self._widen(
                self.spark.read.parquet(self.path, mergeSchema=True).drop(LOAD_COLUMN)
            )
            self.refresh()
        return self

    def refresh(self) -> None:
        """Recover partitions written by jobs that use a different catalog."""
        self.create().spark.catalog.recoverPartitions(self._identifier)
        self._drop_superseded_loads()

    @property
    def version(self) -> int:
        """The latest load number, or 0 if nothing has been loaded."""
        return max(map(_parse_load_number, self._loads()), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """Return a snapshot as of `version` (default: latest), unaffected by later appends."""
        self._version_read = self.version if version is None else version
        return self._between(0, self._version_read)

    def written_since(self, version: int | None) -> DataFrame | None:
        """Return the rows appended after `version`.

        Returns None if `version` is None or the table has since been overwritten.
        """
        new_loads = [
            load for load in self._loads() if _parse_load_number(load) > (version or 0)
        ]
        if version is None or any(
            load.endswith(FULL_LOAD_SUFFIX) for load in new_loads
        ):
            return None
        return self._between(
            version, max(map(_parse_load_number, new_loads), default=version)
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future loads."""
        reader = self.spark.readStream.schema(self.create().read().schema)
        return reader.options(
            recursiveFileLookup="true", **MAX_FILE_AGE_OPTIONS
        ).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append rows. New columns are added to the schema and are null for existing rows."""
        self._insert(rows, "")

    def overwrite(self, rows: DataFrame) -> None:
        """Write `rows` as a full load, then drop earlier partitions. Their files are retained."""
        self._insert(rows, FULL_LOAD_SUFFIX)
        self._drop_superseded_loads()
        self._version_read = None

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with rows derived from it, failing if it changed since the read."""
        if self._version_read not in (None, self.version):
            raise ConcurrentWriteError(f"{self.name} was written to after it was read")
        self.overwrite(rows)

    def load_once(self, rows: DataFrame) -> Self:
        """Write `rows` as the initial load. Does nothing if the table already has a load."""
        if not self.version:
            self.append(rows)
        return self

    def _insert(self, rows: DataFrame, suffix: str) -> None:
        version = self.version
        load = f"{_format_load_prefix(version + 1)}-{uuid.uuid4().hex[:8]}{suffix}"
        columns = [
            F.col(name) if name in rows.columns else F.lit(None)
            for name in self._widen(rows)
        ]
        rows.select(*columns, F.lit(load)).write.insertInto(
            self._identifier, overwrite=True
        )
        # An empty load creates no partition, so add it explicitly.
        self._alter(f"ADD IF NOT EXISTS PARTITION ({LOAD_COLUMN} = '{load}')")

    def _widen(self, rows: DataFrame) -> list[str]:
        """Add any new columns in `rows` to the table and return its non-partition column names."""
        table_schema = self.spark.table(self._identifier).drop(LOAD_COLUMN).schema
        if new_columns := get_new_columns(table_schema, rows.schema):
            self._alter(f"ADD COLUMNS ({StructType(new_columns).toNullable().toDDL()})")
            rows.sparkSession.catalog.refreshTable(self._identifier)
        return [column.name for column in (*table_schema, *new_columns)]

    def _loads(self) -> list[str]:
        partitions = (
            self.create().spark.sql(f"SHOW PARTITIONS {self._identifier}").collect()
        )
        return sorted(
            partition.removeprefix(f"{LOAD_COLUMN}=") for (partition,) in partitions
        )

    def _drop_superseded_loads(self) -> None:
        """Drop the partitions numbered below the latest full load.

        A load written concurrently with the full load has no lower number, so it is retained.
        """
        loads = self._loads()
        full_load_number = max(
            (
                _parse_load_number(load)
                for load in loads
                if load.endswith(FULL_LOAD_SUFFIX)
            ),
            default=0,
        )
        if superseded := [
            load for load in loads if _parse_load_number(load) < full_load_number
        ]:
            self._alter(
                "DROP "
                + ", ".join(
                    f"PARTITION ({LOAD_COLUMN} = '{load}')" for load in superseded
                )
            )

    def _between(self, after_version: int, end_version: int) -> DataFrame:
        in_range = (F.col(LOAD_COLUMN) > _format_load_prefix(after_version + 1)) & (
            F.col(LOAD_COLUMN) < _format_load_prefix(end_version + 1)
        )
        return (
            self.spark.table(self._identifier)
            .where(in_range & F.lit(after_version < end_version))
            .drop(LOAD_COLUMN)
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._identifier} {clause}")


def _format_load_prefix(load_number: int) -> str:
    return f"{load_number:010d}"


def _parse_load_number(load: str) -> int:
    return int(load.partition("-")[0])


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
