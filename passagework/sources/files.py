"""Read a directory tree of documents as one row per file.

Rows have `path`, `modification_time`, `length` and `content`. `path` is relative to the root
directory, so chunk IDs stay stable if the directory moves. Empty files are skipped, as are paths
that match the `unfinished` regex, which lets writers upload to a temporary name and then rename.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.session import get_task_slots
from passagework.sources.filesystem import MetadataStore

# By default a file stream ignores files that are a week older than the newest one it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# File extensions that browsers and Hadoop use for partial copies and checksums.
DEFAULT_TEMP_FILE_PATTERN = r"\.(part|tmp|crdownload|_COPYING_|crc)$"

# Hadoop's default local file system looks for checksum files, and fails on names with a colon.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modification_time": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
)
_LISTING_SCHEMA = "path string, modification_time timestamp, length bigint"
# Paths that Spark's file sources skip, including everything under a matching directory.
_HIDDEN_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_(/|$)"
_ROWS_PER_BATCH = 4096


def scan_files(
    spark: SparkSession,
    directory: str,
    streaming: bool = False,
    unfinished: str | None = None,
    **options: str,
) -> DataFrame:
    """Recursively read the files under `directory`.

    Batch reads include hidden files (see `scan_hidden_files`); streaming reads cannot.
    """
    root = MetadataStore(spark, directory).qualified_path.rstrip("/") + "/"
    reader = (
        spark.readStream.options(**MAX_FILE_AGE_OPTIONS) if streaming else spark.read
    )
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup="true", **_RAW_LOCAL_FS_OPTIONS, **options)
        .load(directory)
        .withColumn("path", F.regexp_replace("path", f"^{re.escape(root)}", ""))
        .withColumnRenamed("modificationTime", "modification_time")
    )
    visible_df = _exclude_temp_files(
        files_df.where(~F.col("path").rlike(_HIDDEN_PATH_PATTERN)), unfinished
    )
    return (
        visible_df
        if streaming
        else visible_df.union(scan_hidden_files(spark, directory, unfinished))
    )


def scan_hidden_files(
    spark: SparkSession, directory: str, unfinished: str | None = None
) -> DataFrame:
    """Read the files that Spark skips because a path component starts with '_' or '.'.

    Listing is parallelized by top-level directory. Contents are read in a separate stage, and
    only for the rows and columns that the query uses.
    """
    filesystem, root = MetadataStore(spark, directory).for_tasks()
    list_dirs = partial(_list_folders, filesystem=filesystem, root=root)
    root_df = spark.range(1, numPartitions=1).select(
        F.lit("").alias("path"),
        F.lit(None).cast("timestamp").alias("modification_time"),
        F.lit(None).cast("bigint").alias("length"),
    )
    top_level_df = root_df.mapInArrow(
        partial(list_dirs, recursive=False), _LISTING_SCHEMA
    )
    listing_df = top_level_df.repartition(get_task_slots(spark), "path").mapInArrow(
        partial(list_dirs, recursive=True), _LISTING_SCHEMA
    )
    hidden_df = _exclude_temp_files(
        listing_df.where(F.col("path").rlike(_HIDDEN_PATH_PATTERN)).where("length > 0"),
        unfinished,
    )

    @F.arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            for path in paths.to_pylist():
                with filesystem.open_input_file(f"{root}/{path}") as file:
                    yield pa.array([file.read()])

    return hidden_df.repartition(get_task_slots(spark), "path").withColumn(
        "content", read_content("path")
    )


def _exclude_temp_files(files_df: DataFrame, unfinished: str | None) -> DataFrame:
    return files_df.where(~F.col("path").rlike(unfinished)) if unfinished else files_df


def _list_folders(
    batches: Iterator[pa.RecordBatch],
    filesystem: fs.FileSystem,
    root: str,
    recursive: bool,
) -> Iterator[pa.RecordBatch]:
    """Pass file rows through and expand each directory row (null `length`) into its entries."""
    for batch in batches:
        yield batch.filter(batch["length"].is_valid()).cast(_LISTING_ARROW_SCHEMA)
        for directory in batch.filter(batch["length"].is_null())["path"].to_pylist():
            selector = fs.FileSelector(
                f"{root}/{directory}".rstrip("/"), recursive=recursive
            )
            for entries in batched(filesystem.get_file_info(selector), _ROWS_PER_BATCH):
                rows = [(e.path[len(root) + 1 :], e.mtime, e.size) for e in entries]
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)],
                    schema=_LISTING_ARROW_SCHEMA,
                )
