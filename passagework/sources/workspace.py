"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.session import using_settings

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Parquet buffers a whole row group, and by default checks its size only every 100 rows or more.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="passagework-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return the directory for a job's tables: `work_dir`, or a unique path in shared storage."""
    return work_dir or f"{get_shared_dir(spark)}/passagework-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_if_repartitioned(df: DataFrame) -> DataFrame:
    """Materialize `df` if its plan has a repartition, so that each job does not repeat it."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return materialize(df) if "Repartition" in plan else df


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, which provides compression, size statistics and column pruning.

    Upstream shuffle files are cleaned up immediately, since they are no longer needed.
    """
    spark = df.sparkSession
    path = resolve_work_dir(spark)
    with using_settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_into_hash_buckets(
    df: DataFrame, key_columns: Sequence[str], num_buckets: int
) -> Iterator[DataFrame]:
    """Hash-partition `df` by `key_columns` and yield each bucket, computing `df` only once."""
    spark = df.sparkSession
    path = resolve_work_dir(df.sparkSession)
    bucketed_df = df.withColumn(
        "slice", F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets))
    )
    bucketed_df.hint("rebalance", "slice").write.partitionBy("slice").parquet(path)
    materialized_df = spark.read.schema(bucketed_df.schema).parquet(path)
    for bucket_id in range(num_buckets):
        yield materialized_df.where(F.col("slice") == bucket_id).drop("slice")
