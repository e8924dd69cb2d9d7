"""SparkSession setup and configuration helpers for the CLI and the tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Long-running streams checkpoint intermediate results in every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A stream killed while writing its first offsets leaves a temp file that would block a restart.
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false",
    # Recording a Python call site for every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# With Spark's default, a few copies of one text batch can exhaust a Python worker's memory.
PYTHON_BATCH_BYTES = 8 << 20
PYTHON_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("passagework")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the user has set a limit.

    The setting is not restored afterwards, because Spark only reads it at execution time.
    """
    if spark.conf.get(PYTHON_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(PYTHON_BATCH_BYTES_CONF, str(PYTHON_BATCH_BYTES))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised to at least one per task slot."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_task_slots(spark)
    )
