"""Tests for table storage: atomic writes, schema evolution, merges and catalog registration."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from passagework.sources.catalog import CatalogTable
from passagework.sources.filesystem import MetadataStore
from passagework.sources.tables import ConcurrentWriteError, KeyedTable, Table
from passagework.sources.workspace import get_shared_dir
from tests.comparing import collect_sorted_rows


def inject_failure(df):
    return df.where(F.assert_true(F.col("id") < 50).isNull())


@pytest.fixture(params=["switched", "catalog"])
def table(spark, tmp_path, request):
    path = str(tmp_path / "it's 50% done")
    if request.param == "catalog":
        return CatalogTable(spark, path, "id bigint")
    return Table(spark, path)


def read_table_rows(table):
    """Return the sorted rows. For a catalog table, also assert that reading by name matches."""
    rows = collect_sorted_rows(table.read())
    if isinstance(table, CatalogTable):
        assert collect_sorted_rows(table.spark.table(table.name).drop("load")) == rows
    return rows


def test_failed_first_write_does_not_create_table(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        table.replace(inject_failure(spark.range(99)), progress=1)
    assert not table.exists() and table.properties == {}
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2))
    for write in (table.append, table.replace):
        with pytest.raises(SparkRuntimeException):
            write(inject_failure(spark.range(99)))
    table.append(spark.range(2, 3))
    assert read_table_rows(table) == [(0,), (1,), (2,)]


def test_reader_keeps_snapshot_after_replace(spark, tmp_path):
    table = Table(spark, str(tmp_path)).load_once(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 10))
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_rows(table.read()) == [(10,), (11,)]


def test_replace_detects_concurrent_append(spark, table):
    stale_df = table.load_once(spark.range(1)).read()
    table.append(spark.range(1, 2))
    with pytest.raises(ConcurrentWriteError):
        table.replace(stale_df)
    table.replace(table.read().where("id > 0"))
    assert read_table_rows(table) == [(1,)]
    table.overwrite(spark.range(0))
    assert read_table_rows(table) == []


def test_schema_evolution_rewrites_no_files_and_survives_reregistration(
    spark, tmp_path
):
    table = CatalogTable(spark, str(tmp_path), "id bigint", "widening.numbers")
    table.load_once(spark.range(1))
    mtime_by_path = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    table.append(spark.range(1, 2).select(F.lit("new").alias("note"), "id"))
    reregistered_table = CatalogTable(
        spark, str(tmp_path), "id bigint", "widening.again"
    )
    assert (
        read_table_rows(table)
        == read_table_rows(reregistered_table)
        == [(0, None), (1, "new")]
    )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtime_by_path.items()
    )


def test_append_rejects_column_type_change(spark, table):
    with pytest.raises(TypeError, match="stored as bigint"):
        table.load_once(spark.range(1)).append(
            spark.range(1).select(F.col("id").cast("string"))
        )


def test_appends_can_be_read_incrementally_until_table_is_rewritten(spark, table):
    for i in range(5):
        table.append(spark.range(i, i + 1))
        assert table.version == i + 1
    assert collect_sorted_rows(table.written_since(3)) == [(3,), (4,)]
    assert collect_sorted_rows(table.written_since(5)) == []
    table.replace(table.read())
    assert table.written_since(5) is None


def test_merge_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_MERGES", 2)
    table, expected = KeyedTable(spark, str(tmp_path), "key"), {}
    keys = [None, "a", "b", "c"]
    for step in range(6):
        changes = [(keys[(step + i) % 4], step, (step + i) % 3 == 0) for i in range(3)]
        table.merge(
            spark.createDataFrame(changes, "key string, value int, deleted boolean")
        )
        expected |= {key: (value, deleted) for key, value, deleted in changes}
        assert {
            key: tuple(rest)
            for key, *rest in collect_sorted_rows(table.read_with_deleted())
        } == expected
        assert table.read().count() == sum(
            not deleted for _, deleted in expected.values()
        )
        assert len(table.latest().parts) <= 3


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    store = MetadataStore(spark, str(tmp_path))
    store.create_json("1.json", "first")
    with pytest.raises(FileExistsError):
        store.create_json("1.json", "second")
    assert store.read_json("1.json") == "first"


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=id
        )
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
