"""Tests for atomic table commits, atomic file writes and scratch storage in the shared checkpoint directory."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tarebook.session import APPENDS_PER_REWRITE, BUCKET_ROWS
from tarebook.storage import scratch
from tarebook.storage.filesystem import Folder, HadoopFolder
from tarebook.storage.snapshots import (
    ConcurrentWriteError,
    SnapshotTable,
    TenantBucketedTable,
)
from tests.builders import read_files_recursively, collect_sorted_rows


def test_reads_are_snapshot_isolated_and_failed_write_leaves_table_unchanged(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    first_snapshot_df = table.overwrite(spark.range(3))
    table.overwrite(first_snapshot_df.select((col("id") + 10).alias("id")))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()).repartition(2)
        )
    assert collect_sorted_rows(first_snapshot_df) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(SnapshotTable(spark, str(tmp_path)).read()) == [
        (10,),
        (11,),
        (12,),
    ]


def test_conflicting_write_raises_and_preserves_concurrent_commit(spark, tmp_path):
    class ConflictingWriteTable(SnapshotTable):
        def _write(self, df):
            SnapshotTable(spark, self.path).append(spark.range(1))
            return super()._write(df)

    table = ConflictingWriteTable(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError):
        table.append(spark.range(5, 6))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_single_tenant_read_and_rewrite_touch_only_its_bucket(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set(BUCKET_ROWS.key, 30)
    table = TenantBucketedTable(spark, str(tmp_path), ["tenant"])
    initial_files = set(
        table.overwrite(
            spark.range(200).selectExpr("concat('ö', id) AS tenant", "id")
        ).inputFiles()
    )
    bucket_ids = {table.bucket_of("ö7")}
    bucket_df = table.read_buckets(bucket_ids)
    assert ("ö7", 7) in collect_sorted_rows(bucket_df) and table.buckets_of(
        bucket_df
    ) == bucket_ids

    table.replace_buckets(bucket_ids, bucket_df.withColumn("id", -col("id")))
    assert initial_files - set(table.read().inputFiles()) == set(bucket_df.inputFiles())
    assert ("ö7", -7) in collect_sorted_rows(table.read())
    assert table.read().count() == 200


def test_bucket_count_doubles_as_table_grows_without_rewriting_files(spark, tmp_path):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(BUCKET_ROWS.key, 50)
    table = TenantBucketedTable(isolated_spark, str(tmp_path), ["tenant"])
    df = isolated_spark.range(400).selectExpr("string(id % 40) tenant", "id")
    initial_files = set(table.overwrite(df.filter("id < 100")).inputFiles())
    assert len(table.buckets) == 2
    table.append(df.filter("id >= 100"))
    assert len(table.buckets) == 8 and initial_files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read_buckets({3})) == [
        row for row in collect_sorted_rows(df) if table.bucket_of(row[0]) == 3
    ]

    table.replace_tenants(df.filter("id = 7"), df.filter("id = 7"))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        df.filter("tenant != '7' OR id = 7")
    )
    assert table.snapshot.rows == 391


def test_appends_are_compacted_and_unused_folders_are_listed(spark, tmp_path):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(APPENDS_PER_REWRITE.key, 2)
    table = SnapshotTable(isolated_spark, str(tmp_path))
    for batch_id in range(4):
        table.append(isolated_spark.range(batch_id, batch_id + 1), batch_id=batch_id)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (3,)]
    assert (
        len(table.snapshot.folders),
        len(table.unused_folders()),
        table.snapshot.last_batch,
    ) == (1, 3, 3)


def test_interrupted_write_keeps_original_and_leaves_no_temp_file(tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise OSError("disk full")

    folder = Folder(str(tmp_path))
    folder.write("a/report", [b"old"])
    with pytest.raises(OSError, match="disk full"):
        folder.write("a/report", yield_chunk_then_fail())
    assert read_files_recursively(tmp_path) == {"a/report": b"old"}


def test_table_requires_only_the_hadoop_filesystem(spark, tmp_path):
    # A ViewFS mount table exists only in the Hadoop configuration, as credentials and endpoints often do.
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shelf.link./tables", tmp_path.as_uri()
    )
    table = TenantBucketedTable(spark, "viewfs://shelf/tables/weighings", ["tenant"])
    df = spark.range(2).selectExpr("'a' AS tenant", "id")
    table.overwrite(df.filter("id = 0"))
    table.append(df.filter("id = 1"))
    assert collect_sorted_rows(
        TenantBucketedTable(spark, table.path, ["tenant"]).read()
    ) == [("a", 0), ("a", 1)]
    assert sum(table.snapshot.sizes.values()) == sum(
        file.stat().st_size for file in tmp_path.rglob("*.parquet")
    )


def test_creating_existing_file_keeps_original_and_leaves_no_temp_file(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.create("states/1", b"first")
    with pytest.raises(FileExistsError):
        folder.create("states/1", b"second")
    assert (folder.names("states"), folder.read("states/1")) == (["states/1"], b"first")


def test_folder_prevents_path_traversal(tmp_path):
    Folder(str(tmp_path / "root")).write("/../x", [b""])
    assert list(read_files_recursively(tmp_path)) == ["root/%2E%2E/x"]


def test_probe_validates_every_path_but_writes_once_per_folder(tmp_path):
    (tmp_path / "own").mkdir()
    (tmp_path / "taken").touch()
    folder = Folder(str(tmp_path))
    folder._files = Mock(wraps=folder._files)
    for path in ("a/export", "b/export", "own/export", "own/report"):
        folder.probe(path)
    assert folder._files.open_output_stream.call_count == 2
    with pytest.raises(NotADirectoryError):
        folder.probe("taken/export")
    with pytest.raises(IsADirectoryError):
        folder.probe("own")


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    unscoped_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope(spark):
        scoped_dir = (
            scratch.materialize(spark.range(2)).inputFiles()[0].rpartition("/")[0]
        )
        assert Folder(scoped_dir).exists()
    assert not Folder(scoped_dir).exists()
    assert unscoped_df.count() == 2


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.scratch_path(spark, "step").startswith(checkpoint_dir)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_single_process", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "step")
