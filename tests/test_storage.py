"""Tests for reading input tables and writing outputs atomically."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, xxhash64

from coppice import SchemaError
from coppice.operators.frames import materialize
from coppice.session import CHECKPOINT_DIR, get_shared_folder, configured
from coppice.sources.dataset_version import dataset_version
from coppice.sources.folders import Folder
from coppice.sources.outputs import VersionedTable, resolve_output_folder
from coppice.sources.schemas import TABLE_SCHEMAS
from coppice.sources.tables import read_table
from tests.support import frame

CHANGES_SCHEMA = "id int, value string, deleted boolean"


def test_all_versions_remain_readable_after_upserts_and_compaction(spark, tmp_path):
    table = VersionedTable(Folder(spark, tmp_path), key=["id"], compact_after=3)
    table.replace(frame(spark, [(1, "a"), (2, "b")], "id int, value string"))
    upserts = (
        [(1, None, True), (3, "c"), (9, None, True)],
        [(1, "again"), (3, None)],
        [],
        [(2, "z")],
    )
    for rows in upserts:
        table.upsert(frame(spark, rows, CHANGES_SCHEMA))

    reopened = VersionedTable(Folder(spark, tmp_path), key=["id"])
    assert [
        sorted(reopened.read(version).collect()) for version in reopened.versions()
    ] == [
        [(1, "a"), (2, "b")],
        [(2, "b"), (3, "c")],
        [(1, "again"), (2, "b"), (3, None)],
        [(1, "again"), (2, "b"), (3, None)],
        [(1, "again"), (2, "z"), (3, None)],
    ]
    assert (tmp_path / "snapshot=3").is_dir()
    with pytest.raises(FileNotFoundError):
        reopened.read(5)


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    df = spark.range(20_000).withColumn("value", xxhash64("id"))
    table = VersionedTable(Folder(spark, tmp_path), key=["id"], compact_after=1)
    table.replace(df)
    table.upsert(df.filter("id < 10"))
    table.upsert(df.filter("id < 10000"))
    assert sorted(path.name for path in tmp_path.glob("snapshot=*")) == [
        "snapshot=0",
        "snapshot=2",
    ]


def test_small_upserts_are_compacted_to_limit_read_amplification(spark, tmp_path):
    table = VersionedTable(
        Folder(spark, tmp_path), ["id"], compact_after=3, sole_writer=True
    )
    table.replace(
        spark.range(50_000).selectExpr("int(id) AS id", "md5(string(id)) AS value")
    )
    for i in range(1, 8):
        table.upsert(frame(spark, [(0, str(i)), (i, None, True)], CHANGES_SCHEMA))

    for version in (3, 6, 7):
        df = VersionedTable(Folder(spark, tmp_path)).read(version)
        assert df.filter(f"id <= {version}").collect() == [(0, str(version))]
    scanned_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert scanned_dirs == {"snapshot=0", "merged=6", "changes=7"}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(Folder(spark, tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert table.versions() == [0]
    assert table.read().count() == 3


def test_publish_does_not_overwrite_committed_folder(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish("table", spark.range(3))
    with pytest.raises(FileExistsError):
        folder.publish("table", spark.range(5))
    assert (folder / "table").read().count() == 3


def test_read_table_rejects_schema_mismatch(spark, tmp_path):
    frame(spark, [(1,)], "source int").write.parquet(
        str(tmp_path / "hit_sources.parquet")
    )
    schema_errors = "column source is int but must be string; column label is missing"
    message = f"cannot use hit_sources: {schema_errors}"
    with pytest.raises(SchemaError, match=message):
        read_table(spark, tmp_path, "hit_sources")


def test_read_table_casts_compatible_types_to_declared_schema(spark, tmp_path):
    schema = "operation string, extra int, committed_at timestamp, version int"
    committed_at = datetime(2025, 7, 1, 12)
    source_df = frame(spark, [("write", 0, committed_at, 3)], schema)
    source_df.write.parquet(str(tmp_path / "dataset_versions.parquet"))
    result = read_table(spark, tmp_path, "dataset_versions")
    assert result.dtypes == list(TABLE_SCHEMAS["dataset_versions"].items())
    assert result.collect() == [(3, committed_at, "write")]


def test_materialize_creates_reliable_checkpoint_independent_of_input(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "input"))
    materialized = materialize(
        spark.read.parquet(str(tmp_path / "input")), total=F.sum("id")
    )
    spark.range(1).write.parquet(str(tmp_path / "input"), mode="overwrite")

    assert "ReliableCheckpointRDD" in materialized.frame.rdd.toDebugString().decode()
    assert materialized.frame.agg(count("*"), F.sum("id")).first() == (100, 4950)
    assert (materialized.rows, materialized.totals) == (100, {"total": 4950})


def test_dataset_without_history_is_versioned_by_content(spark, tmp_path):
    df = spark.range(50)
    tables = {"one": df, "shuffled": df.repartition(3), "more": spark.range(51)}
    for name, table_df in tables.items():
        table_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    original, repartitioned, extended = (
        dataset_version(spark, tmp_path, name) for name in tables
    )
    assert original == repartitioned != extended


def test_output_folder_defaults_to_session_shared_folder(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {CHECKPOINT_DIR: str(tmp_path)}):
            assert resolve_output_folder(spark, None).location.startswith(str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))
