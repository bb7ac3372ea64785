from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stancelens.operators.counting import sum_by
from stancelens.sources import files
from stancelens.sources.store import (
    DELETED_COLUMN,
    CompactingTable,
    KeyedTable,
    StoredTable,
)
from stancelens.workspace import (
    IterationCheckpointer,
    materialize,
    settings,
    shared_folder,
)
from tests.support import bag


def ids(df):
    return sorted(row.id for row in df.collect())


def test_appends_add_to_latest_snapshot(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.append(spark.range(1))
    table.replace(spark.range(10, 12))
    table.append(spark.range(20, 21))
    reopened = StoredTable(spark, out_dir)
    assert (reopened.version(), ids(reopened.read())) == (3, [10, 11, 20])
    assert ids(reopened.read(version=1)) == [0]


def test_reading_missing_table_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, out_dir).read()


def test_failed_write_leaves_table_unchanged(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.replace(spark.range(3))
    failing = table.read().selectExpr(
        "CASE WHEN id < 2 THEN 7 ELSE raise_error('stop') END AS id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing)
    assert ids(table.read()) == [0, 1, 2]
    table.replace(table.read().withColumn("id", F.col("id") + 1))
    assert ids(table.read()) == [1, 2, 3]


def test_versions_without_success_marker_are_ignored(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.append(spark.range(1))
    table.append(spark.range(5, 6))
    Path(table.folders()[-1], "_SUCCESS").unlink()
    assert (table.version(), ids(table.read())) == (1, [0])


def test_append_is_idempotent_per_version(spark, out_dir):
    table = StoredTable(spark, out_dir)
    for _ in range(2):
        table.append(spark.range(2), version=1)
    assert ids(table.read()) == [0, 1]


def test_ensure_builds_only_once(spark, out_dir):
    StoredTable(spark, out_dir).ensure(lambda: spark.range(2))
    assert ids(StoredTable(spark, out_dir).ensure(pytest.fail)) == [0, 1]


def test_compaction_preserves_rows_and_version(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.append(spark.range(1))
    table.append(spark.range(1, 2))
    table.compact()
    assert (len(table.folders()), table.version()) == (1, 2)
    table.append(spark.range(2, 3), version=3)
    assert ids(table.read()) == [0, 1, 2]


def test_upserts_merge_and_are_compacted(spark, out_dir):
    table = KeyedTable(spark, out_dir, lambda df: sum_by(df, "id"))
    table.fan_in = 2
    for size in range(1, 6):
        table.upsert(spark.range(size).withColumn("n", F.lit(1)))
        assert len(table.folders()) <= 2
    assert bag(table.read()) == bag([(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)])


def test_filesystem_calls_per_append_do_not_grow_with_history(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("stancelens.sources.store._VERSIONS_PER_SHELF", 9)
    calls, hadoop_path = [], files.hadoop_path
    monkeypatch.setattr(
        files, "hadoop_path", lambda *args: calls.append(args) or hadoop_path(*args)
    )
    table = CompactingTable(spark, out_dir)
    call_counts = []
    table.fan_in = 3
    for i in range(36):
        calls.clear()
        table.append(spark.range(i, i + 1, numPartitions=1), i + 1)
        call_counts.append(len(calls))
    assert call_counts[28:] == call_counts[10:18]
    assert len(table.folders()) == 2 and ids(table.read()) == list(range(36))
    assert ids(table.read(version=20)) == list(range(20))


def test_updates_replace_and_delete_by_key_and_are_compacted(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("stancelens.sources.store._MAX_UPDATES", 2)
    table = StoredTable(spark, out_dir)
    table.replace(spark.range(8).selectExpr("id DIV 2 AS id"), basis="first")
    table.update(
        spark.range(1, 3).selectExpr(
            "id", "'new' AS note", f"id = 2 AS {DELETED_COLUMN}"
        ),
        "id",
    )
    table.append(spark.range(2, 3))
    expected = {(0, None): 2, (1, "new"): 1, (2, None): 1, (3, None): 2}
    assert bag(table.read()) == expected and len(table.folders()) == 3
    for _ in range(2):
        table.update(spark.range(0), "id")
    assert bag(table.read()) == expected and (len(table.folders()), table.basis()) == (
        1,
        "first",
    )


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(3))
    assert ids(df) == [0, 1, 2]
    assert all(
        shared_folder(spark).removeprefix("file:") in path for path in df.inputFiles()
    )


def test_checkpointer_deletes_only_its_own_old_checkpoints_and_none_on_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stancelens.workspace.shared_folder", lambda _: str(tmp_path))
    initial_df = df = materialize(spark.range(3))
    checkpointer = IterationCheckpointer(keep=2)
    for _ in range(4):
        previous_df, df = df, checkpointer.hand_on(df.withColumn("id", F.col("id") + 1))
    assert len(list(tmp_path.glob("*/pass-*"))) == 2
    with pytest.raises(PySparkException):
        checkpointer.hand_on(df.filter(F.raise_error(F.lit("stopped")).isNull()))
    assert [
        table.agg(F.min("id")).first()[0] for table in (initial_df, previous_df, df)
    ] == [0, 3, 4]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert shared_folder(session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_settings_are_restored_on_exit(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "3", "stancelens.trial": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("stancelens.trial", None) is None
