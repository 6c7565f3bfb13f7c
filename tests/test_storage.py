"""Tests for table publishing, staging, KeyedTable and AppendTable."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, isnull, spark_partition_id

from mastbook.storage import keyed_table, scratch
from mastbook.storage.append_table import AppendTable, build_pushdown_filter
from mastbook.storage.files import REPLACED_DIR, save_table
from mastbook.storage.keyed_table import KeyedTable
from mastbook.storage.scratch import CHECKPOINT_DIR_SETTING, shared_folder, staged
from tests.support import to_multiset, make_df

SCHEMA = "key string, value int"


def inject_write_failure(df):
    """Add a runtime assertion that fails the Spark job after the write has started."""
    return df.repartition(2).where(
        isnull(assert_true(spark_partition_id() < 0, "stopped"))
    )


def test_overwrite_backs_up_previous_table(spark, tmp_path):
    table_path = str(tmp_path / "table")
    save_table(spark.range(1), table_path)
    assert save_table(spark.range(5), table_path).count() == 5
    (backup_path,) = (tmp_path / REPLACED_DIR).iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 1


def test_staging_uses_shared_dir_and_cleanup_drops_only_own_tables(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_working_copies", {})
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR_SETTING))
    (shared_dir / "staged-by-someone-else").mkdir()
    existing_paths = set(shared_dir.iterdir())
    staged_files = staged(spark.range(3)).inputFiles()
    assert staged_files and all(
        file.startswith(shared_dir.as_uri()) for file in staged_files
    )
    scratch.drop_all_staged_tables(spark)
    assert set(shared_dir.iterdir()) == existing_paths


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_keyed_table_reads_every_version_across_changes_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 3)
    table = KeyedTable(spark, str(tmp_path), make_df(spark, [], SCHEMA).schema, ["key"])
    assert table.version() is None and table.read().isEmpty()
    changes = [
        {"a": [1, 1], "b": [2], None: [3], "z": [0]},
        {"a": [4], "c": [5]},
        {"b": [], "c": [6, 7], None: [8]},
        {"c": [], "unknown": []},
        {"b": [9], None: []},
        {},
    ]
    state, expected_versions = {}, []
    for change in changes:
        rows = [(key, value) for key, values in change.items() for value in values]
        table.replace(
            make_df(spark, rows, SCHEMA), make_df(spark, zip(change), "key string")
        )
        state |= change
        expected_versions.append(
            to_multiset(
                (key, value) for key, values in state.items() for value in values
            )
        )
        assert to_multiset(table.read()) == expected_versions[-1]
    assert [
        to_multiset(table.read(version)) for version in range(len(changes))
    ] == expected_versions
    assert len(list(tmp_path.glob("snapshot-*"))) == 2


def test_failed_write_leaves_keyed_table_unchanged(spark, tmp_path):
    initial_df = make_df(spark, [("a", 1)], SCHEMA)
    table = KeyedTable(spark, str(tmp_path), initial_df.schema, ["key"])
    table.replace(initial_df)
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            inject_write_failure(make_df(spark, [("a", 2), ("b", 3)], SCHEMA))
        )
    assert table.version() == 0 and to_multiset(table.read()) == to_multiset(initial_df)


def test_append_table_deduplicates_across_batches(spark, tmp_path):
    first_df = make_df(spark, [("a", 1), ("a", 1), ("b", 2)], SCHEMA)
    second_df = make_df(spark, [("b", 2), ("c", None)], SCHEMA)
    table = AppendTable(spark, str(tmp_path), first_df.schema, ["key"])
    for batch_df in (first_df, second_df, second_df, first_df.limit(0)):
        table.add(batch_df.distinct(), build_pushdown_filter(batch_df, "key"))
    expected = to_multiset([("a", 1), ("b", 2), ("c", None)])
    assert to_multiset(table.read()) == expected
    assert to_multiset(spark.read.parquet(str(tmp_path)).drop("load")) == expected


def test_keyed_table_read_prunes_partitions(spark, tmp_path):
    initial_df = make_df(spark, [("a", 1), ("b", 2)], SCHEMA)
    table = KeyedTable(
        spark, str(tmp_path), initial_df.schema, ["key"], partition_by=["key"]
    )
    table.replace(initial_df)
    table.replace(make_df(spark, [("a", 3), ("b", 4)], SCHEMA))
    for part_file in tmp_path.glob("*/key=b/part-*"):
        part_file.write_bytes(b"made unreadable for the test")
    assert table.read(within=col("key") == "a").collect() == [("a", 3)]
