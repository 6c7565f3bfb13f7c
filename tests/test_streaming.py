"""Tests for streaming jobs under arbitrary batching, redelivery, failures and restarts."""

import re
from datetime import UTC, date, datetime

import pytest

from mastbook.jobs import JOBS
from mastbook.schemas import Table
from mastbook.sources.tables import ParquetSource
from mastbook.storage import files
from mastbook.storage.append_table import AppendTable
from mastbook.streaming.cells import stream_lock_changes
from mastbook.streaming.ingest import UNLISTED_LINES_TABLE, stream_dump_ingest
from tests import odd_network
from tests.support import (
    append_rows,
    to_multiset,
    run_reference_query,
    stop_at,
    write_tables,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_independent_of_batching_restarts_and_redelivery(
    spark, odd, tmp_path, name
):
    tables = odd_network.tables(seed=1)
    streamed_table = Table.CHANNELS if name == "stream_cell_txrx" else Table.DUMP_LINES
    rows = tables[streamed_table]
    input_dir = write_tables(tmp_path / "inbox", {**tables, streamed_table: rows[0::3]})
    source = ParquetSource(spark, input_dir, files_per_batch=1)
    output_dir = str(tmp_path / "stored")
    JOBS[name](spark, source, output_dir)

    # Fail after the batch is written to a table but before the stream commits it to the checkpoint.
    append_rows(input_dir, streamed_table, rows[1::3])
    with stop_at(files, "publish", call=1, after=True), pytest.raises(
        Exception, match="Stopped"
    ):
        JOBS[name](spark, source, output_dir)

    redelivered_rows = rows[::2] if streamed_table == Table.DUMP_LINES else []
    append_rows(input_dir, streamed_table, rows[2::3] + redelivered_rows)
    assert to_multiset(JOBS[name](spark, source, output_dir)) == to_multiset(
        run_reference_query(odd, name)
    )


def test_late_line_retracts_emitted_lock_change(spark, tmp_path):
    # Synthetic dumps.
    def make_line(file_id, line_no, state):
        return file_id, line_no, f"0,007,S,cell,1,2,3,{state},,,"

    arrival_time = datetime(2018, 3, 1, tzinfo=UTC)
    tables = {
        Table.DUMP_FILES: [
            (n, f"2018-02-0{n}_3G_CFG_QUERRY.csv", arrival_time) for n in (1, 2)
        ],
        Table.DUMP_LINES: [make_line(1, 9, "Locked"), make_line(2, 9, "Unlocked")],
    }
    source = write_tables(tmp_path / "inbox", tables)
    output_dir = str(tmp_path / "stored")
    assert stream_lock_changes(spark, source, output_dir).count() == 1
    append_rows(source, Table.DUMP_LINES, [make_line(1, 3, "Unlocked")])
    assert stream_lock_changes(spark, source, output_dir).isEmpty()


def test_lines_from_unlisted_file_are_quarantined(spark, tmp_path):
    unlisted_line = (7, 1, "a line made up for the test")
    source = write_tables(
        tmp_path / "inbox", {Table.DUMP_LINES: [unlisted_line, unlisted_line]}
    )
    assert stream_dump_ingest(spark, source, str(tmp_path)).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/ingest/{UNLISTED_LINES_TABLE}").drop(
        "load"
    ).collect() == [unlisted_line]


def test_backlog_is_not_cached_and_staging_is_cleaned_up(
    spark, odd, tmp_path, monkeypatch
):
    plans = []
    original_add = AppendTable.add
    shared_dir = tmp_path / "shared"

    def capture_plan(table, df, within):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_add(table, df, within)

    monkeypatch.setattr(AppendTable, "add", capture_plan)
    monkeypatch.setattr(
        "mastbook.storage.scratch.shared_folder", lambda _: str(shared_dir)
    )
    counts_df = stream_dump_ingest(spark, odd, str(tmp_path / "stored"))
    assert to_multiset(counts_df) == to_multiset(
        run_reference_query(odd, "stream_dump_ingest")
    )
    assert len(plans) == 4 and not any("InMemoryTableScan" in plan for plan in plans)
    assert list(shared_dir.iterdir()) == []


def test_each_table_scans_only_its_own_batch_partition(
    spark, odd, tmp_path, monkeypatch
):
    scanned_partitions = []
    original_add = AppendTable.add

    def capture_partitions(table, df, within):
        plan = df._jdf.queryExecution().executedPlan().toString()
        scanned_partitions.append(
            re.findall(r"PartitionFilters: \[[^]]*kind#\d+ = (\w+)", plan)
        )
        original_add(table, df, within)

    monkeypatch.setattr(AppendTable, "add", capture_partitions)
    stream_dump_ingest(spark, odd, str(tmp_path))
    assert sorted(scanned_partitions) == [["3G"], ["LTE"], ["no_dump"], ["no_record"]]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_file_listed_for_lte_and_3g_is_ingested_as_both(spark, tmp_path):
    # Synthetic file listing and dump line.
    arrival_time = datetime(2018, 3, 1, tzinfo=UTC)
    tables = {
        Table.DUMP_FILES: [
            (1, f"{tech}_CFG_QUERRY.csv", arrival_time) for tech in ("LTE", "3G")
        ],
        Table.DUMP_LINES: [(1, 1, "0,007,S,cell,1,2,3,,,,")],
    }
    counts_df = stream_dump_ingest(
        spark, write_tables(tmp_path / "inbox", tables), str(tmp_path)
    )
    assert to_multiset(counts_df) == to_multiset(
        [(1, "LTE", None, 1, 1, 1), (1, "3G", None, 1, 1, 1)]
    )
