"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from mastbook.jobs import JOBS
from mastbook.operators.dictionary import prefilter_objects
from mastbook.schemas import Table
from mastbook.sources.tables import ParquetSource
from tests.mini_network import TABLES
from tests.support import (
    SKEW_JOIN_SETTINGS,
    to_multiset,
    run_reference_query,
    get_final_plan,
    settings,
    write_tables,
)

# Simulate cluster scale, where no table is small enough to broadcast or fit in one partition.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.maxMetadataStringLength": 1000,
}


@pytest.fixture
def plans_of(spark, odd):
    """Provide a function that runs a job and returns the plans of its Parquet writes and result."""

    def collect_plans(job_name):
        plans = []
        original_write = DataFrameWriter.parquet

        def capture_plan(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            original_write(writer, *args, **kwargs)

        with settings(spark, LARGE_TABLE_SETTINGS), patch.object(
            DataFrameWriter, "parquet", capture_plan
        ):
            result_df = JOBS[job_name](spark, odd)
            plans.append(get_final_plan(result_df))
        assert to_multiset(result_df) == to_multiset(run_reference_query(odd, job_name))
        return "\n".join(plans)

    return collect_plans


def find_table_scans(plans, table):
    return re.findall(rf"FileScan parquet .*/{table}\.parquet.*", plans)


@pytest.mark.parametrize("name", ["lte_wide", "source_rejects"])
def test_job_scans_dictionary_once_and_avoids_unscalable_operators(plans_of, name):
    plans = plans_of(name)
    assert len(find_table_scans(plans, Table.OBJECTS)) == 1
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython|Broadcast", plans
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plans_of):
    plans = plans_of("site_layer_matrix")
    (objects_scan,), (cells_scan,) = find_table_scans(
        plans, Table.OBJECTS
    ), find_table_scans(plans, Table.LTE_CELLS)
    assert (
        "StringContains(co_dn,LNCEL-)" in objects_scan and "co_name" not in objects_scan
    )
    assert "EqualTo(conf_id,1)" in cells_scan and "lncel_p_max" not in cells_scan
    assert not find_table_scans(plans, Table.BARRING)


def test_cell_txrx_parses_path_once_and_aggregates_before_shuffle(plans_of):
    plans = plans_of("cell_txrx")
    assert plans.count("LCELL-([0-9]+)") == 1
    assert "partial_count" in plans


def test_dump_filter_is_pushed_down_and_lines_are_split_once(plans_of):
    plans = plans_of("dump_hardware_summary")
    (lines_scan,) = find_table_scans(plans, Table.DUMP_LINES)
    assert "EqualTo(file_id," in lines_scan
    assert plans.count("split(line") == 1


def test_reports_avoid_join_fanout_for_skewed_station(spark, tmp_path):
    num_copies = 30_000
    skewed_tables = {
        table: TABLES[table] * num_copies for table in (Table.ADDRESSES, Table.SHARING)
    }
    source = write_tables(tmp_path, TABLES | skewed_tables)
    counts = {
        row.Layer: row.ID
        for row in JOBS["site_hardware_summary"](spark, source).collect()
    }
    assert counts["L2100"] == 2 * num_copies**2
    assert JOBS["site_ip_list"](spark, source).count() == 3
    assert JOBS["site_drive_test_readiness"](spark, source).first().cells == 5


def test_lte_wide_uses_skew_join_for_skewed_station(spark, tmp_path):
    gids = range(1_000, 31_000, 3)
    extra_rows = {
        Table.OBJECTS: [(gid + 1, gid, f"MRBTS-0100/LNCEL-{gid}", None) for gid in gids]
        + [(gid + 2, 1, f"MRBTS-0100/LCELL-{gid}", None) for gid in gids],
        Table.LTE_CELLS: [(gid, 1, f"LZZ00000X_{gid}", gid, 1, 430, 1) for gid in gids],
        Table.CARRIERS: [(gid + 1, 1, 2050, 100, 0) for gid in gids],
        Table.CHANNELS: [(gid + 2, 1, 1) for gid in gids],
    }
    source = write_tables(
        tmp_path, {t: rows + extra_rows.get(t, []) for t, rows in TABLES.items()}
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        plan = get_final_plan(JOBS["lte_wide"](spark, source))
    assert re.search(r"SortMergeJoin\(skew=true\) \[coalesce\(MRBTS", plan)


def test_prefilter_excludes_objects_unrelated_to_3g_cells(spark, tmp_path):
    extra_cells = [(gid, 1, 1, 1, 1, 1, 1, 1) for gid in (32, 81)]
    tables = TABLES | {Table.UMTS_CELLS: TABLES[Table.UMTS_CELLS] + extra_cells}
    source = ParquetSource(spark, write_tables(tmp_path, tables))
    cell_tables = {Table.UMTS_CELLS: source.actual(Table.UMTS_CELLS)}
    selected_gids = {
        row.co_gid
        for row in prefilter_objects(source.read(Table.OBJECTS), cell_tables).collect()
    }
    assert selected_gids == {32, 81, 200, 201, 202, 203, 204, 210, 211}


def test_lte_wide_build_and_refresh_share_one_dictionary_scan(spark, odd):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with settings(spark, LARGE_TABLE_SETTINGS), patch.object(
        DataFrameWriter, "parquet", capture_plan
    ):
        refreshed_rows = to_multiset(JOBS["lte_wide_refresh"](spark, odd))
    assert len(find_table_scans("\n".join(plans), Table.OBJECTS)) == 1
    assert refreshed_rows and refreshed_rows != to_multiset(
        run_reference_query(odd, "lte_wide")
    )
