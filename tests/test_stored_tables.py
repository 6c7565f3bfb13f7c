"""Tests for jobs that merge into stored tables: planned configs, cell history, station registry."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from mastbook.plans.dumps import loads
from mastbook.plans.history.registers import (
    cell_history,
    cell_settings_on_date,
    station_registry_upsert,
)
from mastbook.plans.planning.activation import lte_wide_refresh, plan_apply
from mastbook.schemas import ACTUAL_CONF_ID, SETTINGS_TABLES, Table
from mastbook.storage import keyed_table
from tests import mini_network, odd_network
from tests.support import (
    Stopped,
    append_rows,
    to_multiset,
    run_reference_query,
    read_tables,
    settings,
    stop_at,
    write_tables,
)


def apply_planned_config(tables, plan_id):
    """Return the tables with each planned object's rows replaced by the plan's, marked as actual."""
    result = dict(tables)
    for table in SETTINGS_TABLES:
        planned_rows = [
            (gid, ACTUAL_CONF_ID, *rest)
            for gid, conf_id, *rest in tables[table]
            if conf_id == plan_id
        ]
        planned_gids = {row[0] for row in planned_rows}
        result[table] = planned_rows + [
            row for row in tables[table] if row[0] not in planned_gids
        ]
    return result


@pytest.mark.parametrize(
    ("tables", "plan"), [("sample", 2), ("odd", 2), ("odd", 7), ("empty", 2)]
)
def test_incremental_refresh_matches_full_rebuild(
    request, spark, tmp_path, tables, plan
):
    source = request.getfixturevalue(tables)
    rebuilt_source = write_tables(
        tmp_path, apply_planned_config(read_tables(source), plan)
    )
    assert to_multiset(lte_wide_refresh(spark, source, plan=plan)) == to_multiset(
        run_reference_query(rebuilt_source, "lte_wide")
    )


def test_refresh_writes_only_affected_stations_and_is_idempotent(spark, tmp_path):
    tables = {table: list(rows) for table, rows in mini_network.TABLES.items()}
    for table in SETTINGS_TABLES:
        tables[table] += [
            (gid + 5000, *rest) for gid, *rest in mini_network.TABLES[table]
        ]
    tables[Table.OBJECTS] += [
        (
            gid + 5000,
            parent and parent + 5000,
            path and path.replace("-0100", "-100"),
            name,
        )
        for gid, parent, path, name in mini_network.TABLES[Table.OBJECTS]
    ]
    # The plan has one barring row, for an object with a null path under a cell of station 0100.
    tables[Table.BARRING].append((32, 9, 1, 0))
    source = write_tables(tmp_path / "source", tables)
    output_dir = str(tmp_path / "stored")
    expected = run_reference_query(
        write_tables(tmp_path / "rebuilt", apply_planned_config(tables, 9)), "lte_wide"
    )

    with stop_at(keyed_table, "save_table", call=2), pytest.raises(Stopped):
        lte_wide_refresh(spark, source, output_dir, plan=9)
    assert to_multiset(
        lte_wide_refresh(spark, source, output_dir, plan=9)
    ) == to_multiset(expected)
    assert to_multiset(
        lte_wide_refresh(spark, source, output_dir, plan=9)
    ) == to_multiset(expected)
    change_df = spark.read.parquet(f"{output_dir}/lte_wide/change-00000001")
    assert {row.MRBTS for row in change_df.collect()} == {"0100"}


def test_plan_apply_is_idempotent(spark, odd, tmp_path):
    plan_apply(spark, odd, str(tmp_path))
    assert to_multiset(plan_apply(spark, odd, str(tmp_path))) == to_multiset(
        run_reference_query(odd, "plan_apply")
    )


@pytest.mark.parametrize("job", [cell_history, station_registry_upsert])
def test_merge_handles_late_appended_and_duplicate_dumps(spark, odd, tmp_path, job):
    tables = odd_network.tables(seed=1)
    lines = tables[Table.DUMP_LINES]
    late_file_ids = {
        file[0] for file in tables[Table.DUMP_FILES] if file[1].startswith("2018-01")
    }
    initial_lines = [
        line
        for line in lines
        if line[0] not in late_file_ids and (line[0] % 2 or line[1] > 50)
    ]
    source = write_tables(
        tmp_path / "source", {**tables, Table.DUMP_LINES: initial_lines}
    )
    output_dir = str(tmp_path / "stored")

    with stop_at(loads, "make_folder", call=2), pytest.raises(Stopped):
        job(spark, source, output_dir, loads=1)
    job(spark, source, output_dir, loads=1)
    append_rows(source, Table.DUMP_LINES, lines)
    assert to_multiset(job(spark, source, output_dir)) == to_multiset(
        run_reference_query(odd, job.__name__)
    )


def test_merge_bounds_rows_per_task_regardless_of_shuffle_partitions(spark, tmp_path):
    # Synthetic dump.
    num_cells = 250_000
    dump_date = date(2018, 2, 5)
    arrival_time = datetime(2018, 2, 6, tzinfo=UTC)
    tables = {
        Table.DUMP_FILES: [(0, f"{dump_date}_LTE_CFG_QUERRY.csv", arrival_time)],
        Table.DUMP_LINES: [
            (0, n + 1, f"{n},{n}-1{',' * 17}") for n in range(num_cells)
        ],
    }
    source = write_tables(tmp_path / "source", tables)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        settings_df = cell_settings_on_date(spark, source, str(tmp_path), dump_date)
    assert settings_df.groupBy("valid_from", "confirmed_on").count().collect() == [
        (dump_date, dump_date, num_cells)
    ]
    part_files = (tmp_path / "cell_history").rglob("part-*")
    assert (
        max(pq.read_metadata(part_file).num_rows for part_file in part_files) <= 200_000
    )
