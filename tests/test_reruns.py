"""Tests that reruns on the same output directory are incremental and match a fresh run."""

from datetime import date

import pytest

from mastbook.functions.dump_format import format_dump_name, build_header_line
from mastbook.plans.cells.tables import lte_wide, umts_cells
from mastbook.plans.dumps.archive import dump_archive_load
from mastbook.plans.history.registers import (
    approx_archive_counts,
    cell_history,
    cell_settings_on_date,
    station_registry_upsert,
)
from mastbook.plans.planning.activation import lte_wide_refresh
from mastbook.schemas import LTE, Table
from mastbook.storage import files
from mastbook.streaming.sites import stream_site_ips
from tests.mini_network import TABLES
from tests.support import to_multiset, run_reference_query, read_tables, write_tables
from tests.test_stored_tables import apply_planned_config

DAY = date(2018, 5, 7)


def write_lte_dump(dump_dir, day, *cells):
    """Write a synthetic LTE dump for a day in May 2018 from ``(station, power)`` tuples."""
    records = [
        f"0,{s}-1,1,L2100,{s},S{day},n,1,f,1,{p},m,,,,1TX,r,none,ip{day}"
        for s, p in cells
    ]
    dump_dir.mkdir(exist_ok=True)
    file_name = format_dump_name(LTE, date(2018, 5, day))
    (dump_dir / file_name).write_text("\n".join([build_header_line(LTE), *records]))
    return file_name


def test_refresh_reverts_previously_applied_plan(spark, odd, tmp_path):
    output_dir = str(tmp_path / "stored")
    rebuilt_source = write_tables(
        tmp_path / "rebuilt", apply_planned_config(read_tables(odd), 3)
    )
    plan_2_rows = to_multiset(lte_wide_refresh(spark, odd, output_dir, plan=2))
    plan_3_rows = to_multiset(lte_wide_refresh(spark, odd, output_dir, plan=3))
    assert (
        plan_3_rows
        == to_multiset(run_reference_query(rebuilt_source, "lte_wide"))
        != plan_2_rows
    )
    assert to_multiset(
        lte_wide_refresh(spark, odd, output_dir, plan=99)
    ) == to_multiset(run_reference_query(odd, "lte_wide"))
