"""Test the cell tables and reports for a single site against hand-computed results."""

import pytest

from mastbook.codebooks import LAYERS
from mastbook.plans.audits.merge import merge_fanout_audit, merge_loss_audit
from mastbook.plans.cells import tables
from mastbook.plans.intake.checks import RejectedRowsError, source_rejects
from mastbook.plans.reports.tables import (
    site_cell_list,
    site_hardware_summary,
    site_ip_list,
)
from tests.mini_network import SITE
from tests.support import to_multiset

MODULES = "2xMODB 1xX"
ADDRESSES = ("10.0.0.1", "10.0.0.2")
EXPECTED_ANTENNAS = {"0100-0": "1RX", "0100-10": "2TX2RX", "0100-11": "1TX2RX"}
LTE_CELLS = [
    ("0100-0", 0, None, "0100", SITE, f"L{SITE}3", 258, "5110/5", 13, 430)
    + (None, "shutting down", "barred", "Reserved"),
    ("0100-10", 10, "L2100", "0100", SITE, f"L{SITE}1", 256, "2050/10", 11, 430)
    + ("Closed Loop MIMO (4x4)", "unlocked", "notBarred", "Not Reserved"),
    ("0100-11", 11, "L1900", "0100", SITE, f"L{SITE}2", 257, "675/1.4", 12, 460)
    + ("TXDiv", "locked", None, None),
    ("0100-110", 110, "L2100-2", "0100", SITE, f"L{SITE}5", 260, None, 15, 430)
    + ("SingleTX", "unlocked", None, None),
]
UMTS_CELLS = [
    ("0777", SITE, f"U{SITE}1", 7001, 10562, 101)
    + ("Unlocked", "Not barred", "Not reserved", "10.0.0.1"),
    (
        "0777",
        SITE,
        f"U{SITE}2",
        7002,
        10587,
        102,
        "Locked",
        "Barred",
        "Reserved",
        "10.0.0.1",
    ),
]


def test_station_tables(spark, mini):
    assert to_multiset(tables.station_ips(spark, mini)) == to_multiset(
        ("0100", ip) for ip in ADDRESSES
    )
    assert to_multiset(tables.station_radio_modules(spark, mini)) == to_multiset(
        [("0100", MODULES)]
    )
    assert to_multiset(tables.station_rf_sharing(spark, mini)) == to_multiset(
        [("0100", "none")]
    )
    assert to_multiset(tables.cell_txrx(spark, mini)) == to_multiset(
        EXPECTED_ANTENNAS.items()
    )


def test_lte_cells(spark, mini):
    assert to_multiset(tables.lte_cells(spark, mini)) == to_multiset(LTE_CELLS)


def test_wide_table_fans_out_per_address_and_writes_rejects(spark, mini, tmp_path):
    assert to_multiset(tables.lte_wide(spark, mini, str(tmp_path))) == to_multiset(
        (*cell, EXPECTED_ANTENNAS[cell[0]], MODULES, "none", ip)
        for cell in LTE_CELLS[:3]
        for ip in ADDRESSES
    )
    rejects_df = spark.read.parquet(str(tmp_path / "source_rejects"))
    assert rejects_df.select(
        "table_name", "obj_gid", "ch_direction", "reason"
    ).collect() == [("c_srm_ch", 999, 1, "no_object")]


def test_umts_cells(spark, mini, tmp_path):
    assert to_multiset(tables.umts_cells(spark, mini, str(tmp_path))) == to_multiset(
        UMTS_CELLS
    )
    rejects_df = spark.read.parquet(str(tmp_path / "source_rejects"))
    assert rejects_df.select("obj_gid", "reason").collect() == [
        (204, "no_station_number")
    ]


def test_umts_site_listing(spark, mini):
    expected = [(cell[0], *cell[2:], SITE) for cell in UMTS_CELLS]
    assert to_multiset(tables.umts_site_listing(spark, mini, SITE)) == to_multiset(
        expected
    )
    assert tables.umts_site_listing(spark, mini, SITE.lower()).isEmpty()


def test_shared_ip_is_listed_once_per_technology(spark, mini):
    expected = [
        (SITE, "LTE", "10.0.0.1"),
        (SITE, "LTE", "10.0.0.2"),
        (SITE, "3G", "10.0.0.1"),
    ]
    assert to_multiset(site_ip_list(spark, mini)) == to_multiset(expected)


def test_hardware_summary_includes_all_layers_and_counts_duplicates(spark, mini):
    station_values = (MODULES, "none")
    populated_layers = [
        (
            SITE,
            "L2100",
            1,
            2,
            *station_values,
            "2TX2RX",
            "Closed Loop MIMO (4x4)",
            "430",
            "2050/10",
        ),
        (SITE, "L1900", 2, 2, *station_values, "1TX2RX", "TXDiv", "460", "675/1.4"),
    ]
    empty_layers = [
        (SITE, layer, n, 0, *[None] * 6) for n, layer in enumerate(LAYERS[2:], start=3)
    ]
    assert to_multiset(site_hardware_summary(spark, mini)) == to_multiset(
        populated_layers + empty_layers
    )


def test_site_cell_list_casts_all_columns_to_string(spark, mini):
    row_counts = to_multiset(site_cell_list(spark, mini))
    assert row_counts.total() == 8
    assert (
        row_counts[
            "LTE",
            "0100",
            SITE,
            f"L{SITE}2",
            "257",
            "675/1.4",
            "12",
            "locked",
            None,
            None,
        ]
        == 2
    )
    umts_row = (
        "3G",
        "0777",
        SITE,
        f"U{SITE}2",
        "7002",
        "10587",
        "102",
        "Locked",
        "Barred",
        "Reserved",
    )
    assert row_counts[umts_row] == 1


def test_merge_audits_report_dropped_cells_and_fanout(spark, mini):
    dropped_cell = ("0100-110", "0100", 1, True, False, False, False)
    assert merge_loss_audit(spark, mini).collect() == [dropped_cell]
    assert merge_fanout_audit(spark, mini).collect() == [("0100", 3, 3, 1, 2, 6)]


def test_strict_mode_raises_only_on_rejects_and_still_writes_them(
    spark, mini, empty, tmp_path
):
    with pytest.raises(RejectedRowsError, match="2 settings rows"):
        source_rejects(spark, mini, str(tmp_path), strict=True)
    assert spark.read.parquet(str(tmp_path / "source_rejects")).count() == 2
    assert source_rejects(spark, empty, strict=True).isEmpty()
