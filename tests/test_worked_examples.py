"""Tests for ties, nulls and thresholds in audit, inventory and history jobs on small synthetic networks."""

from decimal import Decimal

import pytest
from mastbook.jobs import JOBS
from mastbook.schemas import LTE, UMTS, Table
from tests.sketch import RX, TX, SourceTablesBuilder, may_date
from tests.support import to_multiset, write_tables


@pytest.fixture
def net():
    return SourceTablesBuilder()


@pytest.fixture
def gives(spark, net, tmp_path):
    def assert_job_output(job_name, *expected_rows, **job_kwargs):
        source = write_tables(tmp_path / job_name, net.tables)
        assert to_multiset(JOBS[job_name](spark, source, **job_kwargs)) == to_multiset(
            expected_rows
        )

    return assert_job_output


def test_code_usage_counts_null_and_unknown_codes_in_actual_config(net, gives):
    actual_config_rows = [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, None), (4, 1, 9)]
    net.tables[Table.CHANNELS] = [*actual_config_rows, (5, 2, 2)]
    gives(
        "code_usage",
        ("ch_direction", 1, "TX", 3, 2),
        ("ch_direction", None, None, 1, 1),
        ("ch_direction", 9, None, 1, 1),
    )


def test_key_conflicts_distinguish_duplicates_from_conflicting_rows(net, gives):
    net.tables[Table.OBJECTS] = [
        (1, None, "a", None),
        (1, None, "A", None),
        (2, None, "b", None),
    ]
    duplicate_rows = [(1, None, None), (1, 1, 0)] * 2
    net.tables[Table.SHARING] = [*duplicate_rows, (1, 1, None), (1, 2, 0)]
    gives(
        "source_key_conflicts",
        (Table.OBJECTS, 1, None, 2, 2, "conflict"),
        (Table.SHARING, 1, None, 2, 1, "repeat"),
        (Table.SHARING, 1, 1, 3, 2, "conflict"),
    )


def test_parent_check_reports_first_violation(net, gives):
    valid_rows = [(1, None, "R"), (1, None, None), (2, 1, "R/x/y")]
    invalid_rows = [
        (3, 3, None),
        (4, 99, None),
        (5, 1, None),
        (6, 5, "R/z"),
        (7, 1, "Rx"),
        (8, 1, "r/x"),
    ]
    net.tables[Table.OBJECTS] = [(*row, None) for row in valid_rows + invalid_rows * 2]
    violations = [
        "own_parent",
        "unknown_parent",
        *["null_path"] * 2,
        *["path_mismatch"] * 2,
    ]
    gives(
        "object_parent_check",
        *[(*row, violation) for row, violation in zip(invalid_rows, violations)],
    )


def test_incomplete_cells(net, gives):
    complete_gid = net.cell("1-1")
    missing_sib_gid = net.cell("1-2")
    net.add(Table.BARRING, None, None, parent=complete_gid)
    net.umts_cell(5, "UAA1")
    net.tables[Table.LTE_CELLS] += [(1, 1, *[None] * 5)] * 2 + [(2, 2, *[None] * 5)]
    net.tables[Table.UMTS_CELLS].append((3, 1, *[None] * 6))
    gives(
        "incomplete_cells",
        (LTE, missing_sib_gid, "sib"),
        (LTE, 1, "sib"),
        (LTE, 1, "carrier"),
        (UMTS, 3, "station"),
    )


def test_layerless_cells_break_frequency_ties_by_layer_name(net, gives):
    net.cell("1-1")
    net.cell("1-1")
    net.cell("1-11", carrier=(2050, 50))
    net.cell("1-0")
    net.cell("1-111", carrier=(7, 14))
    net.cell("1-112", carrier=(None, 14))
    gives(
        "layerless_cells",
        ("1-0", "2050/10", 0, "L1900", 1),
        ("1-111", "7/1.4", 111, None, 0),
        ("1-112", None, 112, None, 0),
    )


def test_misnamed_cells_with_tie_for_main_site(net, gives):
    for cell_id, site in {
        "1-1": "AA1",
        "1-2": "BB1",
        "1-3": "aa1",
        "2-1": "BB1",
        "3-1": None,
    }.items():
        net.cell(cell_id, site)
    gives(
        "misnamed_cells",
        ("1-2", "LBB1", "1", "BB1", "AA1", "other_site"),
        ("1-3", "Laa1", "1", "aa1", "AA1", "unknown_site"),
        ("3-1", None, "3", None, None, "unnamed"),
    )


def test_unused_channel_sets(net, gives):
    net.cell("1-1")
    net.channels("1-01", TX, RX)
    net.channels("1-10", RX)
    net.channels("01-1", TX)
    gives(
        "unused_channel_sets",
        ("1-01", "1", "1TX1RX", "leading_zero"),
        ("1-10", "1", "1RX", "no_such_cell"),
        ("01-1", "01", "1TX", "no_such_station"),
    )


def test_identity_conflict_requires_two_distinct_cells(net, gives):
    net.cell("1-2", identity=7)
    net.cell("1-10", identity=7, state=3)
    net.cell("01-2", identity=7)
    net.cell("2-1", identity=8)
    net.cell("2-1", identity=8)
    net.cell("3-1")
    net.cell("3-2")
    gives("cell_identity_conflicts", (7, 3, 2, 2, "01-2", "1-2"))


def test_ip_audit_flags_shared_and_invalid_addresses(net, gives):
    invalid_ips = ["0.0.0.0", "10.0.0.256", "10.0.0.01", "10.0.0.3 ", "10.0.0.3\n"]
    net.station(1, ips=["10.0.0.1", "10.0.0.1", "10.0.0.255", None, *invalid_ips])
    net.station(2, ips=["10.0.0.255"])
    net.umts_cell(5, "UAA1", ip="10.0.0.1")
    gives(
        "ip_address_audit",
        ("10.0.0.255", 2, 0, True, True),
        *[(address, 1, 0, False, False) for address in invalid_ips],
    )


def test_pci_psc_collide_on_same_channel_regardless_of_bandwidth(net, gives):
    net.cell("2-1", pci=5)
    net.cell("10-1", pci=5, carrier=(2050, 50))
    net.cell("2-1", pci=5)
    net.cell("3-1", pci=5, carrier=(675, 100))
    net.cell("2-2")
    net.cell("3-2")
    for station_id in (2, 3, 10):
        net.station(station_id)
    net.umts_cell(5, "UAA1", code=9)
    net.umts_cell(5, "VAA1", code=9)
    net.umts_cell(5, "UBB", code=9)
    gives(
        "pci_psc_collisions",
        ("AA1", LTE, "2050", "5", 2, "10:LAA1, 2:LAA1"),
        ("AA1", UMTS, "10562", "9", 2, "5:UAA1, 5:VAA1"),
    )


def test_layer_inconsistencies_count_nulls_and_break_ties_lexicographically(net, gives):
    net.station(1, ips=["a", "b"])
    net.cell("1-1", power=90)
    net.cell("1-2", power=430)
    net.cell("1-3", power=None)
    net.cell("1-11", power=1)
    gives("layer_inconsistencies", ("AA1", "L2100", "pMax", 3, 3, "430", 2))


def test_setting_is_rare_below_five_percent(net, gives):
    for station_id in range(19):
        net.cell(f"{station_id}-1")
        net.cell(f"{station_id}-11")
    net.cell("50-1", power=1)
    net.cell("50-11", power=1)
    net.cell("51-11", power=None)
    gives("rare_cell_settings", ("50-11", "AA", "L1900", "pMax", "1", 1, 21))


def test_mimo_antenna_mismatch(net, gives):
    net.cell("1-1", mimo=10, antennas=[TX, TX])
    net.cell("1-2", mimo=43, antennas=[RX])
    net.cell("1-3", mimo=0, antennas=[TX, TX])
    net.cell("1-4", mimo=99)
    net.cell("1-5", antennas=[])
    gives(
        "mimo_antenna_mismatch",
        ("1-2", "Closed Loop MIMO (4x4)", "1RX", 4, 0, "too_few"),
        ("1-3", "SingleTX", "2TX", 1, 2, "unused"),
    )


def test_rf_sharing_with_3g_requires_unlocked_3g_cell(net, gives):
    for station_id, site in enumerate([None, "AA1", "AA2", "AA3"]):
        net.station(station_id, sharing=[1, 1, 3])
        net.cell(f"{station_id}-1", site)
    net.umts_cell(5, "UAA2", state=0)
    net.umts_cell(6, "UAA3", state=0)
    net.umts_cell(6, "UAA3")
    gives(
        "rf_sharing_check",
        ("0", "UTRAN-EUTRA", 0, 0, 0, "no_site"),
        ("1", "UTRAN-EUTRA", 1, 0, 0, "no_3g"),
        ("2", "UTRAN-EUTRA", 1, 1, 0, "3g_off"),
        ("3", "UTRAN-EUTRA", 1, 1, 1, "ok"),
    )


def test_coverage_counts_only_lte_cells_in_wide_table(net, gives):
    net.station(1, ips=["a", "b"])
    net.cell("1-1")
    net.cell("1-2")
    net.cell("1-3", "BB1")
    net.cell("1-4", None)
    net.cell("2-1", "CC1")
    net.umts_cell(5, "UAA1")
    net.umts_cell(5, "UCC1")
    net.umts_cell(6, "UCC1")
    gives(
        "site_technology_coverage",
        ("AA1", 2, 1, 1, 1, "both"),
        ("BB1", 1, 1, 0, 0, "LTE only"),
        ("CC1", 0, 0, 2, 2, "3G only"),
    )


def test_capacity_is_aggregated_at_every_grouping_level(net, gives):
    net.cell("1-1")
    net.cell("1-1")
    net.cell("1-11", carrier=(675, 14))
    net.cell("1-0")
    net.cell("2-1", "B", carrier=(2050, None))
    gives(
        "layer_capacity_totals",
        ("market_layer", "AA", "L2100", 1, 1, 10),
        ("market_layer", "AA", "L1900", 1, 1, Decimal("1.4")),
        ("market_layer", "B", "L2100", 1, 1, 0),
        ("market", "AA", None, 2, 1, Decimal("11.4")),
        ("market", "B", None, 1, 1, 0),
        ("layer", None, "L2100", 2, 2, 10),
        ("layer", None, "L1900", 1, 1, Decimal("1.4")),
        ("network", None, None, 3, 2, Decimal("11.4")),
    )


def test_module_inventory_breaks_top_station_ties_lexicographically(net, gives):
    net.station(9, modules=["A", "A", None])
    net.station(10, modules=["A", "A", "X", "X", "a"])
    gives(
        "module_inventory",
        ("A", 4, 2, 0.5, "10", 2),
        ("X", 3, 2, 0.375, "10", 2),
        ("a", 1, 1, 0.125, "10", 1),
    )


def test_equally_common_builds_share_a_rank(net, gives):
    for station_id, cell_numbers in {
        9: (11, 1),
        10: (2, 12),
        3: (21,),
        4: (22,),
        5: (0,),
    }.items():
        net.station(station_id)
        for cell_number in cell_numbers:
            net.cell(f"{station_id}-{cell_number}")
    gives(
        "station_build_ranking",
        ("L2100+L1900", "1xA", 2, 1, "10"),
        ("L700", "1xA", 2, 1, "3"),
        ("", "1xA", 1, 3, "5"),
    )


def test_module_combination_requires_at_least_three_stations(net, gives):
    for station_id, modules in enumerate(["ABCX", "ABBCX", "ABX", "A"]):
        net.station(station_id, modules=modules)
    gives("module_combinations", ("A", 1, 4), ("B", 1, 3), ("A + B", 2, 3))


def test_module_combination_requires_one_percent_support(net, gives):
    for station_id, modules in enumerate(
        ["A"] * 393 + ["B"] * 4 + ["C"] * 3 + ["X"] * 9
    ):
        net.station(station_id, modules=modules)
    gives("module_combinations", ("A", 1, 393), ("B", 1, 4))


def test_plan_delta_reports_only_values_absent_from_actual_config(net, gives):
    actual_config_rows = [(1, 1, 900, 50, None), (1, 1, 1000, 100, None)]
    planned_rows = [(1, 2, 7, 50, None), (2, 3, 7, 5, None)]
    net.tables[Table.CARRIERS] = [
        *actual_config_rows,
        *planned_rows,
        (1, None, 8, 8, 8),
    ]
    gives(
        "plan_delta",
        (Table.CARRIERS, 1, 2, "lncel_fdd_earfcn_dl", "7", "1000", False),
        (Table.CARRIERS, 2, 3, "lncel_fdd_earfcn_dl", "7", None, True),
        (Table.CARRIERS, 2, 3, "lncel_fdd_dl_ch_bw", "5", None, True),
        (Table.CARRIERS, 2, 3, "lncel_fdd_dl_mimo_mode", None, None, True),
    )


def test_dump_diff_compares_first_record_per_cell_in_latest_two_dumps(net, gives):
    net.dump(
        3,
        {"CELLID": "a", "pMax": "430.0", "TXRX": "1TX"},
        {"CELLID": "a"},
        {"CELLID": "c"},
    )
    net.dump(2, {"CELLID": "a", "pMax": 430}, {"CELLID": "b"}, {"pMax": 1})
    net.dump(1, {"CELLID": "z"})
    gives(
        "dump_diff",
        ("a", "TXRX", "changed", None, "1TX"),
        ("b", "*", "removed", None, None),
        ("c", "*", "added", None, None),
    )


def test_reappearing_cell_is_not_counted_as_new(net, gives):
    cell_a = {"CELLID": "a", "Layer": "L700", "Site": "S"}
    cell_b = {"CELLID": "b", "Layer": "L700"}
    net.dump(1, cell_a, cell_a, cell_b)
    net.dump(2, cell_a | {"Layer": "L600"}, {"CELLID": "c"})
    net.dump(3, cell_b)
    gives(
        "network_growth",
        (may_date(1), "L700", 2, 1, 2, None),
        (may_date(2), "L600", 1, 1, 1, None),
        (may_date(3), "L700", 1, 0, 0, -1),
    )


def test_locked_interval_ends_on_null_state_but_not_on_missing_record(net, gives):
    locked_record = {"CELLID": "a", "administrativeState": "locked"}
    net.dump(1, locked_record | {"Site": "S"})
    net.dump(2)
    net.dump(4, locked_record, {"CELLID": "a"})
    net.dump(5, {"CELLID": "a"}, locked_record)
    net.dump(9, locked_record)
    gives(
        "locked_cell_spells",
        ("a", may_date(1), may_date(4), 2, 3, may_date(5), "S"),
        ("a", may_date(9), may_date(9), 1, 0, None, None),
    )


def test_module_swaps_ignore_entry_order(net, gives):
    for day, inventory in enumerate(
        ["2xA 1xB C", "1xB C 1xA 1xA", "", "junk 3xA 1xD"], 1
    ):
        net.dump(day, {"MRBTS": "07", "RMOD": inventory})
    gives(
        "module_swaps",
        ("07", may_date(4), "A", may_date(2), 2, 3),
        ("07", may_date(4), "B C", may_date(2), 1, 0),
        ("07", may_date(4), "D", may_date(2), 0, 1),
    )
