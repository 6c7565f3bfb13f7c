"""Synthetic test data for one site, small enough to compute expected results by hand."""

from mastbook.schemas import Table

SITE = "AB01234C"

_STATION_DN = "PLMN-PLMN/MRBTS-0100"
_CELL_DN_PREFIX = f"{_STATION_DN}/LNBTS-0100/LNCEL-"
_MAPPING_DN_PREFIX = f"{_STATION_DN}/MNL-1/MNLENT-1/CELLMAPPING-1/LCELL-"
_CONTROLLER_DN = "PLMN-PLMN/RNC-5"

# Cell numbers keyed by object ID, chosen to fall on layer boundaries.
_CELL_NUMBERS = {10: 10, 20: 11, 30: 0, 40: 101, 50: 110}
_CHANNEL_CELLS = {61: 10, 62: 10, 63: 10, 64: 10, 65: 11, 66: 11, 67: 11, 68: 0, 69: 10}

TABLES = {
    Table.OBJECTS: [
        (1, None, _STATION_DN, "SITE1"),
        *[(gid, 1, f"{_CELL_DN_PREFIX}{n}", None) for gid, n in _CELL_NUMBERS.items()],
        *[
            (gid + 1, gid, f"{_CELL_DN_PREFIX}{n}/LNCEL_FDD-0", None)
            for gid, n in _CELL_NUMBERS.items()
        ],
        (12, 10, f"{_CELL_DN_PREFIX}10/SIB-0", None),
        (32, 30, None, None),
        (52, 50, f"{_CELL_DN_PREFIX}110/SIB-0", None),
        *[
            (gid, 1, f"{_MAPPING_DN_PREFIX}{n}/CHANNEL-{gid}", None)
            for gid, n in _CHANNEL_CELLS.items()
        ],
        *[(70 + n, 1, f"{_STATION_DN}/EQM_R-1/RMOD_R-{n}", None) for n in (1, 2, 3)],
        (81, 1, f"{_STATION_DN}/MNL_R-1", None),
        *[(90 + n, 1, f"{_STATION_DN}/LNBTS-0100/IPNO-{n}", None) for n in (1, 2, 3)],
        (200, 5, f"{_CONTROLLER_DN}/WBTS-0777", None),
        *[
            (200 + n, 200, f"{_CONTROLLER_DN}/WBTS-0777/WCEL-{n}", f"U{SITE}{n}")
            for n in (1, 2, 3)
        ],
        (204, 200, f"{_CONTROLLER_DN}/WBTS-new/WCEL-4", f"U{SITE}4"),
        (210, 5, f"{_CONTROLLER_DN}/WBTS-0888", None),
        (211, 210, f"{_CONTROLLER_DN}/WBTS-0888/WCEL-1", "UZZ99999Z1"),
    ],
    Table.ADDRESSES: [(91, 1, "10.0.0.1"), (92, 1, "10.0.0.2"), (93, 2, "10.9.9.9")],
    Table.MODULES: [(71, 1, "MODB"), (72, 1, "MODB"), (73, 1, None)],
    Table.SHARING: [(81, 1, 0)],
    Table.CHANNELS: [
        *[(gid, 1, 1) for gid in (61, 62, 66, 999)],
        *[(gid, 1, 2) for gid in (63, 64, 65, 67, 68)],
        (69, 1, 9),
    ],
    Table.CARRIERS: [
        (11, 1, 2050, 100, 43),
        (21, 1, 675, 14, 10),
        (31, 1, 5110, 50, 99),
        (41, 1, 2050, 100, 0),
        (51, 1, 2175, None, 0),
    ],
    Table.LTE_CELLS: [
        (10, 1, f"L{SITE}1", 256, 11, 430, 1),
        (20, 1, f"L{SITE}2", 257, 12, 460, 3),
        (30, 1, f"L{SITE}3", 258, 13, 430, 2),
        (40, 2, f"L{SITE}4", 259, 14, 430, 1),
        (50, 1, f"L{SITE}5", 260, 15, 430, 1),
    ],
    Table.BARRING: [(12, 1, 1, 0), (32, 1, 0, 1), (52, 2, 0, 0)],
    Table.UMTS_CELLS: [
        (201, 1, 7001, 10562, 101, 1, 1, 1),
        (202, 1, 7002, 10587, 102, 0, 0, 0),
        (203, 2, 7003, 1, 1, 1, 1, 1),
        (204, 1, 7005, 1, 1, 1, 1, 1),
        (211, 1, 7004, 1, 1, 1, 1, 1),
    ],
    Table.UMTS_STATIONS: [(200, 1, "10.0.0.1"), (210, 2, "10.8.8.8")],
}
