"""Generate a random network with frequent nulls, duplicates, conflicts and edge-case strings.

All data, including the malformed paths and dump lines, is synthetic.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import count

from mastbook.codebooks import LABELS
from mastbook.functions.dump_format import build_header_line
from mastbook.schemas import LTE, UMTS, Table

SITES = [
    "KV41207C",
    "ZZ00000X",
    "ZZ00000X",
    "KV00001A",
    "kv41207c",
    "AB01234C",
    "AB01234D",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "L",
    "NA",
    "nan",
    " LKV41207C",
    'L"a",b\tc',
    "𝐋𝐊V4120Ö7C",
    "L￮",
    "L#\\N ",
]
LINE_BREAKS = ["Lx\ny", "Lx\r\ny\r", "L\x00z\u2028"]
STATIONS = ["0042", "42", *map(str, range(100, 118))]
CELL_NUMBERS = [
    "0",
    "1",
    "1",
    "01",
    "2",
    "2",
    "3",
    "10",
    "11",
    "12",
    "70",
    "110",
    "111",
    "9" * 20,
]
ADDRESSES = [
    "10.0.0.1",
    "10.0.0.2",
    "0.0.0.0",
    " 10.0.0.1",
    "10.0.0.256",
    "10.00.0.1",
    "fd::1",
    "",
]
PRODUCTS = ["A", "A", "B", "B", "C", "D", "X", "a", "A ", "", "B 2xC", "é + B"]
PRODUCT_COUNT_STRINGS = [
    "2xA 1xB",
    "1xB 2xA",
    "3xA",
    "1xA 2xA",
    "1xA rev 2 1xx",
    "junk 0xA",
    "1234567890xA 1x",
]

FILE_NAMES = [
    "2017-12-18_LTE_CFG_QUERRY.csv",
    "2017-12-18_3G_CFG_QUERRY.csv",
    "2018-01-01_LTE_CFG_QUERRY.csv",
    "2018-01-28_LTE_CFG_QUERRY.csv",
    "2018-01-29_3G_CFG_QUERRY_or_LTE_CFG_QUERRY.csv",
    "2018-01-29_3G_CFG_QUERRY.csv",
    "2018-2-5_LTE_CFG_QUERRY.csv",
    "2018-02-05_LTE_CFG_QUERRY.csv",
    "2018-02-05_3G_CFG_QUERRY.csv",
    "2018-03-05_3G_CFG_QUERRY.csv",
    "2018-03-05_LTE_CFG_QUERRY.csv",
    "2018-03-053G_CFG_QUERRY.csv",
    "2018-02-30_LTE_CFG_QUERRY.csv",
    "0000-01-01_LTE_CFG_QUERRY.csv",
    " 2018-06-01_LTE_CFG_QUERRY.csv",
    "2018-07-01_lte_cfg_querry.csv",
    "notes.txt",
]


def tables(seed: int) -> dict[Table, list[tuple]]:
    """Generate rows for all twelve source tables."""
    builder = _NetworkBuilder(random.Random(seed))
    root_gid = builder.add_object(None, "PLMN-PLMN")
    for station_number in STATIONS:
        builder.add_lte_station(root_gid, station_number)
    for station_number in STATIONS[:8]:
        builder.add_umts_station(root_gid, station_number)
    builder.add_dumps()
    for rows in builder.rows.values():
        builder.random.shuffle(rows)
    return builder.rows


class _NetworkBuilder:
    def __init__(self, rng: random.Random):
        self.random = rng
        self.rows: dict[Table, list[tuple]] = {table: [] for table in Table}
        self.ids = count(1)

    def sometimes(self, probability: float = 0.1) -> bool:
        return self.random.random() < probability

    def pick(self, *values):
        return None if self.sometimes(0.08) else self.random.choice(values)

    def code(self, column: str):
        return self.pick(*LABELS[column], 99)

    def label(self, column: str):
        return self.pick(*LABELS[column].values())

    def name(self, site: str, edge_case_names=(*EDGE_CASE_NAMES, *LINE_BREAKS)):
        if self.sometimes(0.2):
            return self.random.choice(edge_case_names)
        return f"L{self.random.choice(SITES) if self.sometimes() else site}_{self.pick(1, 2, 3)}"

    def add_object(
        self, parent_gid: int | None, path: str, site: str | None = None
    ) -> int:
        gid = next(self.ids)
        for _ in range(self.random.choice([0, *[1] * 20, 2, 2, 3])):
            malformed_paths = [
                None,
                "",
                path.lower(),
                f"MRBTS-x//{path}/",
                path.replace("L-", "L-٣"),
            ]
            wrong_parent_gid = self.pick(gid, gid + 1, gid - 1, -5)
            self.rows[Table.OBJECTS].append(
                (
                    gid,
                    wrong_parent_gid if self.sometimes() else parent_gid,
                    self.random.choice(malformed_paths) if self.sometimes() else path,
                    self.name(site) if site else None,
                )
            )
        return gid

    def add_settings(self, table: Table, gid: int, make_values) -> None:
        for conf_id in self.random.choice(
            [*[[1]] * 9, [1, 1], [1, 2], [1, 2, 2, 3], [2], [None]]
        ):
            self.rows[table] += [(gid, conf_id, *make_values())] * (
                2 if self.sometimes() else 1
            )

    def add_lte_station(self, root_gid: int, station_number: str) -> None:
        path = f"PLMN-PLMN/MRBTS-{station_number}"
        site = self.random.choice([*SITES, f"KV{station_number:0>6}"])
        station_gid = self.add_object(root_gid, path)
        equipment = {
            Table.ADDRESSES: (2, lambda: [self.pick(*ADDRESSES, "10.0.0.1\n")]),
            Table.SHARING: (2, lambda: [self.code("mnl_r_5r64499srt")]),
            Table.MODULES: (9, lambda: [self.pick(*PRODUCTS)]),
        }
        for table, (max_units, make_values) in equipment.items():
            for n in range(self.random.randint(1, max_units)):
                self.add_settings(
                    table, self.add_object(station_gid, f"{path}/UNIT-{n}"), make_values
                )
        for cell_number in self.random.sample(CELL_NUMBERS, self.random.randint(2, 9)):
            self.add_lte_cell(station_gid, path, cell_number, site)

    def add_lte_cell(
        self, station_gid: int, station_path: str, cell_number: str, site: str
    ) -> None:
        cell_path = f"{station_path}/LNCEL-{cell_number}"
        cell_gid = self.add_object(station_gid, cell_path)

        def make_cell_values():
            numeric_values = (
                self.pick(*range(40)),
                self.pick(0, 1, 503),
                self.pick(*[430] * 9, 80, -1),
            )
            return self.name(site), *numeric_values, self.code("lncel_as_26")

        def make_carrier_values():
            bandwidth = self.pick(*[100] * 9, 14, 0, -5, 2**31 - 1)
            return (
                self.pick(675, 2050, 2050),
                bandwidth,
                self.code("lncel_fdd_dl_mimo_mode"),
            )

        def make_barring_values():
            return self.code("sib_cll_barred"), self.code("sib_ppcr_55")

        self.add_settings(Table.LTE_CELLS, cell_gid, make_cell_values)
        self.add_settings(
            Table.CARRIERS,
            self.add_object(cell_gid, f"{cell_path}/FDD-0"),
            make_carrier_values,
        )
        for n in range(self.random.randint(0, 2)):
            self.add_settings(
                Table.BARRING,
                self.add_object(cell_gid, f"{cell_path}/SIB-{n}"),
                make_barring_values,
            )
        for n in range(self.random.randint(0, 5)):
            lcell_number = f"0{cell_number}" if self.sometimes() else cell_number
            channel_gid = self.add_object(
                station_gid, f"{station_path}/LCELL-{lcell_number}/CHANNEL-{n}"
            )
            self.add_settings(
                Table.CHANNELS, channel_gid, lambda: [self.pick(1, 1, 2, 2, 0)]
            )

    def add_umts_station(self, root_gid: int, station_number: str) -> None:
        path = f"PLMN-PLMN/RNC-1/WBTS-{station_number}"
        site = self.random.choice(SITES)
        station_gid = self.add_object(root_gid, path)
        self.add_settings(
            Table.UMTS_STATIONS, station_gid, lambda: [self.pick(*ADDRESSES)]
        )

        def make_cell_values():
            states = map(
                self.code, ("wcel_acs_31", "wcel_cell_barred", "wcel_cell_reserved")
            )
            return (
                self.pick(1, 2, 2**62),
                self.pick(675, 10562),
                self.pick(0, 1),
                *states,
            )

        for n in range(self.random.randint(1, 6)):
            cell_gid = self.add_object(station_gid, f"{path}/WCEL-{n}", site)
            self.add_settings(Table.UMTS_CELLS, cell_gid, make_cell_values)

    def add_dumps(self) -> None:
        for file_id, file_name in zip(
            self.random.sample(range(-3, 60), len(FILE_NAMES)), FILE_NAMES
        ):
            arrival_time = datetime(2018, 6, 1, tzinfo=UTC) + timedelta(
                days=self.random.randrange(9)
            )
            self.rows[Table.DUMP_FILES].append((file_id, file_name, arrival_time))
            tech = LTE if "LTE" in file_name.upper() else UMTS
            line_numbers = self.random.sample(
                [-1, *range(1, 200), 2**40], self.pick(20, 70, 90) or 0
            )
            lines = {line_no: self.line(tech) for line_no in line_numbers}
            lines[0] = build_header_line(tech) + (" " if self.sometimes() else "")
            for line_no, line in lines.items():
                copies = 2 if self.sometimes() else 1
                self.rows[Table.DUMP_LINES] += [(file_id, line_no, line)] * copies
        self.rows[Table.DUMP_LINES].append((999, 1, self.line(LTE)))

    def line(self, tech: str) -> str:
        line = ",".join(self.field(value) for value in self.record(tech))
        malformed_lines = [
            "",
            " ",
            line[: len(line) // 2],
            f"{line},",
            f'"{line}',
            build_header_line(tech),
        ]
        return self.random.choice(malformed_lines) if self.sometimes() else line

    def field(self, value) -> str:
        text = "" if value is None else str(value)
        must_quote = "," in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or self.sometimes(0.02)
            else text
        )

    def number(self, *valid_values):
        if self.sometimes(0.03):
            return self.pick(
                "n/a", "1.5", " 1", "1.", "-", "+1", "٣", "9" * 19, "9" * 18, "-007.0"
            )
        return self.pick(*valid_values)

    def record(self, tech: str) -> list:
        station = self.pick(*STATIONS[:4])
        site = self.pick(*SITES, " ", '"', "a\tb")
        name = self.name(SITES[0], EDGE_CASE_NAMES)
        if tech == UMTS:
            numeric_values = (
                self.number(1, 2),
                self.number(675, 10562),
                self.number(0, 1, "1.0"),
            )
            states = map(
                self.label, ("wcel_acs_31", "wcel_cell_barred", "wcel_cell_reserved")
            )
            return [
                7,
                station,
                site,
                name,
                *numeric_values,
                *states,
                self.pick(*ADDRESSES),
            ]
        cell_number = self.random.choice([1, 2, 11])
        return [
            *(7, station and f"{station}-{cell_number}", self.number(cell_number)),
            *(
                self.pick("L2100", "L1900", "L700", "odd"),
                station,
                site,
                name,
                self.number(1, 2),
            ),
            *(
                self.pick(*["2050/10"] * 9, "nan/5"),
                self.number(1),
                self.number(430, "430.0"),
            ),
            self.pick("TXDiv"),
            *map(self.label, ("lncel_as_26", "sib_cll_barred", "sib_ppcr_55")),
            *(
                self.pick("2TX2RX"),
                self.pick(*PRODUCT_COUNT_STRINGS),
                self.label("mnl_r_5r64499srt"),
            ),
            self.pick(*ADDRESSES),
        ]
