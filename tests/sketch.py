"""Build a synthetic network cell by cell, for tests with hand-computed expected results."""

from collections import defaultdict
from datetime import UTC, date, datetime
from itertools import count

from mastbook.functions.dump_format import format_dump_name, build_header_line
from mastbook.schemas import CELL_TABLE_SCHEMAS, LTE, Table

TX, RX = 1, 2


def may_date(day: int) -> date:
    """Return the given day in May 2018, the month used for all dumps built here."""
    return date(2018, 5, day)


class SourceTablesBuilder:
    """Accumulate source table rows. Methods that add an object, cell or dump return its ID."""

    def __init__(self):
        self.tables = defaultdict(list)
        self._ids = count(1000)

    def add(self, table, *values, path=None, parent=None, name=None):
        """Add an object with one settings row in the actual configuration (``conf_id`` 1)."""
        gid = next(self._ids)
        self.tables[Table.OBJECTS].append((gid, parent, path, name))
        self.tables[table].append((gid, 1, *values))
        return gid

    def station(self, station_number, modules=("A",), sharing=(0,), ips=("10.0.0.1",)):
        """Add an LTE station's radio modules, RF sharing settings and IP addresses."""
        equipment = {
            Table.MODULES: modules,
            Table.SHARING: sharing,
            Table.ADDRESSES: ips,
        }
        for table, values in equipment.items():
            for value in values:
                self.add(table, value, path=f"MRBTS-{station_number}")

    def channels(self, cell_id, *directions):
        """Add antenna channels to the cell with ID ``<station>-<number>``."""
        for direction in directions:
            self.add(
                Table.CHANNELS,
                direction,
                path="MRBTS-{}/LCELL-{}".format(*cell_id.split("-")),
            )

    def cell(
        self,
        cell_id,
        site="AA1",
        carrier=(2050, 100),
        mimo=0,
        antennas=(TX,),
        **overrides,
    ):
        """Add an LTE cell with one carrier. ``overrides`` can set identity, pci, power and state."""
        values = {"identity": None, "pci": None, "power": 430, "state": 1} | overrides
        gid = self.add(Table.LTE_CELLS, site and f"L{site}", *values.values())
        path = "MRBTS-{}/LNCEL-{}".format(*cell_id.split("-"))
        self.add(Table.CARRIERS, *carrier, mimo, path=path, parent=gid)
        self.channels(cell_id, *antennas)
        return gid

    def umts_cell(self, station_number, name, ip="10.0.0.1", code=None, state=1):
        """Add a 3G cell with its own parent station row."""
        station_gid = self.add(Table.UMTS_STATIONS, ip)
        object_fields = {
            "parent": station_gid,
            "path": f"WBTS-{station_number}",
            "name": name,
        }
        return self.add(Table.UMTS_CELLS, 1, 10562, code, state, 1, 1, **object_fields)

    def dump(self, day, *records, tech=LTE, header=None):
        """Add a dump file. Each record is a raw CSV line or a dict keyed by column name."""
        file_id = next(self._ids)
        columns = CELL_TABLE_SCHEMAS[tech].names
        arrival_time = datetime(2018, 6, 1, tzinfo=UTC)
        self.tables[Table.DUMP_FILES].append(
            (file_id, format_dump_name(tech, may_date(day)), arrival_time)
        )
        for line_no, line in enumerate([header or build_header_line(tech), *records]):
            if isinstance(line, dict):
                line = ",".join(
                    ["0", *[str(line.get(column, "")) for column in columns]]
                )
            self.tables[Table.DUMP_LINES].append((file_id, line_no, line))
        return file_id
