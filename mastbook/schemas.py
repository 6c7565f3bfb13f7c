"""Schema definitions for the source tables and the two cell tables."""

from enum import StrEnum

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LTE = "LTE"
UMTS = "3G"
TECHNOLOGIES = (LTE, UMTS)

# The conf_id of the live network configuration. Every other conf_id is a plan.
ACTUAL_CONF_ID = 1


class Table(StrEnum):
    """Logical names of the input tables. The values are the physical names in the source."""

    OBJECTS = "ctp_common_objects"
    LTE_CELLS = "c_lte_lncel"
    CARRIERS = "c_lte_lncel_fdd"
    BARRING = "c_lte_sib"
    CHANNELS = "c_srm_ch"
    MODULES = "c_srer_rmod_r"
    SHARING = "c_srm_mnl_r"
    ADDRESSES = "c_lte_ipno"
    UMTS_CELLS = "c_rnc_wcel"
    UMTS_STATIONS = "c_rnc_wbts"
    DUMP_FILES = "dump_files"
    DUMP_LINES = "dump_lines"


DUMP_TABLES = (Table.DUMP_FILES, Table.DUMP_LINES)
DATABASE_TABLES = tuple(table for table in Table if table not in DUMP_TABLES)
SETTINGS_TABLES = tuple(table for table in DATABASE_TABLES if table != Table.OBJECTS)
SETTINGS_KEY = ("obj_gid", "conf_id")

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_settings_schema(**parameters: DataType) -> StructType:
    return _build_schema(obj_gid=_LONG, conf_id=_INT, **parameters)


SCHEMAS = {
    Table.OBJECTS: _build_schema(
        co_gid=_LONG, co_parent_gid=_LONG, co_dn=_TEXT, co_name=_TEXT
    ),
    Table.LTE_CELLS: _build_settings_schema(
        lncel_cell_name=_TEXT,
        lncel_eutra_cel_id=_LONG,
        lncel_phy_cell_id=_INT,
        lncel_p_max=_INT,
        lncel_as_26=_INT,
    ),
    Table.CARRIERS: _build_settings_schema(
        lncel_fdd_earfcn_dl=_INT, lncel_fdd_dl_ch_bw=_INT, lncel_fdd_dl_mimo_mode=_INT
    ),
    Table.BARRING: _build_settings_schema(sib_cll_barred=_INT, sib_ppcr_55=_INT),
    Table.CHANNELS: _build_settings_schema(ch_direction=_INT),
    Table.MODULES: _build_settings_schema(rmod_r_product_name=_TEXT),
    Table.SHARING: _build_settings_schema(mnl_r_5r64499srt=_INT),
    Table.ADDRESSES: _build_settings_schema(ipno_mpia_8=_TEXT),
    Table.UMTS_CELLS: _build_settings_schema(
        wcel_c_id=_LONG,
        wcel_uarfcn=_INT,
        wcel_pri_scr_code=_INT,
        wcel_acs_31=_INT,
        wcel_cell_barred=_INT,
        wcel_cell_reserved=_INT,
    ),
    Table.UMTS_STATIONS: _build_settings_schema(wbts_btsip_address=_TEXT),
    Table.DUMP_FILES: _build_schema(
        file_id=_LONG, file_name=_TEXT, modified_at=TimestampType()
    ),
    Table.DUMP_LINES: _build_schema(file_id=_LONG, line_no=_LONG, line=_TEXT),
}

# Cell table schema per technology. Dumps contain these columns after an unnamed row number.
CELL_TABLE_SCHEMAS = {
    LTE: _build_schema(
        CELLID=_TEXT,
        ID=_LONG,
        Layer=_TEXT,
        MRBTS=_TEXT,
        Site=_TEXT,
        CellName=_TEXT,
        eutraCelId=_LONG,
        FreqBW=_TEXT,
        phyCellId=_LONG,
        pMax=_LONG,
        dlMimoMode=_TEXT,
        administrativeState=_TEXT,
        cellBarred=_TEXT,
        primPlmnCellres=_TEXT,
        TXRX=_TEXT,
        RMOD=_TEXT,
        Rfsharing=_TEXT,
        IP=_TEXT,
    ),
    UMTS: _build_schema(
        co_dn=_TEXT,
        Site=_TEXT,
        co_name=_TEXT,
        wcel_c_id=_LONG,
        wcel_uarfcn=_LONG,
        wcel_pri_scr_code=_LONG,
        wcel_acs_31=_TEXT,
        wcel_cell_barred=_TEXT,
        wcel_cell_reserved=_TEXT,
        wbts_btsip_address=_TEXT,
    ),
}

# Maps each shared report column name to the equivalent column in each technology's cell table.
TECH_COLUMN_MAPPING = {
    "station": {LTE: "MRBTS", UMTS: "co_dn"},
    "Site": {LTE: "Site", UMTS: "Site"},
    "sector_name": {LTE: "CellName", UMTS: "co_name"},
    "cell_id": {LTE: "eutraCelId", UMTS: "wcel_c_id"},
    "freq_bw": {LTE: "FreqBW", UMTS: "wcel_uarfcn"},
    "pci_psc": {LTE: "phyCellId", UMTS: "wcel_pri_scr_code"},
    "administrativeState": {LTE: "administrativeState", UMTS: "wcel_acs_31"},
    "cellBarred": {LTE: "cellBarred", UMTS: "wcel_cell_barred"},
    "primPlmnCellres": {LTE: "primPlmnCellres", UMTS: "wcel_cell_reserved"},
    "IP": {LTE: "IP", UMTS: "wbts_btsip_address"},
}


def get_parameter_columns(table: Table) -> list[str]:
    """Return the non-key columns of a settings table, in schema order."""
    return [name for name in SCHEMAS[table].names if name not in SETTINGS_KEY]
