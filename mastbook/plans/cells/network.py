"""Transform settings rows into stations, cells and the LTE and 3G cell tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from mastbook.codebooks import UNKNOWN_PRODUCT
from mastbook.functions.paths import build_cell_key
from mastbook.functions.radio import carrier_text, decode_label, layer_of, site_of
from mastbook.operators.dictionary import (
    stage_distinct_keys,
    stage_related_objects,
    prefilter_objects,
    get_child_stations,
)
from mastbook.operators.frames import union_by_name
from mastbook.operators.joins import lookup_join, salted_join
from mastbook.operators.placement import RESOLVED_TABLES, resolve_objects
from mastbook.operators.tally import aggregate_antenna_layouts, summarise_value_counts
from mastbook.schemas import CELL_TABLE_SCHEMAS, LTE, UMTS, Table
from mastbook.sources.tables import Source, SourceLike, open_source
from mastbook.storage.files import overwrite_partitions
from mastbook.storage.scratch import drop_staged_tables, staged

# The resolved tables that the larger ``Network`` DataFrames depend on, to pass to ``read_network``.
EQUIPMENT_TABLES = (Table.MODULES, Table.SHARING, Table.ADDRESSES)
HARDWARE_TABLES = (Table.CARRIERS, Table.CHANNELS, *EQUIPMENT_TABLES)
WIDE_TABLES = (*HARDWARE_TABLES, Table.BARRING)
ALL_TABLES = (*WIDE_TABLES, Table.UMTS_CELLS)

SOURCE_QUARANTINE = "source_rejects"


class Network:
    """A radio network configuration, exposed as lazily evaluated DataFrames.

    ``rows_of`` returns each settings table, already resolved if it is in ``RESOLVED_TABLES``.
    Keys are not assumed to be unique: duplicate source rows fan out in joins, as in the database.
    """

    def __init__(self, rows_of: Callable[[Table], DataFrame]):
        self.rows_of = rows_of

    def addresses(self) -> DataFrame:
        """Return the management address rows of each LTE station."""
        return self._by_station(Table.ADDRESSES, col("ipno_mpia_8").alias("IP"))

    def sharing_modes(self) -> DataFrame:
        """Return the RF sharing rows of each LTE station."""
        return self._by_station(
            Table.SHARING, decode_label("mnl_r_5r64499srt").alias("Rfsharing")
        )

    def modules(self) -> DataFrame:
        """Return the radio modules of each LTE station, with their ``product``."""
        product = coalesce("rmod_r_product_name", lit(UNKNOWN_PRODUCT))
        return self._by_station(Table.MODULES, product.alias("product"))

    def module_tallies(self) -> DataFrame:
        """Return one row per LTE station with a summary string of its module counts."""
        return summarise_value_counts(self.modules(), "MRBTS", "product", "RMOD")

    def antennas(self) -> DataFrame:
        """Return one row per cell key with its channel counts and formatted antenna layout."""
        return aggregate_antenna_layouts(self.rows_of(Table.CHANNELS))

    def equipment_counts(self) -> DataFrame:
        """Count the module, sharing and address rows per LTE station."""
        count_cols = ("module_rows", "sharing_rows", "ip_rows")
        equipment = union_by_name(
            self._by_station(table, lit(1).alias(name))
            for table, name in zip(EQUIPMENT_TABLES, count_cols)
        )
        return equipment.groupBy("MRBTS").agg(
            *[count(name).alias(name) for name in count_cols]
        )

    def equipped_stations(self) -> DataFrame:
        """Return equipment counts for stations with all the equipment the wide table requires."""
        return self.equipment_counts().where(
            least("module_rows", "sharing_rows", "ip_rows") > 0
        )

    def carriers(self) -> DataFrame:
        """Build the LTE cell table without barring columns, which many jobs don't need."""
        cell_number = col("cell").try_cast("bigint")
        carrier = carrier_text(col("lncel_fdd_earfcn_dl"), col("lncel_fdd_dl_ch_bw"))
        return self._with_parent(Table.CARRIERS, Table.LTE_CELLS).select(
            col("co_parent_gid").alias("cell_gid"),
            build_cell_key("station", "cell").alias("CELLID"),
            cell_number.alias("ID"),
            layer_of(cell_number).alias("Layer"),
            col("station").alias("MRBTS"),
            site_of("lncel_cell_name").alias("Site"),
            col("lncel_cell_name").alias("CellName"),
            col("lncel_eutra_cel_id").alias("eutraCelId"),
            carrier.alias("FreqBW"),
            col("lncel_phy_cell_id").cast("bigint").alias("phyCellId"),
            col("lncel_p_max").cast("bigint").alias("pMax"),
            decode_label("lncel_fdd_dl_mimo_mode").alias("dlMimoMode"),
            decode_label("lncel_as_26").alias("administrativeState"),
        )

    def lte_cells(self) -> DataFrame:
        """Build the LTE cell table. Cells without barring settings get nulls in those columns."""
        # Spark can't split a hot key on the right of a left join, so pre-aggregate duplicate
        # barring rows into counts. That leaves at most nine rows per parent, however many it had.
        barring_groups = self.rows_of(Table.BARRING).groupBy(
            col("co_parent_gid").alias("cell_gid"),
            decode_label("sib_cll_barred").alias("cellBarred"),
            decode_label("sib_ppcr_55").alias("primPlmnCellres"),
        )
        return (
            self.carriers()
            .join(barring_groups.count(), "cell_gid", "left")
            .withColumn("repeat", explode_outer(sequence(lit(1), "count")))
            .drop("cell_gid", "count", "repeat")
        )

    def equipped_carriers(self) -> DataFrame:
        """Return the carriers in the wide table, with ``TXRX`` but without the join fan-out."""
        return self._merged(self.carriers(), self.equipped_stations().select("MRBTS"))

    def equipped_cells(self) -> DataFrame:
        """Like ``equipped_carriers``, but include barring settings."""
        return self._merged(self.lte_cells(), self.equipped_stations().select("MRBTS"))

    def lte_wide(self) -> DataFrame:
        """Return each LTE cell with its antennas, once per station sharing row and address."""
        addresses = lookup_join(
            self.addresses(), self.module_tallies(), ["MRBTS"], "inner"
        )
        stations = salted_join(self.sharing_modes(), addresses, ["MRBTS"])
        return self._merged(self.lte_cells(), stations).select(
            *CELL_TABLE_SCHEMAS[LTE].names
        )

    def counted_wide(self) -> DataFrame:
        """Build the wide table without ``IP``, replacing station fan-out with a ``copies`` count."""
        sharing_counts = (
            self.sharing_modes()
            .groupBy("MRBTS", "Rfsharing")
            .agg(count("*").alias("rows"))
        )
        stations = (
            self.module_tallies()
            .join(self.addresses().groupBy("MRBTS").count(), "MRBTS")
            .join(sharing_counts, "MRBTS")
            .select(
                "MRBTS",
                "RMOD",
                "Rfsharing",
                (col("rows") * col("count")).alias("copies"),
            )
        )
        return self._merged(self.lte_cells(), stations)

    def umts_cells(self) -> DataFrame:
        """Build the 3G cell table. ``co_dn`` holds the station number, as in the dumps."""
        state_cols = ("wcel_acs_31", "wcel_cell_barred", "wcel_cell_reserved")
        return self._with_parent(Table.UMTS_CELLS, Table.UMTS_STATIONS).select(
            col("station").alias("co_dn"),
            site_of("co_name").alias("Site"),
            "co_name",
            "wcel_c_id",
            col("wcel_uarfcn").cast("bigint"),
            col("wcel_pri_scr_code").cast("bigint"),
            *[decode_label(name).alias(name) for name in state_cols],
            "wbts_btsip_address",
        )

    def cell_tables(self) -> dict[str, DataFrame]:
        """Return the wide LTE table and the 3G cell table, keyed by technology."""
        return {LTE: self.lte_wide(), UMTS: self.umts_cells()}

    def _merged(self, cells: DataFrame, stations: DataFrame) -> DataFrame:
        """Join cells to their antennas and station rows.

        Station attributes are pre-joined, so the cells need only one join on the station key,
        where Spark can split skewed partitions.
        """
        with_antennas = cells.join(self.antennas().select("CELLID", "TXRX"), "CELLID")
        return lookup_join(with_antennas, stations, ["MRBTS"], "inner")

    def _by_station(self, table: Table, value: Column) -> DataFrame:
        return self.rows_of(table).select(col("station").alias("MRBTS"), value)

    def _with_parent(self, child_table: Table, parent_table: Table) -> DataFrame:
        parent_rows = self.rows_of(parent_table).withColumnRenamed(
            "obj_gid", "co_parent_gid"
        )
        child_rows = self.rows_of(child_table).where(isnotnull("co_parent_gid"))
        return lookup_join(child_rows, parent_rows, ["co_parent_gid"], "inner")


class StagedResolvedTables:
    """Settings tables resolved in a single pass over the object dictionary and staged for reuse."""

    _REJECTS = "rejects"

    def __init__(
        self,
        settings: Mapping[Table, DataFrame],
        objects: DataFrame,
        keep_rejects: bool = False,
    ):
        resolved = resolve_objects(settings, objects, keep_rejects).drop("co_gid")
        if Table.UMTS_CELLS not in settings:
            resolved = resolved.drop("co_name")
        is_rejected = isnotnull("reason") if keep_rejects else lit(False)
        # Paths make up most of the data size and are only needed for rejected rows.
        staging_columns = {
            "co_dn": when(is_rejected, col("co_dn")),
            "part": when(is_rejected, self._REJECTS).otherwise(col("table_name")),
        }
        self._rows = staged(
            resolved.withColumns(staging_columns), partition_by=["part"]
        )

    def rows_of(self, table: Table) -> DataFrame:
        """Return the successfully resolved rows of ``table``."""
        return self._rows.where(col("part") == table.value)

    def rejects(self) -> DataFrame:
        """Return the unresolved rows, with their settings and rejection ``reason``."""
        return self._rows.where(col("part") == self._REJECTS).drop("part")


def read_object_dictionary(
    tables: Source, sites: Sequence[str] | None = None
) -> DataFrame:
    """Read the object dictionary for resolving several tables at once, optionally filtered by site.

    The filter keeps the sites' 3G cells, the children of their LTE cells, and all objects on those
    children's stations.
    """
    objects = tables.read(Table.OBJECTS)
    if sites is None:
        # Force a sort-merge join: both sides compress so well that Spark would broadcast too much.
        return objects.hint("merge")
    site_cells = tables.actual(Table.LTE_CELLS).where(
        site_of("lncel_cell_name").isin(*sites)
    )
    cell_keys = stage_distinct_keys(site_cells.select("obj_gid"))
    station_keys = stage_distinct_keys(get_child_stations(objects, cell_keys))
    related_objects = stage_related_objects(
        objects, station_keys, cell_keys, also=site_of("co_name").isin(*sites)
    )
    drop_staged_tables(cell_keys, station_keys)
    return related_objects


def read_network(
    spark: SparkSession,
    source: SourceLike,
    tables_to_stage: Sequence[Table] = (),
    quarantine_in: str | None = None,
    sites: Sequence[str] | None = None,
) -> Network:
    """Read the actual network configuration from a source.

    Tables in ``tables_to_stage`` are resolved together in a single scan of the object dictionary.
    Any other table that needs resolving gets its own join on demand. If ``quarantine_in`` is set,
    unresolved rows from the staged tables are written to that folder, partitioned by table. If
    ``sites`` is set, rows unrelated to those sites' cells may be omitted.
    """
    tables = open_source(spark, source)
    staged_tables = None
    if tables_to_stage:
        settings = {table: tables.actual(table) for table in tables_to_stage}
        # Without rejects, ``resolve_objects`` filters paths itself. Barring rows can use any path.
        if quarantine_in and sites is None and Table.BARRING not in settings:
            objects = prefilter_objects(tables.read(Table.OBJECTS), settings).hint(
                "merge"
            )
        else:
            objects = read_object_dictionary(tables, sites)
        staged_tables = StagedResolvedTables(
            settings, objects, keep_rejects=bool(quarantine_in)
        )
        if quarantine_in:
            quarantine_path = f"{quarantine_in}/{SOURCE_QUARANTINE}"
            overwrite_partitions(
                staged_tables.rejects(), quarantine_path, "table_name", settings
            )

    def read_table(table: Table) -> DataFrame:
        if table in tables_to_stage:
            return staged_tables.rows_of(table)
        if table in RESOLVED_TABLES:
            return resolve_objects(
                {table: tables.actual(table)}, tables.read(Table.OBJECTS)
            )
        return tables.actual(table)

    return Network(read_table)
