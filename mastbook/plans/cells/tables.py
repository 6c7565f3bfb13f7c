"""Station and cell tables built from the actual (live) configuration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastbook.functions.paths import (
    extract_object_class,
    path_number,
    count_segments,
    extract_top_segment,
)
from mastbook.plans.cells.network import WIDE_TABLES, read_network
from mastbook.schemas import Table
from mastbook.sources.tables import SourceLike, open_source
from mastbook.storage.files import save_table
from mastbook.storage.scratch import resolve_output_folder

# Site code used for cells that have not been assigned to a real site yet.
PLACEHOLDER_SITE = "ZZ00000X"

NUMBERED_TAGS = ("MRBTS", "WBTS", "LNCEL", "LCELL")


def station_ips(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the raw management IP addresses of each LTE station, including duplicates."""
    return read_network(spark, source).addresses()


def station_rf_sharing(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the RF sharing mode labels of each LTE station, including duplicates."""
    return read_network(spark, source).sharing_modes()


def station_radio_modules(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each LTE station's radio module counts as a string, such as ``3xVQA21 1xX``."""
    return read_network(spark, source).module_tallies()


def cell_txrx(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each cell's transmit and receive channel counts as a string, such as ``2TX4RX``."""
    return read_network(spark, source).antennas().select("CELLID", "TXRX")


def lte_cells(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return every LTE carrier with its cell's identifiers, site, layer and decoded settings."""
    return read_network(spark, source).lte_cells()


def lte_wide(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Return every LTE cell with its antennas and its station's modules, sharing mode and IP.

    Cells missing any of the four are dropped; ``merge_loss_audit`` reports which and why. Source
    rows whose path lacks a required ID are quarantined in ``<folder>/source_rejects``.
    """
    folder = resolve_output_folder(spark, folder, "lte_wide")
    return read_network(spark, source, WIDE_TABLES, quarantine_in=folder).lte_wide()


def umts_cells(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Return every 3G cell with its station, site, decoded states and station IP address.

    Cells whose path lacks a station ID are quarantined in ``<folder>/source_rejects``.
    """
    folder = resolve_output_folder(spark, folder, "umts_cells")
    return read_network(
        spark, source, [Table.UMTS_CELLS], quarantine_in=folder
    ).umts_cells()


def umts_site_listing(
    spark: SparkSession, source: SourceLike, site: str = PLACEHOLDER_SITE
) -> DataFrame:
    """Return the 3G cells of one site; by default, those not yet assigned to a real site."""
    cells = read_network(spark, source).umts_cells().where(col("Site") == site)
    return cells.select(*cells.drop("Site").columns, "Site")


def object_path_ids(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Parse every object path and write to ``<folder>/object_path_ids`` for external jobs."""
    objects = open_source(spark, source).read(Table.OBJECTS)
    parsed = objects.select(
        "co_gid",
        "co_parent_gid",
        *[path_number("co_dn", tag).alias(tag.lower()) for tag in NUMBERED_TAGS],
        count_segments("co_dn").alias("segments"),
        extract_top_segment("co_dn").alias("top_segment"),
        extract_object_class("co_dn").alias("object_class"),
    )
    return save_table(
        parsed,
        f"{resolve_output_folder(spark, folder, 'object_path_ids')}/object_path_ids",
    )
