"""Site reports as tables covering all sites."""

from pyspark.sql import DataFrame, SparkSession

from mastbook.operators.site_reports import (
    address_list,
    drive_test_list,
    hardware_check,
    observed_hardware_check,
)
from mastbook.plans.cells.network import (
    ALL_TABLES,
    HARDWARE_TABLES,
    WIDE_TABLES,
    read_network,
)
from mastbook.plans.dumps.reload import lte_dump_newest
from mastbook.schemas import LTE, UMTS, Table
from mastbook.sources.tables import SourceLike


def site_ip_list(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the LTE and 3G management IP addresses of every site.

    Addresses are joined at station level rather than at cell level.
    """
    network = read_network(spark, source, (*HARDWARE_TABLES, Table.UMTS_CELLS))
    stations = network.equipped_carriers().select("Site", "MRBTS").distinct()
    lte = stations.join(network.addresses(), "MRBTS")
    return address_list({LTE: lte, UMTS: network.umts_cells()})


def site_hardware_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarise modules, sharing, antennas, MIMO, power and carriers by site and layer.

    All eleven layers are listed for every site. ``ID`` counts wide-table rows, duplicates included.
    """
    return hardware_check(read_network(spark, source, WIDE_TABLES).counted_wide())


def site_cell_list(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the drive-test list: every site's LTE and 3G cells in a common schema."""
    return drive_test_list(read_network(spark, source, ALL_TABLES).cell_tables())


def dump_hardware_summary(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Build the hardware check from the latest LTE dump, listing only the layers each site has.

    Rejected lines are written to ``<folder>/dump_line_rejects``.
    """
    return observed_hardware_check(lte_dump_newest(spark, source, folder))
