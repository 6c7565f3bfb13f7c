"""Audits for invalid or duplicate names, identifiers and addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from mastbook.functions.radio import extract_channel, is_usable_ipv4
from mastbook.functions.text import commonest
from mastbook.operators.frames import union_by_name
from mastbook.operators.joins import lookup_join
from mastbook.operators.site_reports import in_common_layout
from mastbook.plans.cells.network import HARDWARE_TABLES, read_network
from mastbook.schemas import LTE, UMTS, Table
from mastbook.sources.tables import SourceLike
from mastbook.storage.scratch import staged


def layerless_cells(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find cells whose number maps to no layer, and suggest their channel's most common layer.

    The hardware check silently drops these cells.
    """
    carriers = read_network(spark, source).carriers()
    cells = staged(carriers.select("CELLID", "FreqBW", "ID", "Layer").distinct())
    cells = cells.withColumn("channel", extract_channel("FreqBW"))
    layer_counts = (
        cells.dropna(subset=["Layer", "channel"])
        .groupBy("channel", "Layer")
        .agg(count_distinct("CELLID").alias("cells"))
    )
    top_layers = layer_counts.groupBy("channel").agg(
        commonest("Layer", col("cells")).alias("winner")
    )
    return lookup_join(cells.where(isnull("Layer")), top_layers, ["channel"]).select(
        "CELLID",
        "FreqBW",
        "ID",
        col("winner.value").alias("suggested_layer"),
        coalesce("winner.count", lit(0)).alias("supporting_cells"),
    )


def misnamed_cells(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find LTE cells that are unnamed or not named after their station's most common site.

    Site reports derive the site from the cell name, so they omit or misattribute these cells.
    """
    carriers = read_network(spark, source).carriers()
    cells = staged(carriers.select("CELLID", "CellName", "MRBTS", "Site").distinct())
    site_counts = (
        cells.where(isnotnull("Site"))
        .groupBy("MRBTS", "Site")
        .agg(count_distinct("CELLID").alias("cells"))
    )
    main_sites = site_counts.groupBy("MRBTS").agg(
        commonest("Site", col("cells"))["value"].alias("main_site")
    )
    known_sites = main_sites.groupBy(col("main_site").alias("Site")).agg(
        lit(True).alias("is_real")
    )

    is_unnamed = isnull("Site")
    misnamed = lookup_join(cells, main_sites, ["MRBTS"]).where(
        is_unnamed | (col("Site") != col("main_site"))
    )
    kind = (
        when(is_unnamed, "unnamed")
        .when(col("is_real"), "other_site")
        .otherwise("unknown_site")
    )
    return (
        lookup_join(misnamed, known_sites, ["Site"])
        .withColumn("kind", kind)
        .drop("is_real")
    )


def cell_identity_conflicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find network-wide LTE cell identities used by more than one cell."""
    cells = (
        read_network(spark, source)
        .carriers()
        .where(isnotnull("eutraCelId"))
        .groupBy("eutraCelId", "MRBTS", "CELLID")
        .agg(bool_or(col("administrativeState") == "unlocked").alias("unlocked"))
    )
    identities = cells.groupBy("eutraCelId").agg(
        count("*").alias("cells"),
        count_distinct("MRBTS").alias("stations"),
        count_if("unlocked").alias("unlocked_cells"),
        F.min("CELLID").alias("first_cell"),
        F.max("CELLID").alias("last_cell"),
    )
    return identities.where(col("cells") > 1)


def ip_address_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find management addresses that are unusable as IPv4 or shared within one technology.

    It is normal for one LTE station and one 3G station to share an address.
    """
    network = read_network(spark, source)
    umts_addresses = network.umts_cells().select(
        "co_dn", col("wbts_btsip_address").alias("IP")
    )
    assignments = (
        union_by_name([network.addresses(), umts_addresses])
        .where(isnotnull("IP"))
        .distinct()
    )
    addresses = assignments.groupBy("IP").agg(
        count("MRBTS").alias("lte_stations"), count("co_dn").alias("umts_stations")
    )
    flag_columns = {
        "usable_ipv4": is_usable_ipv4(col("IP")),
        "shared": greatest("lte_stations", "umts_stations") > 1,
    }
    return addresses.withColumns(flag_columns).where(
        col("shared") | ~col("usable_ipv4")
    )


def pci_psc_collisions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find cells on the same site and channel that share a physical cell id or scrambling code.

    Returns one row per collision listing its cells, rather than one row per pair of cells.
    """
    group_cols = ["Site", "tech", "channel", "pci_psc"]
    derived_columns = {
        "channel": extract_channel("freq_bw"),
        "sector": concat_ws(":", "station", "sector_name"),
    }
    network = read_network(spark, source, (*HARDWARE_TABLES, Table.UMTS_CELLS))
    tables = {LTE: network.equipped_carriers(), UMTS: network.umts_cells()}
    cells = in_common_layout(
        tables, ("Site", "station", "sector_name", "freq_bw", "pci_psc")
    )
    cells = cells.dropna(subset=["freq_bw", "pci_psc"]).withColumns(derived_columns)
    sectors = collect_set("sector")
    groups = cells.groupBy(*group_cols).agg(
        size(sectors).cast("bigint").alias("cells"),
        array_join(sort_array(sectors), ", ").alias("sectors"),
    )
    return groups.where(col("cells") > 1)
