"""Audits for radio settings inconsistent with a cell's peers, market or hardware."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    posexplode,
    size,
    struct,
    when,
)

from mastbook.codebooks import REQUIRED_TRANSMITTERS
from mastbook.functions.radio import map_value, extract_market
from mastbook.functions.text import shown
from mastbook.operators.frames import create_named_map
from mastbook.operators.joins import lookup_join
from mastbook.plans.cells.network import HARDWARE_TABLES, read_network
from mastbook.schemas import Table
from mastbook.sources.tables import SourceLike
from mastbook.storage.scratch import staged

LAYER_UNIFORM_PARAMETERS = ("TXRX", "dlMimoMode", "pMax", "FreqBW")
PEER_COMPARISON_PARAMETERS = ("FreqBW", "pMax", "dlMimoMode")


def layer_inconsistencies(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find site layers whose cells differ in antenna layout, MIMO mode, power or carrier.

    These are the inconsistencies engineers look for in the hardware check. A cell counts as
    deviating if it has any value other than the layer's most common one.
    """
    carriers = read_network(spark, source, HARDWARE_TABLES).equipped_carriers()
    parameter_map = create_named_map(
        {name: collect_set(shown(name)) for name in LAYER_UNIFORM_PARAMETERS}
    )
    cells = (
        carriers.dropna(subset=["Site", "Layer"])
        .groupBy("Site", "Layer", "CELLID")
        .agg(explode(parameter_map).alias("parameter", "values"))
    )
    group_cols = ["Site", "Layer", "parameter"]
    cell_values = cells.select(
        *group_cols, "values", posexplode("values").alias("index", "value")
    )
    value_counts = cell_values.groupBy(*group_cols, "value").agg(
        (-count("*")).alias("rarity"),
        count_if(size("values") == 1).alias("sole_holders"),
        count_if(col("index") == 0).alias("cells_once"),
    )
    most_common = F.min(struct("rarity", "value", "sole_holders"))
    layers = value_counts.groupBy(*group_cols).agg(
        count("*").alias("value_count"),
        F.sum("cells_once").alias("cells"),
        most_common["value"].alias("common_value"),
        (F.sum("cells_once") - most_common["sole_holders"]).alias("deviating_cells"),
    )
    return layers.where(col("value_count") > 1)


def rare_cell_settings(
    spark: SparkSession, source: SourceLike, one_in: int = 20
) -> DataFrame:
    """Find carriers, powers and MIMO modes on under 1 in ``one_in`` cells of a market and layer."""
    carriers = read_network(spark, source).carriers().dropna(subset=["Site", "Layer"])
    carriers = carriers.withColumn("market", extract_market("Site"))
    group_cols = ["market", "Layer"]
    cells = staged(carriers.select("CELLID", *group_cols, *PEER_COMPARISON_PARAMETERS))
    peer_counts = cells.groupBy(*group_cols).agg(
        count_distinct("CELLID").alias("peer_cells")
    )

    parameter_map = create_named_map(
        {name: col(name).cast("string") for name in PEER_COMPARISON_PARAMETERS}
    )
    cell_values = cells.select(
        "CELLID", *group_cols, explode(parameter_map).alias("parameter", "value")
    )
    setting_cols = [*group_cols, "parameter", "value"]
    value_counts = (
        cell_values.where(isnotnull("value"))
        .groupBy(*setting_cols)
        .agg(count_distinct("CELLID").alias("value_cells"))
    )
    outliers = lookup_join(value_counts, peer_counts, group_cols).where(
        col("value_cells") * one_in < col("peer_cells")
    )
    return lookup_join(cell_values, outliers, setting_cols, "inner").distinct()


def mimo_antenna_mismatch(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find cells with more or fewer transmit channels than their MIMO mode requires."""
    network = read_network(spark, source)
    modes = network.carriers().select("CELLID", "dlMimoMode").distinct()
    required_tx = map_value("dlMimoMode", REQUIRED_TRANSMITTERS)
    actual_tx = col("tx_channels")
    return (
        modes.join(network.antennas(), "CELLID")
        .where(required_tx != actual_tx)
        .select(
            "CELLID",
            "dlMimoMode",
            "TXRX",
            required_tx.alias("needed_tx"),
            actual_tx,
            when(actual_tx < required_tx, "too_few")
            .otherwise("unused")
            .alias("finding"),
        )
    )


def rf_sharing_check(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check whether LTE stations set to share radios with 3G have unlocked 3G cells on their sites.

    A 3G cell's name determines its site, so cells are pre-aggregated per site and the counts summed
    per station. This avoids joining stations to individual cells.
    """
    network = read_network(
        spark, source, (Table.CARRIERS, Table.SHARING, Table.UMTS_CELLS)
    )
    umts_by_site = (
        network.umts_cells()
        .groupBy("Site", "co_dn", "co_name")
        .agg(bool_or(col("wcel_acs_31") == "Unlocked").alias("unlocked"))
        .groupBy("Site")
        .agg(count("*").alias("cells"), count_if("unlocked").alias("unlocked"))
    )
    station_sites = (
        network.carriers().where(isnotnull("Site")).select("MRBTS", "Site").distinct()
    )
    umts_by_station = lookup_join(station_sites, umts_by_site, ["Site"])
    umts_by_station = umts_by_station.groupBy("MRBTS").agg(
        count("*").alias("sites"),
        F.sum("cells").alias("umts_cell_count"),
        F.sum("unlocked").alias("unlocked_umts_cells"),
    )
    finding = (
        when(col("sites") == 0, "no_site")
        .when(col("umts_cell_count") == 0, "no_3g")
        .when(col("unlocked_umts_cells") == 0, "3g_off")
        .otherwise("ok")
    )
    sharing_stations = (
        network.sharing_modes().where(col("Rfsharing").startswith("UTRAN")).distinct()
    )
    return (
        sharing_stations.join(umts_by_station, "MRBTS", "left")
        .fillna(0)
        .withColumn("finding", finding)
    )
