"""Audits for row loss and fan-out in the joins that build the wide LTE table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnull, lit, ltrim

from mastbook.functions.paths import extract_cell_number, extract_station
from mastbook.operators.joins import lookup_join
from mastbook.plans.cells.network import WIDE_TABLES, read_network
from mastbook.sources.tables import SourceLike
from mastbook.storage.scratch import staged


def merge_loss_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find LTE cells dropped from the wide table and flag the data each one is missing."""
    network = read_network(spark, source, WIDE_TABLES)
    cells = network.lte_cells().groupBy("CELLID").agg(count("*").alias("lost_rows"))
    cells = cells.join(network.antennas(), "CELLID", "left")
    cells = cells.withColumn("MRBTS", extract_station("CELLID"))
    count_col_by_flag = {
        "no_modules": "module_rows",
        "no_sharing": "sharing_rows",
        "no_ip": "ip_rows",
    }
    flagged_cells = lookup_join(cells, network.equipment_counts(), ["MRBTS"]).select(
        "CELLID",
        "MRBTS",
        "lost_rows",
        isnull("TXRX").alias("no_txrx"),
        *[
            (coalesce(count_col, lit(0)) == 0).alias(flag)
            for flag, count_col in count_col_by_flag.items()
        ],
    )
    return flagged_cells.where(greatest("no_txrx", *count_col_by_flag))


def merge_fanout_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find stations whose cells are duplicated in the wide table, and the source of the fan-out.

    The wide row count is the product of the input row counts, so the wide table is never built.
    """
    network = read_network(spark, source, WIDE_TABLES)
    cells = network.lte_cells().groupBy("CELLID").count()
    stations = (
        cells.join(network.antennas(), "CELLID", "left_semi")
        .groupBy(extract_station("CELLID").alias("MRBTS"))
        .agg(count("*").alias("cells"), F.sum("count").alias("cell_rows"))
        .join(network.equipped_stations().drop("module_rows"), "MRBTS")
        .withColumn(
            "wide_rows", col("cell_rows") * col("sharing_rows") * col("ip_rows")
        )
    )
    return stations.where(col("wide_rows") > col("cells"))


def unused_channel_sets(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find antenna channels matching no actual cell, due to idle hardware or a numbering error."""
    network = read_network(spark, source)
    key_columns = {
        "MRBTS": extract_station("CELLID"),
        "bare_number": ltrim(extract_cell_number("CELLID"), lit("0")),
    }
    cells = staged(network.carriers().select("CELLID").distinct()).withColumns(
        key_columns
    )
    known_numbers = cells.groupBy(*key_columns).agg(
        lit("leading_zero").alias("if_number_known")
    )
    known_stations = cells.groupBy("MRBTS").agg(
        lit("no_such_cell").alias("if_station_known")
    )

    unmatched = (
        network.antennas().join(cells, "CELLID", "left_anti").withColumns(key_columns)
    )
    with_causes = lookup_join(
        lookup_join(unmatched, known_numbers, list(key_columns)),
        known_stations,
        ["MRBTS"],
    )
    cause = coalesce("if_number_known", "if_station_known", lit("no_such_station"))
    return with_causes.select("CELLID", "MRBTS", "TXRX", cause.alias("cause"))
