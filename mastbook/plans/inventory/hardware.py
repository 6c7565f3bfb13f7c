"""Reports on installed radio modules and station hardware configurations."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    size,
    sort_array,
)

from mastbook.codebooks import UNKNOWN_PRODUCT
from mastbook.functions.radio import layer_names
from mastbook.functions.text import commonest
from mastbook.operators.frames import get_shuffle_partitions
from mastbook.operators.joins import lookup_join
from mastbook.plans.cells.network import HARDWARE_TABLES, read_network
from mastbook.sources.tables import SourceLike
from mastbook.storage.scratch import staged


def module_inventory(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each product's module and station counts, share of all modules and top station."""
    module_counts = (
        read_network(spark, source).modules().groupBy("product", "MRBTS").count()
    )
    products = staged(
        module_counts.groupBy("product").agg(
            F.sum("count").alias("modules"),
            count("*").alias("stations"),
            commonest("MRBTS", col("count")).alias("top"),
        )
    )
    return products.select(
        "product",
        "modules",
        "stations",
        (col("modules") / products.select(F.sum("modules")).scalar()).alias(
            "module_share"
        ),
        col("top.value").alias("top_station"),
        col("top.count").alias("top_station_modules"),
    )


def station_build_ranking(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank each build (combination of layers and modules) by the number of stations using it."""
    network = read_network(spark, source, HARDWARE_TABLES)
    layers = array_join(array_intersect(layer_names(), collect_set("Layer")), "+")
    stations = network.equipped_carriers().groupBy("MRBTS").agg(layers.alias("layers"))
    builds = staged(
        stations.join(network.module_tallies(), "MRBTS")
        .groupBy("layers", "RMOD")
        .agg(count("*").alias("stations"), F.min("MRBTS").alias("example_station"))
    )
    # This unpartitioned window runs in one task, so rank the distinct counts instead of the builds.
    # Rank depends only on the count, and n stations yield fewer than sqrt(2n) distinct counts.
    window = Window.orderBy(desc("stations")).rowsBetween(Window.unboundedPreceding, -1)
    rank = coalesce(F.sum("count").over(window), lit(0)) + 1
    ranks = (
        builds.groupBy("stations").count().select("stations", rank.alias("build_rank"))
    )
    return lookup_join(builds, ranks, ["stations"]).select(
        "layers", "RMOD", "stations", "build_rank", "example_station"
    )


def module_combinations(
    spark: SparkSession, source: SourceLike, min_stations: int = 3, min_percent: int = 1
) -> DataFrame:
    """Find frequent product itemsets of any size across stations, for planning spare parts kits."""
    modules = (
        read_network(spark, source).modules().where(col("product") != UNKNOWN_PRODUCT)
    )
    transactions = staged(
        modules.groupBy("MRBTS").agg(collect_set("product").alias("items"))
    )
    station_count = transactions.count()
    min_count = max(min_stations, -(-station_count * min_percent // 100))
    if min_count > station_count:
        frequent_itemsets = transactions.limit(0).withColumn(
            "freq", lit(0).cast("bigint")
        )
    else:
        # FPGrowth uses ceil(minSupport * n); subtracting 0.5 makes that exactly ``min_count``.
        min_support = (min_count - 0.5) / station_count
        fp_growth = FPGrowth(
            minSupport=min_support, numPartitions=get_shuffle_partitions(transactions)
        )
        frequent_itemsets = fp_growth.fit(transactions).freqItemsets
    return frequent_itemsets.select(
        array_join(sort_array("items"), " + ").alias("products"),
        size("items").alias("product_count"),
        col("freq").alias("stations"),
    )
