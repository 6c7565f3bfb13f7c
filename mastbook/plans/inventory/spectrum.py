"""Reports on LTE spectrum usage and transmit power."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    explode,
    get,
    grouping_id,
    lit,
    map_from_arrays,
    percentile_approx,
)

from mastbook.functions.radio import extract_market, extract_bandwidth_mhz
from mastbook.plans.cells.network import read_network
from mastbook.sources.tables import SourceLike

# Aggregation levels of the capacity totals, indexed by Spark's grouping ID for (market, Layer).
AGGREGATION_LEVELS = ["market_layer", "market", "layer", "network"]

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def layer_capacity_totals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate carriers, sites and MHz by market and layer, with subtotals and a grand total."""
    carriers = read_network(spark, source).carriers().dropna(subset=["Site", "Layer"])
    site_layers = (
        carriers.select("CELLID", "Site", "Layer", "FreqBW")
        .distinct()
        .groupBy(extract_market("Site").alias("market"), "Site", "Layer")
        .agg(
            count("*").alias("carriers"),
            F.sum(extract_bandwidth_mhz("FreqBW")).alias("mhz"),
        )
    )
    totals = site_layers.cube("market", "Layer").agg(
        get(lit(AGGREGATION_LEVELS), grouping_id().cast("int")).alias("level"),
        F.sum("carriers").alias("carriers"),
        count_distinct("Site").alias("sites"),
        coalesce(F.sum("mhz"), lit(0)).cast("decimal(20,1)").alias("total_mhz"),
    )
    return totals.select("level", "market", "Layer", "carriers", "sites", "total_mhz")


def approx_power_quantiles(
    spark: SparkSession,
    source: SourceLike,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate quantiles of the cells' power settings per layer, using mergeable sketches."""
    carriers = read_network(spark, source).carriers()
    power_settings = carriers.select("Layer", "CELLID", "pMax").dropna().distinct()
    quantiles = percentile_approx(
        "pMax", [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    layer_quantiles = power_settings.groupBy("Layer").agg(
        count("*").alias("value_count"),
        explode(map_from_arrays(lit(list(percents)), quantiles)).alias(
            "percent", "pMax"
        ),
    )
    return layer_quantiles.select("Layer", "percent", "value_count", "pMax")
