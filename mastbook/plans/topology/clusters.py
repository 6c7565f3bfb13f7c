"""Clusters of sites connected by shared stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from mastbook.operators.components import find_connected_components
from mastbook.operators.frames import union_by_name
from mastbook.operators.joins import lookup_join
from mastbook.plans.cells.network import read_network
from mastbook.sources.tables import SourceLike
from mastbook.storage.scratch import staged


def site_clusters(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find connected components of sites that share stations, labelled by their minimum site.

    This shows all the sites that may be affected when planning work on a station.
    """
    network = read_network(spark, source)
    station_keys = ["MRBTS", "co_dn"]
    lte = network.carriers().select("Site", "MRBTS")
    umts = network.umts_cells()
    links = union_by_name([lte, umts.select("Site", "co_dn")])
    links = staged(links.where(isnotnull("Site")).distinct())

    # Link each of a station's sites to its minimum site. Most have one site and so add no edge.
    home_sites = links.groupBy(*station_keys).agg(F.min("Site").alias("home"))
    edges = lookup_join(links, home_sites, station_keys).groupBy("Site", "home").count()
    edges = staged(edges)
    labels = find_connected_components(edges.select("Site", "home")).withColumnRenamed(
        "node", "Site"
    )

    home_station_count = F.sum(
        when(col("Site") == col("home"), col("count")).otherwise(0)
    )
    sites = (
        edges.groupBy("Site")
        .agg(home_station_count.alias("stations"))
        .join(labels, "Site", "left")
        .withColumn("cluster_site", coalesce("least", "Site"))
    )
    clusters = sites.groupBy("cluster_site").agg(
        count("*").alias("cluster_sites"), F.sum("stations").alias("cluster_stations")
    )
    return lookup_join(sites.select("Site", "cluster_site"), clusters, ["cluster_site"])
