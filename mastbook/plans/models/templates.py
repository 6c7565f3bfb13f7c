"""Find similar stations to use as configuration templates or as controls in a trial."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, size, sort_array, xxhash64

from mastbook.operators.frames import create_named_map
from mastbook.operators.similarity import NUM_ORDERINGS, find_nearest_sets
from mastbook.plans.cells.network import HARDWARE_TABLES, read_network
from mastbook.sources.tables import SourceLike

FEATURE_PARAMETERS = ("FreqBW", "pMax", "dlMimoMode", "TXRX")


def similar_stations(
    spark: SparkSession, source: SourceLike, orderings: int = NUM_ORDERINGS
) -> DataFrame:
    """Return each LTE station's nearest neighbour by configuration, with their similarity.

    A station's features are its distinct (layer, parameter, value) tuples, and similarity is the
    Jaccard index of two feature sets. The search is approximate; the similarity is exact.
    Each station is compared with two candidates in each of ``orderings`` sort orders.
    """
    carriers = read_network(spark, source, HARDWARE_TABLES).equipped_carriers()
    values = create_named_map(
        {name: col(name).cast("string") for name in FEATURE_PARAMETERS}
    )
    features = carriers.select(
        "MRBTS", "Layer", explode(values).alias("parameter", "value")
    )
    feature_ids = sort_array(collect_set(xxhash64("Layer", "parameter", "value")))
    stations = features.dropna().groupBy("MRBTS").agg(feature_ids.alias("features"))
    return find_nearest_sets(stations, "MRBTS", "features", orderings).select(
        "MRBTS",
        size("features").cast("bigint").alias("feature_count"),
        col("neighbour").alias("similar_station"),
        "similarity",
    )
