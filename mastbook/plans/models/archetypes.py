"""K-means clustering of sites into archetypes based on their layers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, desc, lpad

from mastbook.codebooks import LAYERS
from mastbook.functions.radio import map_value
from mastbook.plans.cells.network import read_network
from mastbook.sources.tables import SourceLike
from mastbook.storage.scratch import staged

POSSIBLE_PATTERNS = 2 ** len(LAYERS)
NUM_RANDOM_STARTS = 20


class ClusteringResult(NamedTuple):
    """Each point's cluster label and squared distance to the cluster's weighted centroid."""

    groups: np.ndarray
    distances: np.ndarray


def site_archetypes(
    spark: SparkSession, source: SourceLike, types: int = 5
) -> DataFrame:
    """Return each site's layer ``pattern``, k-means ``archetype`` and squared centroid distance.

    Eleven layers give at most 2,048 patterns, regardless of the number of sites. Spark counts the
    sites per pattern; only those counts are clustered on the driver, and the result is joined back.
    """
    carriers = read_network(spark, source).carriers().dropna(subset=["Site", "Layer"])
    layer_bit = map_value(
        "Layer", {layer: 1 << i for i, layer in enumerate(reversed(LAYERS))}
    )
    pattern = lpad(F.bin(bit_or(layer_bit)), len(LAYERS), "0")
    sites = staged(carriers.groupBy("Site").agg(pattern.alias("pattern")))

    pattern_counts = sites.groupBy("pattern").count().orderBy(desc("count"), "pattern")
    rows = pattern_counts.head(POSSIBLE_PATTERNS)
    patterns = [row["pattern"] for row in rows]
    points = np.array([list(pattern) for pattern in patterns], dtype=float)
    labels, distances = weighted_k_means(
        points, np.array([row["count"] for row in rows]), types
    )
    assignments = pa.table(
        {
            "pattern": pa.array(patterns, pa.string()),
            "archetype": pa.array(labels, pa.int32()),
            "distance": distances,
        }
    )
    return sites.join(broadcast(spark.createDataFrame(assignments)), "pattern").select(
        "Site", *assignments.column_names
    )


def weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int
) -> ClusteringResult:
    """Assign distinct, weighted points to at most ``k`` clusters.

    Returns the lowest-cost result of several initialisations. One of them uses the first ``k``
    points, so the result is never worse than using those as centroids.
    """
    if len(points) <= k:
        return ClusteringResult(np.arange(len(points)), np.zeros(len(points)))
    rng = np.random.default_rng(0)
    probs = weights / weights.sum()
    starts = [
        rng.choice(len(points), k, replace=False, p=probs)
        for _ in range(NUM_RANDOM_STARTS)
    ]
    results = [
        _run_lloyd(points, weights, points[start]) for start in [np.arange(k), *starts]
    ]
    return min(results, key=lambda result: result.distances @ weights)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> ClusteringResult:
    """Run Lloyd's algorithm until the weighted sum of squared distances stops decreasing."""
    cost = np.inf
    while True:
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for label in np.unique(labels):
            mask = labels == label
            centroids[label] = np.average(points[mask], axis=0, weights=weights[mask])
        distances = ((points - centroids[labels]) ** 2).sum(axis=1)
        if distances @ weights >= cost:
            return ClusteringResult(labels, distances)
        cost = distances @ weights
