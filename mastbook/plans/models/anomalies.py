"""Anomaly scoring for each LTE cell's combination of settings and hardware.

The model is a Chow-Liu tree: each attribute is conditioned on its most informative parent, such as
the carrier on the layer. A cell's score is its description length in bits minus that of an average
cell, so individually common values still score high if they rarely occur together. A station can
have any number of module products, so those are scored outside the tree: each contributes bits
based on its inverse station frequency.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count_distinct,
    greatest,
    inline,
    lit,
    log2,
    struct,
)

from mastbook.functions.radio import extract_market
from mastbook.functions.text import commonest, shown, value_list
from mastbook.operators.joins import lookup_join
from mastbook.plans.cells.network import WIDE_TABLES, Network, read_network
from mastbook.sources.tables import SourceLike
from mastbook.storage.scratch import staged

ATTRIBUTES = (
    "Layer",
    "market",
    "FreqBW",
    "pMax",
    "dlMimoMode",
    "TXRX",
    "administrativeState",
    "cellBarred",
    "primPlmnCellres",
    "Rfsharing",
    "addresses",
    "main_product",
)

_OBSERVATION_COLUMNS = ("parameter", "value", "given", "given_value")


def config_anomaly_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per LTE cell with its anomaly ``score`` and top contributing parameter.

    Zero is average, and each additional point halves the likelihood. Missing hardware is treated as
    a separate category, and a station's sharing modes are combined into a single value. A cell with
    conflicting rows gets the highest of their scores.
    """
    network = read_network(spark, source, WIDE_TABLES)
    cells = staged(_build_cell_features(network))
    scored = with_anomaly_score(
        cells, learn_dependency_tree(cells, ATTRIBUTES), further=["products"]
    )
    score_columns = ("score", "unusual_parameter", "unusual_value", "unusual_given")
    max_score = inline(array(F.max(struct(*score_columns, "Site"))))
    by_cell = scored.groupBy("CELLID", "MRBTS", "Layer").agg(max_score)
    return by_cell.select("CELLID", "MRBTS", "Site", "Layer", *score_columns)


def learn_dependency_tree(
    df: DataFrame, attributes: Sequence[str]
) -> dict[str, str | None]:
    """Map each string attribute to its parent, or to ``None`` if no parent is informative enough.

    Spark computes the description length of each attribute and attribute pair, with a penalty per
    distinct value to avoid favouring high-cardinality attributes.
    """
    subsets = [(name, None) for name in attributes] + list(combinations(attributes, 2))
    counts = (
        df.select(inline(_build_observations(subsets)))
        .groupBy(*_OBSERVATION_COLUMNS)
        .count()
    )
    total = max(df.count(), 1)
    bits = F.sum(F.col("count") * log2(total / F.col("count")) + math.log2(total) / 2)
    cost_rows = counts.groupBy("parameter", "given").agg(bits).head(len(subsets))
    cost = dict.fromkeys(subsets, 0.0) | {
        (name, given): bits for name, given, bits in cost_rows
    }

    def compute_gain(pair: tuple[str, str]) -> float:
        joint_cost = cost[pair] if pair in cost else cost[pair[::-1]]
        return cost[pair[0], None] + cost[pair[1], None] - joint_cost

    tree: dict[str, str | None] = {attributes[0]: None}
    while len(tree) < len(attributes):
        best = max(
            ((a, b) for a in attributes if a not in tree for b in tree),
            key=compute_gain,
        )
        tree[best[0]] = best[1] if compute_gain(best) > 0 else None
    return tree


def with_anomaly_score(
    df: DataFrame, tree: Mapping[str, str | None], further: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``score`` under the tree and the details of its largest contribution.

    Scoring is leave-one-out, so a unique row doesn't inflate its own likelihood. ``further`` names
    nullable columns holding additional contributions, as built by ``_build_score_contribution``.
    """
    model = staged(_compute_excess_bits(df, tree))
    scored = df
    terms = [F.col(name) for name in further]
    for name, parent in tree.items():
        keys = {"value": name, "given_value": parent} if parent else {"value": name}
        lookup = model.where(F.col("parameter") == name).select(*keys, "excess")
        scored = lookup_join(
            scored, lookup.toDF(*keys.values(), f"_{name}"), list(keys.values())
        )
        context = concat(lit(f"{parent}="), shown(parent)) if parent else lit(None)
        terms.append(
            _build_score_contribution(F.col(f"_{name}"), name, F.col(name), context)
        )
    score = F.round(sum(coalesce(term["excess"], lit(0)) for term in terms), 6)
    scored = scored.select(
        *df.columns, score.alias("score"), greatest(*terms).alias("largest")
    )
    return scored.select(*df.columns, "score", "largest.*").drop("excess")


def _build_score_contribution(
    excess: Column, parameter: str, value: Column, given: Column
) -> Column:
    return struct(
        excess.alias("excess"),
        lit(parameter).alias("unusual_parameter"),
        value.alias("unusual_value"),
        given.cast("string").alias("unusual_given"),
    )


def _compute_excess_bits(df: DataFrame, tree: Mapping[str, str | None]) -> DataFrame:
    """Compute the bits for each (value, parent value) pair, minus the attribute's average."""

    def with_total(table: DataFrame, total: Column, *keys: str) -> DataFrame:
        return lookup_join(
            table, counts.groupBy("parameter", *keys).agg(total), ["parameter", *keys]
        )

    count = F.col("count")
    counts = staged(
        df.select(inline(_build_observations(tree.items())))
        .groupBy(*_OBSERVATION_COLUMNS)
        .count()
    )
    model = with_total(counts, F.sum(count).alias("of_value"), "value")
    model = with_total(model, F.sum(count).alias("of_given"), "given_value")
    model = with_total(model, F.sum(count).alias("of_all"))
    probability = (count - 1 + F.col("of_value") / F.col("of_all")) / F.col("of_given")
    model = model.withColumn("bits", -log2(probability))
    mean_bits = (F.sum(F.col("bits") * count) / F.sum(count)).alias("usual")
    model = lookup_join(model, model.groupBy("parameter").agg(mean_bits), ["parameter"])
    return model.select(
        *_OBSERVATION_COLUMNS, (F.col("bits") - F.col("usual")).alias("excess")
    )


def _build_observations(pairs: Iterable[tuple[str, str | None]]) -> Column:
    """Build an array of structs with the names and values of each (attribute, parent) pair."""

    def build_observation(name: str, parent: str | None) -> Column:
        null_string = lit(None).cast("string")
        parent_columns = (
            (lit(parent), F.col(parent)) if parent else (null_string, null_string)
        )
        columns = (lit(name), F.col(name), *parent_columns)
        return struct(
            *[col.alias(field) for col, field in zip(columns, _OBSERVATION_COLUMNS)]
        )

    return array(*[build_observation(name, parent) for name, parent in pairs])


def _build_cell_features(network: Network) -> DataFrame:
    modes = value_list("Rfsharing").alias("Rfsharing")
    sharing = network.sharing_modes().groupBy("MRBTS").agg(modes)
    addresses = (
        network.addresses()
        .groupBy("MRBTS")
        .agg(count_distinct("IP").alias("addresses"))
    )
    stations = _build_module_features(network).join(sharing, "MRBTS", "full")
    cells = network.lte_cells().join(network.antennas(), "CELLID", "left")
    enriched = lookup_join(cells, stations.join(addresses, "MRBTS", "full"), ["MRBTS"])
    string_attributes = [F.col(name).cast("string") for name in ATTRIBUTES]
    return (
        enriched.withColumn("market", extract_market("Site"))
        .select("CELLID", "MRBTS", "Site", *string_attributes, "products")
        .distinct()
    )


def _build_module_features(network: Network) -> DataFrame:
    """Return each station's ``main_product`` and the score contribution of its ``products``."""
    inventory = staged(network.modules().groupBy("MRBTS", "product").count())
    n_stations = max(inventory.select("MRBTS").distinct().count(), 1)
    station_frequency = F.count("*")
    rarity = inventory.groupBy("product").agg(
        station_frequency.alias("holders"),
        log2(n_stations / station_frequency).alias("bits"),
    )
    mean_bits = (
        rarity.agg(F.sum(F.col("holders") * F.col("bits")) / n_stations).first()[0]
        or 0.0
    )
    rarest = F.max(struct("bits", "product"))["product"]
    return (
        lookup_join(inventory, rarity, ["product"])
        .groupBy("MRBTS")
        .agg(
            commonest("product", F.col("count"))["value"].alias("main_product"),
            _build_score_contribution(
                F.sum("bits") - mean_bits, "product", rarest, lit(None)
            ).alias("products"),
        )
    )
