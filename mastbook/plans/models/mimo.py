"""Predict a cell's MIMO mode from its layer, carrier, power and antennas.

The model is a human-readable rule table that maps feature values to their most frequent MIMO mode.
Each cell gets the most specific matching rule. Training is a single aggregation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    isnotnull,
    lit,
    max_by,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from mastbook.functions.paths import extract_station
from mastbook.functions.text import commonest
from mastbook.operators.joins import lookup_join
from mastbook.plans.cells.network import HARDWARE_TABLES, read_network
from mastbook.sources.tables import SourceLike
from mastbook.storage.files import save_table
from mastbook.storage.scratch import resolve_output_folder, staged

# A rule of specificity n uses the first n features.
FEATURE_COLUMNS = ("Layer", "TXRX", "FreqBW", "pMax")
LABEL_COLUMN = "dlMimoMode"

# Rules up to BROAD_SPECIFICITY are always kept. A more specific rule is kept only if its mode
# outnumbers all others combined by at least MIN_Z_SCORE standard deviations of a 50/50 split.
BROAD_SPECIFICITY = 2
MIN_Z_SCORE = 1.64


def train(examples: DataFrame) -> DataFrame:
    """Learn rules from labelled examples. Features that a rule ignores are set to null."""
    rule_keys = ["specificity", *FEATURE_COLUMNS]
    counts = (
        examples.select(LABEL_COLUMN, inline(_build_contexts()))
        .groupBy(*rule_keys, LABEL_COLUMN)
        .count()
    )
    top_label = commonest(LABEL_COLUMN, col("count"))
    rules = counts.groupBy(*rule_keys).agg(
        top_label["value"].alias("predicted_mode"),
        top_label["count"].alias("agreeing"),
        F.sum("count").alias("examples"),
    )
    z_score = (2 * col("agreeing") - col("examples")) / sqrt("examples")
    return rules.where(
        (col("specificity") <= BROAD_SPECIFICITY) | (z_score >= MIN_Z_SCORE)
    )


def predict(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_mode`` based on the feature columns, which may hold null or unseen values."""
    features = cells.select(
        struct(*FEATURE_COLUMNS).alias("inputs"), *FEATURE_COLUMNS
    ).distinct()
    contexts = features.select("inputs", inline(_build_contexts()))
    predictions = (
        lookup_join(contexts, rules, ["specificity", *FEATURE_COLUMNS], "inner")
        .groupBy("inputs")
        .agg(max_by("predicted_mode", "specificity").alias("predicted_mode"))
    )
    return lookup_join(
        cells, predictions.select("inputs.*", "predicted_mode"), FEATURE_COLUMNS
    )


def mimo_mode_model(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Save the model as ``<folder>/mimo_mode_rules``, and list its answers for held-out cells.

    Whole stations are held out, those whose number ends in 0 or 5, because the cells of one station
    would give each other away.
    """
    carriers = read_network(spark, source, HARDWARE_TABLES).equipped_carriers()
    examples = carriers.select(
        "CELLID", "Layer", "FreqBW", "pMax", "TXRX", LABEL_COLUMN
    )
    examples = staged(examples.where(isnotnull(LABEL_COLUMN)).distinct())
    is_holdout = extract_station("CELLID").rlike("[05]$")
    model_path = (
        f"{resolve_output_folder(spark, folder, 'mimo_mode_model')}/mimo_mode_rules"
    )
    rules = save_table(train(examples.where(~is_holdout)), model_path)
    return predict(examples.where(is_holdout), rules)


def _build_contexts() -> Column:
    """Build an array with one feature struct per specificity, with unused features set to null."""
    return transform(
        sequence(lit(0), lit(len(FEATURE_COLUMNS))),
        lambda level: struct(
            level.alias("specificity"),
            *[
                when(level > i, col(name)).alias(name)
                for i, name in enumerate(FEATURE_COLUMNS)
            ],
        ),
    )
