"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from mastbook.operators.frames import get_shuffle_partitions

ROWS_PER_SALT = 256


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df`` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle and nothing downstream reuses its partitioning. A plain join to an
    aggregate on the same key meets neither condition. The null-safe comparison gives this join its
    own partitioning, so it meets both. Spark still broadcasts ``lookup_df`` if it is small enough.
    """
    lookup_keys = {key: f"_table_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in lookup_keys.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(lookup_keys), join_condition, how).drop(
        *lookup_keys.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a salted inner join on keys that may have many rows on both sides.

    AQE detects skew from a join's input size, so it misses keys whose output is huge. Each key's
    left rows are hashed into salt buckets of about ``rows_per_salt`` rows, and its right rows are
    replicated once per bucket. Non-skewed keys have one bucket and need no replication. The left
    side is also scanned to count its keys, so it should be the side that is cheaper to compute.
    """
    hot_keys = (
        left.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .where(col("_salts") > 1)
    )
    num_salts = coalesce("_salts", lit(1))
    salted_left = lookup_join(left, hot_keys, keys).select(
        *left.columns, pmod(xxhash64(*left.columns), num_salts).alias("_salt")
    )
    replicated_right = lookup_join(right, hot_keys, keys).select(
        *right.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    salted_keys = [*keys, "_salt"]
    # An explicit partition count stops AQE from coalescing partitions based on their small input.
    repartitioned_left = salted_left.repartition(
        get_shuffle_partitions(left), *salted_keys
    )
    return repartitioned_left.join(replicated_right, salted_keys).drop("_salt")
