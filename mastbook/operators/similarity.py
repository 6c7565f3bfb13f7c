"""Approximate nearest neighbour search over sets, without an all-pairs comparison.

Sets are sorted by MinHash signature. Two sets agree on each hash with a probability equal to their
Jaccard similarity, so the sets with the longest common prefix are the likeliest neighbours and sort
next to each other (Bawa et al., "LSH Forest", 2005). Using several orderings improves recall. Every
set appears in each ordering, and the cost is that of a sort, however many sets are similar.
"""

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    col,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from mastbook.operators.frames import get_shuffle_partitions
from mastbook.operators.numbering import with_group_row_numbers, stage_sorted
from mastbook.storage.scratch import staged

NUM_ORDERINGS = 32

# Hashes per signature and bits per hash. Each signature is packed into one integer.
_HASHES, _BITS = 7, 9


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two sets: intersection size divided by union size."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / (size(left) + size(right) - intersection_size)


def find_nearest_sets(
    sets: DataFrame, key_col: str, members_col: str, orderings: int = NUM_ORDERINGS
) -> DataFrame:
    """Add each set's approximate nearest ``neighbour`` and their exact Jaccard ``similarity``.

    ``key_col`` must be unique, and ``members_col`` a sorted, non-empty array without duplicates.
    A row with no neighbour, as in a single-row input, has similarity 0. More ``orderings`` improve
    recall at proportional cost, and matter more as the number of competing candidates grows.
    The result is independent of partitioning.
    """
    if orderings < _HASHES:
        raise ValueError(f"at least {_HASHES} orderings are needed")
    sets = staged(sets)
    pairs = _find_adjacent_pairs(sets, key_col, members_col, orderings)
    for side in ("low", "high"):
        pairs = pairs.join(
            sets.select(key_col, members_col).toDF(side, f"{side}_members"), side
        )
    directed_pairs = [
        struct(col(src).alias(key_col), col(dst).alias("neighbour"))
        for src, dst in (("low", "high"), ("high", "low"))
    ]
    scored_pairs = pairs.select(
        "low", "high", jaccard("low_members", "high_members").alias("similarity")
    )
    best_matches = (
        scored_pairs.select(inline(array(*directed_pairs)), "similarity")
        .groupBy(key_col)
        .agg(F.max(struct("similarity", "neighbour")).alias("best"))
        .select(key_col, "best.neighbour", "best.similarity")
    )
    return sets.join(best_matches, key_col, "left").fillna(0, ["similarity"])


def _find_adjacent_pairs(
    sets: DataFrame, key_col: str, members_col: str, orderings: int
) -> DataFrame:
    """Return the distinct key pairs (``low``, ``high``) of sets adjacent in any ordering."""
    # All orderings sample from a shared pool of hashes, each starting with a different hash.
    rng = random.Random(0)
    hash_indices = [
        [first, *rng.sample([i for i in range(orderings) if i != first], _HASHES - 1)]
        for first in range(orderings)
    ]

    def compute_min_hash(seed: Column) -> Column:
        min_hash = array_min(
            transform(members_col, lambda member: xxhash64(member, seed))
        )
        return pmod(min_hash, 2**_BITS)

    def build_signature(indices: Column) -> Column:
        initial = lit(0).cast("bigint")
        return aggregate(
            indices, initial, lambda acc, i: acc * 2**_BITS + get("pool", i)
        )

    hash_pool = transform(sequence(lit(1), lit(orderings)), compute_min_hash)
    signatures = transform(
        from_json(lit(str(hash_indices)), "array<array<int>>"), build_signature
    )
    # Sorting by the full-set hash keeps identical sets adjacent; the key lets them span partitions.
    signature_rows = (
        sets.repartition(get_shuffle_partitions(sets), key_col)
        .select(key_col, F.hash(members_col).alias("whole"), hash_pool.alias("pool"))
        .select(key_col, "whole", posexplode(signatures).alias("ordering", "signature"))
    )
    sorted_rows = stage_sorted(
        signature_rows, "ordering", "signature", "whole", key_col
    )
    ranked = with_group_row_numbers(sorted_rows, ["ordering"], "rank")
    predecessors = ranked.select("ordering", col("rank") + 1, key_col).toDF(
        "ordering", "rank", "before"
    )
    return (
        ranked.join(predecessors, ["ordering", "rank"])
        .select(
            least(key_col, "before").alias("low"),
            greatest(key_col, "before").alias("high"),
        )
        .distinct()
    )
