"""SimHash fingerprints and near-duplicate search by Hamming distance.

Based on Charikar (2002) and Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007).
Terms are lower-cased words. Each term adds its weight to the bits set in its hash and subtracts it
from the others. The weight is the term's frequency times its length, both capped, so that a
language's short, frequent words don't make all its texts look alike.

This module uses only built-in Spark functions.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from mastbook.llm.documents import join_results, text_digest, text_or_empty
from mastbook.operators.joins import salted_join

FINGERPRINT_BITS = 64
MAX_COUNT = 3
MAX_LENGTH = 10


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add the 64-bit ``fingerprint`` of the whole text.

    A bit whose weights sum to zero is 0, so a text that is null or has no words has fingerprint 0.
    Identical texts get identical fingerprints. Each row is returned once with its other columns
    unchanged; an existing ``fingerprint`` column is replaced.
    """
    texts = docs.select(text_digest().alias("digest"), "text")
    return join_results(
        docs, compute_fingerprints(texts, ["digest"]), digest=text_digest()
    )


def compute_fingerprints(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute one ``fingerprint`` for each value of ``keys``, which should identify a ``text``.

    Duplicate rows scale all weights equally, so they don't affect the result.
    """
    words = split(lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+")
    terms = texts.select(*keys, sort_array(words).alias("_terms")).select(
        "*", posexplode_outer("_terms").alias("_place", "_term")
    )
    exceeds_max_count = get("_terms", col("_place") - MAX_COUNT).eqNullSafe(
        col("_term")
    )
    weighted_hashes = terms.where(~exceeds_max_count).select(
        *keys,
        xxhash64("_term").alias("_hash"),
        least(length("_term"), lit(MAX_LENGTH)).alias("_weight"),
    )

    def compute_majority_bit(bit: int) -> Column:
        set_bit_weight = F.sum(shiftright("_hash", bit).bitwiseAND(1) * col("_weight"))
        return shiftleft((2 * set_bit_weight > F.sum("_weight")).cast("long"), bit)

    return weighted_hashes.groupBy(*keys).agg(
        sum(map(compute_majority_bit, range(FINGERPRINT_BITS))).alias("fingerprint")
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def find_near_pairs(df: DataFrame, radius: int = 3, n_blocks: int = 6) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within Hamming distance ``radius`` once.

    The columns are ``fingerprint`` < ``other``, their ``distance``, and their row counts ``copies``
    and ``other_copies``. Duplicates aren't expanded, and null fingerprints are excluded.

    The bits are split into ``n_blocks`` blocks, and a matching pair differs in at most ``radius``
    of them. There is one table for each choice of ``n_blocks - radius`` leading blocks; joining on
    just those bits is equivalent to a prefix lookup in a permuted table. More blocks mean more
    tables, with fewer false-positive candidates in each. Skewed prefixes are salted across tasks.
    """
    masks = _build_prefix_masks(radius, n_blocks)
    left, right = col("fingerprint"), col("other")
    prefixes = array(*[left.bitwiseAND(lit(mask).cast("long")) for mask in masks])
    left_df = _count_fingerprints(df).select(
        "*", posexplode(prefixes).alias("table", "prefix")
    )
    right_df = left_df.withColumnsRenamed(
        {"fingerprint": "other", "copies": "other_copies"}
    )
    prefix_matches = [left.bitwiseXOR(right).bitwiseAND(mask) == 0 for mask in masks]
    first_table = coalesce(
        *[when(is_match, table) for table, is_match in enumerate(prefix_matches)]
    )
    return (
        salted_join(left_df, right_df, ["table", "prefix"])
        .withColumn("distance", distance(left, right))
        .where(
            (left < right) & (col("distance") <= radius) & (col("table") == first_table)
        )
        .select("fingerprint", "other", "distance", "copies", "other_copies")
    )


def with_near_counts(df: DataFrame, radius: int = 3, n_blocks: int = 6) -> DataFrame:
    """Add ``n_near``, the number of other rows with a ``fingerprint`` within ``radius`` bits."""
    endpoints = array(
        struct("fingerprint", col("other_copies").alias("copies")),
        struct(col("other").alias("fingerprint"), "copies"),
    )
    neighbours = (
        find_near_pairs(df, radius, n_blocks)
        .select(inline(endpoints))
        .unionByName(_count_fingerprints(df))
    )
    counts = neighbours.groupBy("fingerprint").agg(
        (F.sum("copies") - 1).alias("n_near")
    )
    return join_results(df, counts, fingerprint=col("fingerprint"))


def _count_fingerprints(df: DataFrame) -> DataFrame:
    non_null_df = df.where(col("fingerprint").isNotNull())
    return non_null_df.groupBy("fingerprint").agg(count("*").alias("copies"))


def _build_prefix_masks(radius: int, n_blocks: int) -> list[int]:
    """Return a signed 64-bit mask of the leading blocks for each table."""
    if not 0 <= radius < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"there must be more blocks than the radius, and at most {FINGERPRINT_BITS}"
        )
    boundaries = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = map(sum, combinations(block_masks, n_blocks - radius))
    return [
        int.from_bytes(mask.to_bytes(FINGERPRINT_BITS // 8), signed=True)
        for mask in masks
    ]
