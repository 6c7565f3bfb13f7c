"""Word shingle sets and their signatures. Similar sets always share at least one signature."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mastbook.llm.batches import Ragged, Words, find_run_starts, splitmix64

SIGNATURES_SCHEMA = (
    "n_shingles long, signatures array<struct<spare: long, keys: array<long>>>"
)
# The low bits of a signature hold its size class.
SIZE_CLASS_MASK = 31


@dataclass(frozen=True)
class Similarity:
    """Match threshold: at least ``percent`` Jaccard similarity over shingles of ``words`` words."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and percent lies between 1 and 100"
            )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``shingle_size`` words forms a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    codes = words.codes
    positions = words.codes.places()
    remaining_words = np.repeat(codes.lengths, codes.lengths) - positions
    padded_hashes = np.pad(words.hashes()[codes.values], (0, shingle_size))
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(shingle_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded_hashes[offset : offset + len(positions)] * (
            remaining_words > offset
        )
    sizes = np.minimum(codes.lengths, np.maximum(codes.lengths - shingle_size + 1, 1))
    shingles = Ragged.of(
        splitmix64(hashes[(remaining_words >= shingle_size) | (positions == 0)]), sizes
    )
    for row in shingles.rows():
        row.sort()
    distinct_indices = find_run_starts(shingles.owners(), shingles.values)
    return Ragged(
        shingles.values[distinct_indices],
        np.searchsorted(distinct_indices, shingles.offsets),
    )


def compute_signatures(sets: Ragged, threshold_percent: int) -> pa.Array:
    """Return each set's join keys for every size class in which it may match a similar set.

    Two sets are compared in the smaller set's size class, the bit length of its size. Similar sets
    differ in at most d shingles, so hashing the shingles into more than d partitions leaves one
    partition identical in both (Deng et al., "An Efficient Partition Based Method for Exact Set
    Similarity Joins", 2015). A key is the hash of a partition. Under any global key ordering, the
    first match is among each set's first d + 1 keys; ``spare`` counts the keys beyond that prefix.
    Empty partitions collide across many sets, so they are used only if a set has too few others.
    """

    def compute_max_differences(size: np.ndarray) -> np.ndarray:
        return size * (100 - threshold_percent) // threshold_percent

    sizes = sets.lengths
    max_class = np.frexp(sizes)[1]
    min_class = np.frexp(-(-sizes * threshold_percent // 100))[1]
    n_classes = np.where(sizes > 0, max_class - min_class + 1, 0)
    entries = Ragged.of(np.repeat(np.arange(len(sizes)), n_classes), n_classes)
    size_class = min_class[entries.values] + entries.places()
    class_max_size = (1 << size_class) - 1
    n_required = (
        compute_max_differences(np.minimum(sizes[entries.values], class_max_size)) + 1
    )
    n_partitions = compute_max_differences(class_max_size) * 5 // 4 + 16

    shingles = Ragged(entries.values, np.arange(len(class_max_size) + 1)).expand(sets)
    partitions = Ragged.of(np.zeros(n_partitions.sum(), np.uint64), n_partitions)
    high_bits = (shingles.values >> np.uint64(33)).astype(np.int64)
    partition_ids = high_bits * np.repeat(n_partitions, shingles.lengths) >> 31
    np.add.at(
        partitions.values,
        partition_ids + np.repeat(partitions.offsets[:-1], shingles.lengths),
        shingles.values,
    )

    entry_ids = partitions.owners()
    is_empty = partitions.values == 0
    empty_cumsum = np.concatenate([[0], np.cumsum(is_empty)])
    n_nonempty = n_partitions - np.diff(empty_cumsum[partitions.offsets])
    empty_cutoff = empty_cumsum[partitions.offsets[:-1]] + n_required - n_nonempty
    is_selected = ~is_empty | (empty_cumsum[1:] <= empty_cutoff[entry_ids])
    hashes = splitmix64(partitions.values + partitions.places().astype(np.uint64)).view(
        np.int64
    )
    keys = (hashes & ~SIZE_CLASS_MASK | size_class[entry_ids])[is_selected]

    n_keys = np.maximum(n_nonempty, n_required)
    field_arrays = [n_keys - n_required, Ragged.of(keys, n_keys).to_arrow()]
    signatures = pa.StructArray.from_arrays(field_arrays, ["spare", "keys"])
    return pa.ListArray.from_arrays(pa.array(entries.offsets, pa.int32()), signatures)
