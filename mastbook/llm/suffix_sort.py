"""Deep-shallow sorting of suffixes that are already partitioned into buckets.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004). Multikey quicksort orders the suffixes up to a shallow depth, eight bytes at a time. Groups
still tied at that depth share long prefixes and are sorted with blind tries, whose nodes store only
the first mismatch position. Each step is vectorized across all groups in a batch.
"""

from typing import NamedTuple

import numpy as np

from mastbook.llm.batches import Ragged, find_run_starts

WORD_BYTES = 8
SHALLOW_DEPTH = 40


class SuffixArray(NamedTuple):
    """The ``rank`` of each suffix and the longest common prefix (LCP) array, indexed by rank.

    ``lcp`` is relative to the previous suffix in the bucket, and is -1 for a bucket's first suffix.
    """

    rank: np.ndarray
    lcp: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id per suffix, by bucket and first ``length`` bytes."""
        return np.cumsum(self.lcp < length)[self.rank]


def deep_shallow_sort(
    suffixes: np.ndarray, bucket_starts: np.ndarray, shallow_depth: int = SHALLOW_DEPTH
) -> SuffixArray:
    """Sort the rows of a byte matrix within each bucket, given each bucket's first row index."""
    padding = WORD_BYTES - suffixes.shape[1] % WORD_BYTES
    suffixes = np.ascontiguousarray(np.pad(suffixes, ((0, 0), (0, padding))))
    words = suffixes.view(">u8")[:, : max(1, shallow_depth // WORD_BYTES)].astype(
        np.uint64
    )
    order = np.arange(len(suffixes))
    tied_ranges = _multikey_quicksort(
        words, order, bucket_starts, np.diff(bucket_starts, append=len(order))
    )
    _blind_sort(suffixes, order, *tied_ranges)

    rank = np.empty_like(order)
    lcp = np.empty_like(order)
    rank[order] = np.arange(len(order))
    sorted_suffixes = suffixes[order]
    lcp[1:] = _common_prefix_length(sorted_suffixes[1:], sorted_suffixes[:-1])
    lcp[bucket_starts] = -1
    return SuffixArray(rank, lcp)


def _multikey_quicksort(
    words: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges of ``order`` in place by ``words``; return starts and sizes of tied ranges."""
    depths = np.zeros_like(starts)
    tied_starts, tied_sizes = [], []
    while len(starts):
        is_tied = (sizes > 1) & (depths == words.shape[1])
        tied_starts.append(starts[is_tied])
        tied_sizes.append(sizes[is_tied])
        is_active = (sizes > 1) & ~is_tied
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]

        indices, group_ids, offsets = _expand_ranges(starts, sizes)
        keys = words[order[indices], depths[group_ids]]
        samples = np.stack(
            [keys[offsets], keys[offsets + sizes // 2], keys[offsets + sizes - 1]]
        )
        pivots = np.sort(samples, axis=0)[1][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        order[indices] = order[indices][np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return np.concatenate(tied_starts), np.concatenate(tied_sizes)


def _blind_sort(
    suffixes: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> None:
    """Sort ranges of ``order`` in place into blind trie leaf order, one trie level per pass."""
    while len(starts):
        indices, node_ids, offsets = _expand_ranges(starts, sizes)
        rows = suffixes[order[indices]]
        branch_at = np.minimum.reduceat(
            _common_prefix_length(rows, rows[offsets[node_ids]]), offsets
        )
        branching = np.flatnonzero(branch_at[node_ids] < suffixes.shape[1])
        indices = indices[branching]
        node_ids = node_ids[branching]
        child_ids = 256 * node_ids + rows[branching, branch_at[node_ids]]
        child_order = np.argsort(child_ids, kind="stable")
        order[indices] = order[indices][child_order]

        offsets = find_run_starts(child_ids[child_order])
        sizes = np.diff(offsets, append=len(child_ids))
        starts = indices[offsets][sizes > 1]
        sizes = sizes[sizes > 1]


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ranges' flattened indices, each index's range id, and each range's offset."""
    ranges = Ragged.of(np.repeat(starts, sizes), sizes)
    return ranges.values + ranges.places(), ranges.owners(), ranges.offsets[:-1]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differs = left != right
    first_diff = differs.argmax(axis=1)
    return np.where(
        differs[np.arange(len(first_diff)), first_diff], first_diff, left.shape[1]
    )
