"""Exact substring deduplication using a distributed sparse suffix array.

A window is a substring of the minimum match length. Its anchor is its minimizer, the short
substring with the smallest hash. Identical windows therefore have the same anchor at the same
offset, and adjacent windows usually share an anchor.

1. Count anchors across the corpus. Windows whose anchor occurs only once cannot be duplicates.
2. Shuffle the bytes around each remaining anchor (a fragment) to that anchor's bucket.
3. Within each bucket, deep-shallow sort the suffixes starting at the anchors, in both the forward
   and reversed text. Two windows are equal if and only if the two common prefixes extend to both
   ends of the window. Hashes are only used for partitioning; equality is checked on the bytes.
4. Salt the buckets of frequent anchors. The first occurrence of each window in a sub-bucket is
   reprocessed with the whole window as its anchor, until no bucket needs splitting.

Documents are shuffled once, into a bucketed staging table. Fragment and duplicate offsets are then
shuffled to the documents' partitions, so the full texts are not shuffled again.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from mastbook.llm.batches import (
    to_byte_arrays,
    find_run_starts,
    splitmix64,
    slice_by_bytes,
    rebatch_by_group,
)
from mastbook.llm.documents import (
    SHUFFLE_CLEANUP_CONF,
    deduplicate_texts,
    prepare_workers,
    find_duplicate_values,
    stored,
    text_digest,
    text_or_empty,
)
from mastbook.llm.suffix_sort import deep_shallow_sort
from mastbook.operators.frames import get_shuffle_partitions, union_by_name
from mastbook.operators.joins import lookup_join
from mastbook.storage.scratch import stage_bucketed, drop_staged_tables

BUCKET_SIZE = 4096
# Long texts are split into overlapping segments of this many windows.
STRETCH_WINDOWS = 1 << 16
DOCUMENT_KEYS = ("doc", "version")
SEGMENT_KEYS = (*DOCUMENT_KEYS, "start")
MAX_ID = (1 << 63) - 1
RESULT_SCHEMA = "removed array<struct<start: long, end: long>>, kept binary"
SEARCH_SPARK_CONF = {
    # Let joins on the segment key reuse the partitioning by document, a subset of the join key.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    SHUFFLE_CLEANUP_CONF: "true",
}


class SearchPass(NamedTuple):
    """Parameters for one search pass: window length, anchor length and anchor hash seed."""

    window: int
    anchor: int
    seed: int

    @property
    def reach(self) -> int:
        """Maximum byte offset of an anchor within its window."""
        return self.window - self.anchor


def with_repeats_removed(
    docs: DataFrame, min_bytes: int = 100, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add ``removed`` (maximal duplicate byte ranges) and ``kept`` (the remaining bytes).

    A byte of the UTF-8 text is removed if it lies in a substring of length ``min_bytes`` that also
    starts earlier, either under a smaller ``doc_id`` or at a lower offset in the same text. Matches
    may overlap, never span documents, and are evaluated against the original input. A removal may
    split a multi-byte character, so ``kept`` is binary.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Null
    ids sort last. Duplicate rows count as one document and get the same result; different texts
    with the same id are ordered by hash. Each input row is returned once with its columns intact,
    except that existing ``removed`` and ``kept`` columns are replaced. ``bucket_size`` limits how
    many fragments are sorted together and does not affect the result.
    """
    if min_bytes < 1 or bucket_size < 4:
        raise ValueError("min_bytes must be at least 1, and bucket_size at least 4")
    spark = docs.sparkSession
    prepare_workers(spark)
    keyed_docs = docs.drop("removed", "kept").select(
        struct("*").alias("document"),
        text_digest().alias("digest"),
        coalesce("doc_id", lit(MAX_ID)).alias("doc"),
        octet_length(text_or_empty()).cast("long").alias("size"),
    )
    keyed_docs = keyed_docs.withColumn("version", xxhash64("digest"))
    with _override_conf(spark, SEARCH_SPARK_CONF):
        staged_docs = stage_bucketed(
            keyed_docs, DOCUMENT_KEYS, get_shuffle_partitions(docs)
        )
        duplicate_docs = stored(
            _find_duplicate_doc_ranges(staged_docs, deduplicate_texts(docs), min_bytes)
        )
        segments = _split_into_segments(
            _with_bytes(staged_docs), min_bytes
        ).dropDuplicates(list(SEGMENT_KEYS))
        repeated_ranges = _find_repeated_ranges(
            segments, duplicate_docs, min_bytes, bucket_size
        )

    ranges = (
        union_by_name([duplicate_docs, repeated_ranges])
        .groupBy(*DOCUMENT_KEYS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("ranges"))
    )
    docs_with_ranges = _with_bytes(
        staged_docs.join(ranges, list(DOCUMENT_KEYS), "left")
    )
    result_col = arrow_udf(_remove_ranges, RESULT_SCHEMA)("bytes", "ranges")
    return docs_with_ranges.select("document.*", inline(array(result_col)))


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _with_bytes(docs: DataFrame) -> DataFrame:
    texts = docs.withColumn("text", col("document.text"))
    return texts.withColumn("bytes", text_or_empty().cast("binary"))


def _find_duplicate_doc_ranges(
    docs: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return a full-length range for each document whose text also occurs under a smaller id."""
    candidates = docs.where(col("size") >= window)
    return (
        lookup_join(candidates, texts.select("digest", "first_id"), ["digest"])
        .where(col("doc") > coalesce("first_id", lit(MAX_ID)))
        .select(
            *DOCUMENT_KEYS, lit(0).cast("long").alias("start"), col("size").alias("end")
        )
        .distinct()
    )


def _split_into_segments(texts: DataFrame, window: int) -> DataFrame:
    max_start = octet_length("bytes").cast("long") - window
    return (
        texts.where(max_start >= 0)
        .withColumn("start", explode(sequence(lit(0), max_start, lit(STRETCH_WINDOWS))))
        .withColumn(
            "bytes", substring("bytes", col("start") + 1, STRETCH_WINDOWS + window - 1)
        )
        .select(*SEGMENT_KEYS, "bytes")
    )


def _find_repeated_ranges(
    segments: DataFrame, copies: DataFrame, window: int, bucket_size: int
) -> DataFrame:
    """Find byte ranges of repeated windows outside ``copies``, iterating until all are resolved."""
    candidates = segments.join(copies, list(DOCUMENT_KEYS), "left_anti")
    resolved = []
    for seed in count():
        search = SearchPass(window, window if seed else max(1, window * 8 // 25), seed)
        result = _run_search_pass(candidates, segments, search, bucket_size)
        resolved.append(result.where(col("bytes").isNull()).drop("bytes"))
        candidates = segments = result.where(col("bytes").isNotNull()).drop("end")
        if segments.isEmpty():
            return union_by_name(resolved)


def _run_search_pass(
    candidates: DataFrame, segments: DataFrame, search: SearchPass, bucket_size: int
) -> DataFrame:
    """Return confirmed duplicate ranges (null ``bytes``) and unresolved ranges (with ``bytes``).

    Anchors are extracted only from ``candidates``, so other segments produce no fragments.
    """

    def find_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _extract_anchors(batch[chunk], search)
                for chunk in slice_by_bytes(batch["bytes"], 1 << 18)
            )

    def sort_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in rebatch_by_group(batches, "anchor", "part"):
            yield from _compare_windows(fragments, search)

    key_schema = ", ".join(f"{name} long" for name in SEGMENT_KEYS)
    anchors = stored(
        candidates.mapInArrow(
            find_anchors, f"{key_schema}, anchor long, first int, lead int, size int"
        )
    )
    duplicate_anchors = find_duplicate_values(anchors, "anchor")
    n_parts = ceil(col("count") / bucket_size)
    # Salt oversized buckets. Part 0 marks a bucket that was not split.
    salt = when(
        n_parts > 1, 1 + pmod(xxhash64(*SEGMENT_KEYS, "first", "anchor"), n_parts)
    )
    fragments = anchors.join(duplicate_anchors, "anchor").withColumn(
        "part", salt.otherwise(0)
    )
    fragment_offsets = stored(fragments.drop("count"))
    drop_staged_tables(anchors, duplicate_anchors)
    result = stored(
        segments.join(fragment_offsets, list(SEGMENT_KEYS))
        .withColumn("bytes", substring("bytes", col("first") + 1, col("size")))
        .withColumn("start", col("start") + col("first"))
        .drop("first", "size")
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", *SEGMENT_KEYS)
        .mapInArrow(sort_buckets, f"{key_schema}, end long, bytes binary")
    )
    drop_staged_tables(fragment_offsets)
    return result


def _extract_anchors(segments: pa.RecordBatch, search: SearchPass) -> pa.RecordBatch:
    """Locate the fragment covering each anchor's windows: ``size`` bytes, anchored at ``lead``."""
    text = to_byte_arrays(segments["bytes"])
    # Pack the position into the low bits so that hash ties resolve to the leftmost anchor.
    minimizers = _rolling_hashes(text.values, search.anchor).astype(
        np.uint64
    ) << np.uint64(32)
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    for step in _doubling_steps(search.reach + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    ends = text.offsets[1:] - search.window + 1
    starts = np.union1d(find_run_starts(minimizers), text.offsets[:-1])
    rows = np.searchsorted(text.offsets, starts, "right") - 1
    n_windows = np.minimum(np.append(starts[1:], len(minimizers)), ends[rows]) - starts
    starts, rows, n_windows = (
        column[n_windows > 0] for column in (starts, rows, n_windows)
    )
    positions = (minimizers[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)

    anchor_bytes = sliding_window_view(text.values, search.anchor)[positions]
    hashes = np.full(len(positions), search.seed, np.uint64)
    for word in (
        np.pad(anchor_bytes, ((0, 0), (0, -search.anchor % 8))).view(np.uint64).T
    ):
        hashes = splitmix64(hashes + word)
    return pa.record_batch(
        {name: segments[name].take(rows) for name in SEGMENT_KEYS}
        | {
            "anchor": hashes.view(np.int64),
            "first": (starts - text.offsets[rows]).astype(np.int32),
            "lead": (positions - starts).astype(np.int32),
            "size": (n_windows + search.window - 1).astype(np.int32),
        }
    )


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield shifts that grow a span from 1 to ``length``, at most doubling it each time."""
    covered = 1
    while covered < length:
        yield (step := min(covered, length - covered))
        covered += step


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 32-bit hash of the ``length`` bytes starting at each offset."""
    hashes = data.astype(np.uint32)
    factor = np.uint32(0x9E3779B1)
    for step in _doubling_steps(length):
        mixed = hashes[:-step] * factor
        hashes = (mixed ^ (mixed >> np.uint32(15))) + hashes[step:]
    return hashes * factor


def _compare_windows(
    fragments: pa.RecordBatch, search: SearchPass
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate and unresolved ranges. Each bucket must be complete and in corpus order."""
    text = to_byte_arrays(fragments["bytes"])
    lead = fragments["lead"].to_numpy()
    salt = fragments["part"].to_numpy()
    reach = search.reach
    # Align the fragments on their anchors, zero-padding outside each fragment.
    context = sliding_window_view(
        np.pad(text.values, (reach, search.window)), reach + search.window
    )
    positions = (np.arange(reach + search.window, dtype=np.int32) - reach) + lead[
        :, None
    ]
    aligned = context[text.offsets[:-1] + lead] * (
        (positions >= 0) & (positions < text.lengths[:, None])
    )
    bucket_starts = find_run_starts(fragments["anchor"].to_numpy(), salt)
    forward = deep_shallow_sort(aligned[:, reach:], bucket_starts)
    backward = deep_shallow_sort(aligned[:, :reach][:, ::-1], bucket_starts)

    # Column c represents the window starting at column c of the aligned fragments.
    starts = positions[:, : reach + 1]
    in_bounds = (starts >= 0) & (starts <= text.lengths[:, None] - search.window)
    is_duplicate = np.zeros_like(in_bounds)
    for column in range(reach + 1):
        n_before = reach - column
        window_keys = backward.classes(n_before) << 32 | forward.classes(
            search.window - n_before
        )
        rows = np.flatnonzero(in_bounds[:, column])
        is_duplicate[rows, column] = pd.Index(window_keys[rows]).duplicated()

    is_unresolved = in_bounds & ~is_duplicate & (salt > 0)[:, None]
    for mask in (is_duplicate, is_unresolved):
        rows, edges = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
        rows = rows[::2]
        start = edges[::2] - reach + lead[rows]
        end = start + edges[1::2] - edges[::2] + search.window - 1
        content = pa.nulls(len(rows), pa.binary())
        if mask is is_unresolved:
            bounds = zip(
                (text.offsets[rows] + start).tolist(),
                (text.offsets[rows] + end).tolist(),
            )
            content = pa.array(
                [text.values[a:b].tobytes() for a, b in bounds], pa.binary()
            )
        doc, version, offset = (
            fragments[name].to_numpy()[rows] for name in SEGMENT_KEYS
        )
        yield pa.record_batch(
            [doc, version, offset + start, offset + end, content],
            [*SEGMENT_KEYS, "end", "bytes"],
        )


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Merge each text's sorted ranges and return them along with the remaining bytes."""
    starts, ends = (field.to_numpy() for field in ranges.flatten().flatten())
    row_ids = np.repeat(np.arange(len(texts)), ranges.value_lengths().fill_null(0))
    # Ranges are runs of fixed-length windows, so their end offsets are also sorted.
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = (row_ids[1:] != row_ids[:-1]) | (starts[1:] > ends[:-1])
    starts = starts[is_new_range]
    ends = ends[np.roll(is_new_range, -1)]
    offsets = np.searchsorted(row_ids[is_new_range], np.arange(len(texts) + 1)).astype(
        np.int32
    )

    deduped_texts = []
    for text, low, high in zip(to_byte_arrays(texts).rows(), offsets, offsets[1:]):
        gaps = zip([0, *ends[low:high]], [*starts[low:high], len(text)])
        deduped_texts.append(b"".join(text[start:end] for start, end in gaps))
    merged = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    columns = [
        pa.ListArray.from_arrays(offsets, merged),
        pa.array(deduped_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
