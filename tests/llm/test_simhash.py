"""Tests for SimHash fingerprints and block-table search against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from mastbook.llm import simhash
from mastbook.llm.simhash import find_near_pairs, with_fingerprint, with_near_counts
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    collect_edge_case_rows,
)
from tests.support import to_multiset, make_df

SPARK_HASH_SEED = 42


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(words):
    votes = [0] * 64
    for word, count in Counter(words).items():
        weight = min(count, simhash.MAX_COUNT) * min(len(word), simhash.MAX_LENGTH)
        word_hash = xxh64_intdigest(word.encode(), SPARK_HASH_SEED)
        votes = [
            n + (weight if word_hash >> bit & 1 else -weight)
            for bit, n in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


@pytest.fixture(scope="module")
def crowd():
    """Return fingerprints in a few clusters, one of them large enough to trigger salting."""
    rng = random.Random(5)
    centres = [0, -1, *[rng.getrandbits(64) for _ in range(3)]]
    return [
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
        for centre in centres * 30 + centres[-1:] * 700
    ]


def test_fingerprints_match_reference(spark):
    texts = [
        "Ab, cd!",
        "né né né né né Ökonomischerweise x1",
        generate_text(1, 500, vocabulary=90),
    ]
    rows = with_fingerprint(make_documents(spark, texts)).orderBy("doc_id").collect()
    word_lists = [["ab", "cd"], texts[1].lower().split(), texts[2].split()]
    assert [row.fingerprint for row in rows] == [
        reference_simhash(words) for words in word_lists
    ]


def test_hamming_distance_is_small_for_edits_and_large_for_unrelated_text(spark):
    texts = [
        generate_text(1, 400),
        generate_text(1, 395) + " and more",
        generate_text(2, 400),
    ]
    rows = with_fingerprint(make_documents(spark, texts)).orderBy("doc_id").collect()
    original, edited, unrelated = (row.fingerprint for row in rows)
    assert (
        hamming_distance(original, edited) < 8
        and hamming_distance(original, unrelated) > 20
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (3, 4), (1, 2), (0, 1)])
def test_block_tables_find_each_pair_within_radius_once(spark, crowd, radius, blocks):
    counts = Counter(crowd)
    expected = [
        (left, right, hamming_distance(left, right), counts[left], counts[right])
        for left, right in combinations(sorted(counts), 2)
        if hamming_distance(left, right) <= radius
    ]
    df = make_df(spark, zip([*crowd, None]), "fingerprint long")
    assert to_multiset(find_near_pairs(df, radius, blocks)) == to_multiset(expected)


def test_near_counts_include_duplicates_and_exclude_self(spark, crowd):
    expected = [
        (left, sum(hamming_distance(left, right) <= 3 for right in crowd) - 1)
        for left in crowd
    ]
    df = make_df(spark, zip([*crowd, None]), "fingerprint long")
    assert to_multiset(with_near_counts(df)) == to_multiset([*expected, (None, None)])


def test_handles_edge_case_rows(spark):
    rows = collect_edge_case_rows(
        with_fingerprint(make_edge_case_documents(spark, "fingerprint")), "fingerprint"
    )
    ascii_rows = [row for row in rows if (row.text or "").isascii()]
    assert all(
        row.fingerprint == reference_simhash((row.text or "").split())
        for row in ascii_rows
    )
    assert with_near_counts(with_fingerprint(make_documents(spark, []))).isEmpty()
