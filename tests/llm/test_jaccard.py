"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastbook.llm import jaccard
from mastbook.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    with_components,
)
from mastbook.llm.shingles import Similarity, build_shingle_sets, compute_signatures
from mastbook.llm.signature_tree import (
    UnionFind,
    build_tree,
    build_leaves,
    find_similar_leaves,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    collect_edge_case_rows,
)
from tests.support import to_multiset


def get_shingles(text, length):
    words = text.encode().lower().split()
    starts = range(max(len(words) - length + 1, 1)) if words else ()
    return {tuple(words[start : start + length]) for start in starts}


def brute_force_similar_pairs(texts, similarity):
    shingles = {
        texts.index(text): get_shingles(text, similarity.words) for text in texts
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    pairs = [
        (a, b, n, len(shingles[a]) + len(shingles[b]) - n) for a, b, n in overlaps if n
    ]
    return [pair for pair in pairs if 100 * pair[2] >= similarity.percent * pair[3]]


def brute_force_components(texts, similarity):
    labels = [texts.index(text) if text.split() else n for n, text in enumerate(texts)]
    for left, right, *_ in brute_force_similar_pairs(texts, similarity):
        min_label, max_label = sorted((labels[left], labels[right]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def make_near_duplicate_texts():
    """Generate texts by chaining small edits, so similarities fall on both sides of any threshold."""
    rng = random.Random(11)
    texts = ["", "A b", "a\tB", "a b c", "É", "é", "a\u00a0b"]
    for seed, length in enumerate([4, 12, 33, 66, 130, 130, 260]):
        variants = [generate_text(seed, length).split()]
        for _ in range(60 if length == 66 else 14):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(2)] = generate_text(
                rng.random(), rng.randrange(3)
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [f"{generate_text(50, 40)} {generate_text(60 + n, n)}" for n in range(25)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "chunk_weight"),
    [(Similarity(3, 90), 1 << 18), (Similarity(5, 80), 6_000)],
)
def test_components_and_pairs_match_brute_force(spark, similarity, chunk_weight):
    texts = make_near_duplicate_texts()
    docs = make_documents(spark, texts)
    rows = with_components(docs, similarity, chunk_weight).orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == brute_force_components(
        texts, similarity
    )
    assert [row.n_shingles for row in rows] == [
        len(get_shingles(t, similarity.words)) for t in texts
    ]

    pairs, membership = find_similar_pairs(docs, similarity, chunk_weight)
    assert to_multiset(pairs) == to_multiset(
        brute_force_similar_pairs(texts, similarity)
    )
    assert to_multiset(membership) == to_multiset(
        (n, texts.index(text)) for n, text in enumerate(texts)
    )


@settings(max_examples=300, deadline=None)
@given(union=st.integers(1, 300), percent=st.integers(1, 100), data=st.data())
def test_sets_at_threshold_share_a_key_after_dropping_spare_keys(union, percent, data):
    n_differing = union + union * percent // -100
    n_right_only = data.draw(st.integers(0, n_differing))
    words = [f"{percent}w{n}" for n in range(union)]
    texts = [
        " ".join(words[n_right_only:]),
        " ".join(words[: union - n_differing + n_right_only]),
    ]
    left_keys, right_keys = (
        {key for entry in entries for key in sorted(entry["keys"])[entry["spare"] :]}
        for entries in compute_signatures(
            build_shingle_sets(pa.array(texts), 1), percent
        ).to_pylist()
    )
    assert left_keys & right_keys


def test_near_duplicate_cluster_is_connected_without_visiting_all_pairs():
    texts = [f"{generate_text(1, 100)} end{n}" for n in range(500)]
    tree = build_tree(build_leaves(build_shingle_sets(pa.array(texts), 3)))
    components, visits = UnionFind(range(500)), []

    def should_skip(left, right):
        visits.append(1)
        return components.are_joined(left, right)

    for left, right, _ in find_similar_leaves(tree, tree, 90, should_skip):
        components.link(left, right)
    assert (
        components.merges() == [(n, 0) for n in range(1, 500)] and len(visits) < 5_000
    )


def test_low_similarity_chain_avoids_all_pairs_comparison(spark, monkeypatch):
    words = generate_text(7, 9_100).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 9_000, 15)]
    near_duplicates = [
        f"{chain[index]} end{n}" for index in (100, 300, 500) for n in range(80)
    ]
    texts = chain + near_duplicates
    similarity = Similarity(5, 80)
    tile_row_count = spark.sparkContext.accumulator(0)
    original_tile_merges = jaccard._tile_merges

    def tile_merges_spy(tile, similarity):
        tile_row_count.add(len(tile))
        return original_tile_merges(tile, similarity)

    monkeypatch.setattr(jaccard, "_tile_merges", tile_merges_spy)
    rows = (
        with_components(make_documents(spark, texts), similarity, 12_000)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == brute_force_components(
        texts, similarity
    )
    # The candidate group has about 80 chunks; an all-pairs comparison would send every text to each.
    assert len(texts) < tile_row_count.value < 10 * len(texts)


def test_handles_edge_case_rows(spark):
    added_columns = ("n_shingles", "component_id")
    rows = collect_edge_case_rows(
        with_components(make_edge_case_documents(spark, *added_columns)), *added_columns
    )
    assert all(
        row.component_id == (6 if row.text == generate_text(1, 60) else row.doc_id)
        for row in rows
    )
    assert with_components(make_documents(spark, [])).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs = make_edge_case_documents(spark, "component_id")
    deduplicated = drop_near_duplicates(docs)
    dropped_rows = [
        (2, ""),
        (None, None),
        (6, generate_text(1, 60)),
        (7, generate_text(1, 60)),
    ]
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        EDGE_CASE_ROWS
    ) - to_multiset(dropped_rows)
