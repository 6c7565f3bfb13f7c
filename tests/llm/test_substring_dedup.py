"""Tests for deep-shallow suffix sorting and substring deduplication against naive references."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastbook.llm import substring_dedup
from mastbook.llm.documents import stored
from mastbook.llm.substring_dedup import with_repeats_removed
from mastbook.llm.suffix_sort import deep_shallow_sort
from tests import support
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    collect_edge_case_rows,
)


def reference_substring_dedup(texts, window):
    seen, results = set(), []
    for data in (text.encode() for text in texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removed_mask)], kept_bytes)
        )
    return results


def make_overlapping_texts():
    """Generate texts from shared passages, repeated characters, and substrings of earlier texts."""
    rng = random.Random(2)
    shared_passage = generate_text(1, 40)
    texts = [
        "a" * 99,
        "a" * 100,
        "a" * 450,
        "ab" * 160,
        "\0" * 130,
        "é" * 70,
        shared_passage[:100],
    ]
    for seed in range(2, 70):
        source_text = rng.choice(texts)
        start = rng.randrange(len(source_text))
        parts = [
            generate_text(seed, 15, 30),
            source_text[start : start + rng.randrange(80, 220)],
            "ü",
        ]
        parts.append(shared_passage[: rng.choice([40, 99, 100, 101, 300])])
        texts.append("".join(rng.sample(parts, len(parts))))
    return texts + texts[20:23]


@settings(max_examples=200, deadline=None)
@given(
    text=st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 12]), min_size=1
    ),
    bucket_size=st.integers(1, 200),
    depth=st.sampled_from([8, 16, 40]),
)
def test_sorts_suffixes_and_computes_lcp(text, bucket_size, depth):
    text = b"".join(text)
    suffixes = [text[start : start + 45].ljust(45, b"\0") for start in range(len(text))]
    matrix = np.frombuffer(b"".join(suffixes), np.uint8).reshape(-1, 45)
    rank, lcp = deep_shallow_sort(matrix, np.arange(0, len(text), bucket_size), depth)

    actual = [(n // bucket_size, suffixes[n]) for n in np.argsort(rank)]
    assert actual == sorted(actual)
    assert np.minimum(lcp, 45).tolist() == [
        len(os.path.commonprefix([actual[n - 1][1], suffix])) if n % bucket_size else -1
        for n, (_, suffix) in enumerate(actual)
    ]


@pytest.mark.parametrize(("window", "bucket_size"), [(100, 4096), (100, 8), (7, 40)])
def test_removes_exactly_the_repeated_windows(spark, monkeypatch, window, bucket_size):
    monkeypatch.setattr(substring_dedup, "STRETCH_WINDOWS", 150)
    texts = make_overlapping_texts()
    result = with_repeats_removed(
        make_documents(spark, texts), window, bucket_size
    ).orderBy("doc_id")
    assert [
        (row.removed, row.kept) for row in result.collect()
    ] == reference_substring_dedup(texts, window)


def test_handles_edge_case_rows(spark):
    result = with_repeats_removed(make_edge_case_documents(spark, "removed", "kept"))
    for row in collect_edge_case_rows(result, "removed", "kept"):
        data = (row.text or "").encode()
        is_duplicate = (row.doc_id, row.text) == (7, generate_text(1, 60))
        assert (row.removed, row.kept) == (
            ([(0, len(data))], b"") if is_duplicate else ([], data)
        )
    assert with_repeats_removed(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("broadcast_up_to", ["10m", -1])
def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(
    spark, broadcast_up_to
):
    shared_text = generate_text(1, 40)
    null_id_text = generate_text(2, 40)
    passage = generate_text(3, 40)
    expected = 2 * [
        (1, shared_text, shared_text),
        (2, shared_text, ""),
        (None, shared_text, ""),
        (None, null_id_text, null_id_text),
        (None, passage, ""),
        (2, passage + passage, passage),
        (3, "short", "short"),
        (4, "short", "short"),
        (4, None, ""),
    ]
    docs = support.make_df(
        spark, [row[:2] for row in expected], "doc_id int, text string"
    )
    with support.settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to}
    ):
        rows = with_repeats_removed(docs.selectExpr("*", "null AS untyped")).collect()
    actual = [(row.doc_id, row.text, row.kept.decode()) for row in rows]
    assert support.to_multiset(actual) == support.to_multiset(expected)


def test_joins_do_not_shuffle_text_columns(spark, monkeypatch, capsys):
    def explain_and_store(df):
        df.explain("formatted")
        return stored(df)

    monkeypatch.setattr(substring_dedup, "stored", explain_and_store)
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with_repeats_removed(
            stored(make_documents(spark, make_overlapping_texts()))
        ).explain("formatted")
    exchange_pattern = r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\((\w+)"
    shuffles = re.findall(exchange_pattern, capsys.readouterr().out)
    text_shuffle_keys = [
        key for columns, key in shuffles if re.search("(bytes|text|document)#", columns)
    ]
    assert text_shuffle_keys == ["anchor"]
    assert spark.catalog.listTables(pattern="staged*") == []
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
