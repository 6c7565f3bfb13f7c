"""Tests for report queries on the generated corpus against reference results or held-out labels."""

import struct
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from mastbook.llm import queries
from mastbook.llm.word_cache import load_tokenizer, read_tokenizer
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_pii import plain_spans
from tests.llm.test_substring_dedup import reference_substring_dedup


@pytest.fixture(scope="module")
def texts(sample):
    return (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def ids(texts):
    return [
        encoding.ids
        for encoding in load_tokenizer(read_tokenizer()).encode_batch(texts)
    ]


@pytest.fixture
def report(spark, sample, texts):
    def run_query(query):
        rows = sorted(query(spark, sample).collect())
        assert [row.doc_id for row in rows] == list(range(len(texts)))
        return rows

    return run_query


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(("query", "label"), [(queries.quality_scores, "quality")])
def test_held_out_accuracy(report, sample, query, label):
    rows = report(query)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    pairs = [(rows[label_row["doc_id"]], label_row[label]) for label_row in labels]
    is_correct = [row.predicted == expected for row, expected in pairs if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_flags_only_documents_containing_benchmark_items(report, sample, texts):
    items = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    expected = [any(item in text for item in items) for text in texts]
    assert [
        row.contaminated for row in report(queries.benchmark_contamination)
    ] == expected


def test_bpe_round_trip_digests_match_tokenizer(report, ids):
    decoded = load_tokenizer(read_tokenizer()).decode_batch(
        ids, skip_special_tokens=False
    )
    assert [row[1:] for row in report(queries.bpe_round_trip)] == [
        (len(token_ids), sha256_hex(" ".join(map(str, token_ids))), sha256_hex(text))
        for token_ids, text in zip(ids, decoded)
    ]


def test_token_file_export_reports_offsets_and_checksums(report, ids):
    ids_with_eos = [[*token_ids, queries.END_OF_DOCUMENT] for token_ids in ids]
    assert [row[1:] for row in report(queries.token_file_export)] == [
        (start, len(token_ids), crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)))
        for start, token_ids in zip(
            accumulate(map(len, ids_with_eos), initial=0), ids_with_eos
        )
    ]


def test_shard_sizes_are_balanced(report, texts):
    rows = report(queries.shard_assignment)
    sizes = Counter()
    for row, text in zip(rows, texts):
        assert (row.size, row.text_crc32) == (
            len(text.encode()) + 8,
            crc32(text.encode()),
        )
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(24))
    assert max(sizes.values()) - min(sizes.values()) <= max(row.size for row in rows)


def test_components_match_brute_force(report, texts):
    actual = [row.component_id for row in report(queries.near_duplicate_components)]
    assert actual == brute_force_components(texts, queries.NEAR_DUPLICATE_SIMILARITY)


def test_pii_spans_match_reference(report, texts):
    for row, spans in zip(report(queries.personal_data_spans), map(plain_spans, texts)):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (serialized, sha256_hex(serialized))
        assert row[1:5] == tuple(
            serialized.count(kind) for kind in ("email", "ip", "card", "phone")
        )


def test_repeated_passages_match_reference(report, texts):
    assert [row[2:] for row in report(queries.repeated_passages)] == [
        (
            sum(end - start for start, end in ranges),
            len(ranges),
            sha256(kept_bytes).hexdigest(),
        )
        for ranges, kept_bytes in reference_substring_dedup(texts, 100)
    ]
