"""Tests for token file round trips, layout, and random access."""

import struct
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from mastbook.llm import token_files
from mastbook.llm.batches import Ragged
from mastbook.llm.token_files import SequenceFile, read_documents, write_token_files
from mastbook.llm.word_cache import load_tokenizer, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

EOS_TOKEN_ID = 2


def encode_texts(texts, end_id=EOS_TOKEN_ID):
    encodings = load_tokenizer(read_tokenizer()).encode_batch(
        [text or "" for text in texts]
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@pytest.mark.parametrize("end_id", [EOS_TOKEN_ID, 70_000])
def test_edge_case_rows_round_trip_in_order_with_offsets(spark, tmp_path, end_id):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        make_edge_case_documents(spark, "n_tokens"),
        output_dir,
        end_id,
        sequence_length=16,
    )
    rows = read_documents(spark, output_dir, with_ids=True).orderBy("start").collect()

    expected_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    ids = encode_texts([text for _, text in expected_rows], end_id)
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in expected_rows]
    assert [row.token_ids for row in rows] == ids
    assert [row.start + row.n_tokens for row in rows] == list(accumulate(map(len, ids)))
    assert [row.ids_crc32 for row in rows] == [
        crc32(struct.pack(f"<{len(i)}I", *i)) for i in ids
    ]


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write_token_files(
        make_documents(spark, []), str(tmp_path), EOS_TOKEN_ID
    ).isEmpty()
    assert read_documents(spark, str(tmp_path)).isEmpty()


def test_sequences_are_zero_copy_and_masks_exclude_padding(spark, tmp_path):
    texts = [generate_text(seed, 40) + " ## <|endoftext|>" for seed in range(30)]
    manifest = write_token_files(
        make_documents(spark, texts), str(tmp_path), EOS_TOKEN_ID, sequence_length=64
    )
    filenames = [entry.file for entry in manifest.orderBy("start").collect()]
    actual_ids = []
    for filename in filenames:
        allocated_before = pa.total_allocated_bytes()
        sequences = list(SequenceFile(str(tmp_path / filename)))
        assert pa.total_allocated_bytes() <= allocated_before
        for ids, mask in sequences:
            assert len(ids) == len(mask) == 64 and not ids.flags.owndata
            actual_ids += ids[np.asarray(mask)].tolist()
    assert actual_ids == [token for ids in encode_texts(texts) for token in ids]


def test_documents_can_span_batches_and_end_on_batch_boundaries(monkeypatch):
    monkeypatch.setattr(token_files, "TOKENS_PER_BATCH", 8)
    lengths = [8, 1, 3, 28, 1, 7, 2]
    ids = Ragged.of(np.arange(sum(lengths), dtype=np.uint16), lengths)
    batches = list(
        token_files._pack_sequences([(pa.array(range(7)), ids)], 4, np.uint16)
    )
    assert [len(batch) for batch in batches] == [2] * 6 + [1]
    unpacked = [
        row.tolist()
        for _, token_ids in token_files._unpack_documents(batches)
        for row in token_ids.rows()
    ]
    assert unpacked == [row.tolist() for row in ids.rows()]


def test_reads_only_files_from_latest_completed_run(spark, tmp_path):
    write_token_files(
        make_documents(spark, ["old", "texts"]), str(tmp_path), EOS_TOKEN_ID
    )
    (tmp_path / "tokens-000000-abandoned.arrows").write_bytes(
        b"made-up rest of a lost task"
    )
    write_token_files(make_documents(spark, ["new"]), str(tmp_path), EOS_TOKEN_ID)
    rows = read_documents(spark, str(tmp_path), with_ids=True).collect()
    assert [row.token_ids for row in rows] == encode_texts(["new"])
