"""Tests of byte-pair encoding against a naive merge loop and the ``tokenizers`` package."""

import json
import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from mastbook.llm.batches import to_byte_arrays
from mastbook.llm.bpe import Codec, decode_token_ids, merge_symbols, with_tokens
from mastbook.llm.word_cache import WordCache, load_tokenizer, read_tokenizer
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_edge_case_rows,
)
from tests.support import make_df

EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u0301",
    "'s",
]
TEXTS = st.lists(
    st.text(st.characters(codec="utf-8"), max_size=6)
    | st.sampled_from([*EDGE_CASE_STRINGS, "ΟΔΟΣ", "İ"]),
    max_size=8,
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    definition = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return Codec(definition), load_tokenizer(definition)


@given(
    symbols=st.lists(st.integers(0, 2), max_size=30),
    pairs=st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6)), unique=True, max_size=20
    ),
)
def test_merge_symbols_matches_naive_lowest_rank_scan(symbols, pairs):
    merges = {pair: (rank, 3 + rank) for rank, pair in enumerate(pairs)}
    expected = list(symbols)
    while candidates := [
        (merges[p], i) for i, p in enumerate(pairwise(expected)) if p in merges
    ]:
        (_, merged_id), i = min(candidates)
        expected[i : i + 2] = [merged_id]
    assert merge_symbols(symbols, merges) == expected


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_and_decode_match_tokenizers_package(pair, texts):
    codec, tokenizer = pair
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts)).to_arrow()
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(expected, False)


def test_full_word_cache_respects_capacity_and_encodes_correctly():
    def encode_as_bytes(words):
        return to_byte_arrays(pa.array(words, pa.string()))

    cache = WordCache(encode_as_bytes, capacity=10)
    for start in range(100, 200, 5):
        text = " ".join(map(str, range(start, start + 8)))
        assert cache.encode(pa.array([text])).values.tolist() == [
            *map(ord, text.replace(" ", ""))
        ]
        assert len(cache) <= 10


def test_with_tokens_handles_edge_cases(spark):
    added_columns = ("token_ids", "n_tokens", "decoded")
    tokenizer = load_tokenizer(read_tokenizer())
    for row in collect_edge_case_rows(
        with_tokens(make_edge_case_documents(spark, *added_columns), decode=True),
        *added_columns,
    ):
        assert (
            row.token_ids
            == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            tokenizer.decode(row.token_ids),
        )
    assert with_tokens(make_documents(spark, [])).isEmpty()


def test_encodes_very_long_word(pair):
    codec, tokenizer = pair
    word = "abracadabra" * 10_000
    assert codec.encode(pa.array([word])).values.tolist() == tokenizer.encode(word).ids


def test_decode_skips_invalid_token_ids(spark):
    ids_df = make_df(
        spark, [([0, None, -4, 10**6, 256],), (None,), ([],)], "ids array<int>"
    )
    decoded = ids_df.select(decode_token_ids(spark, col("ids"))).collect()
    assert [text for (text,) in decoded] == ["! !</w>", "", ""]


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(read_tokenizer())
    config["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        with_tokens(make_documents(spark, []), str(tmp_path / "other.json"))
