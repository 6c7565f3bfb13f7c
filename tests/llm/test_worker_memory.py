"""Tests for Python worker memory usage: Arrow batch sizes and state cached between tasks."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest
from mastbook.llm.batches import SLICE_BYTES, Ragged, Words
from mastbook.llm.documents import (
    ARROW_BATCH_BYTES_CONF,
    prepare_workers,
    map_text_batches,
)
from mastbook.llm.word_cache import MAX_CACHED_WORD_LENGTH, WordCache
from tests.llm.corpus import make_documents, generate_text


def code_points(words):
    return Ragged.of(
        np.array(list(map(ord, "".join(words))), np.int32), list(map(len, words))
    )


@pytest.mark.parametrize("colliding", [False, True])
@pytest.mark.parametrize("capacity", [1, 50, 10_000])
def test_word_cache_encodes_correctly_and_respects_capacity(
    monkeypatch, capacity, colliding
):
    if colliding:
        monkeypatch.setattr(
            Words, "hashes", lambda words: np.ones(len(words.vocabulary), "u8")
        )
    cache = WordCache(code_points, capacity)
    for seed in range(20):
        texts = [
            "",
            f" {generate_text(seed, 30, 200)} é ",
            f"{'x' * 100} {generate_text(seed + 1, 9, 200)}",
        ]
        actual = [
            "".join(map(chr, ids)) for ids in cache.encode(pa.array(texts)).rows()
        ]
        assert actual == [text.replace(" ", "") for text in texts]
        assert len(cache) <= capacity


def test_short_words_are_encoded_once_and_long_words_are_not_cached():
    encoded_words = []
    long_word = "x" * (MAX_CACHED_WORD_LENGTH + 1)

    def encode_spy(words):
        encoded_words.extend(words)
        return code_points(words)

    cache = WordCache(encode_spy)
    for text in (f"{long_word} a b a", f"b c {long_word}", "c a"):
        cache.encode(pa.array([text]))
    assert sorted(encoded_words) == ["a", "b", "c", long_word, long_word]


def test_arrow_batch_size_is_capped_unless_set_in_session(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    spark.conf.set(ARROW_BATCH_BYTES_CONF, "12345")
    prepare_workers(spark)
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "12345"

    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    prepare_workers(spark)
    texts = spark.range(1_000, 2_000, numPartitions=1).selectExpr(
        "repeat(string(id), 2500)"
    )
    batches = texts.mapInArrow(get_batch_sizes, "size long").collect()
    assert len(batches) > 1 and max(batch.size for batch in batches) < 1.1 * SLICE_BYTES


def test_arrow_and_numpy_share_an_allocator_in_a_worker(spark):
    def get_allocator_name(texts):
        return [pa.array([pa.default_memory_pool().backend_name] * len(texts))]

    result = map_text_batches(
        make_documents(spark, ["a"]), get_allocator_name, "allocator string"
    )
    assert result.first().allocator == "system"
