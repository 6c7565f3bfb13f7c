"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Merging is implemented here with a priority queue over a doubly linked list of symbols.
Normalisation and pre-tokenization are delegated to the ``tokenizers`` package, as configured by the
tokenizer file, so that token ids match that package for every Unicode character.
"""

import json
import re
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from mastbook.llm.batches import Ragged
from mastbook.llm.documents import prepare_workers, map_text_batches
from mastbook.llm.word_cache import (
    MAX_CACHED_WORD_LENGTH,
    WordCache,
    drops_whitespace,
    load_tokenizer,
    read_tokenizer,
)
from mastbook.llm.worker_cache import kept_by_worker

# Each worker holds both caches in addition to the merge table. Piece cache entries are Python
# objects, so they use far more memory.
WORD_CACHE_SIZE = 500_000
PIECE_CACHE_SIZE = 10_000
TOMBSTONE = -1
UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)

Merges = Mapping[tuple[int, int], tuple[int, int]]


def with_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, decode: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, plus the ``decoded`` text if ``decode`` is set.

    ``tokenizer_path`` points to a BPE tokenizer's JSON file. Special tokens are not inserted, but
    any that appear in the text are mapped to their ids. Null and empty texts produce no tokens.
    Encoding an n-byte word takes O(n log n) time, and equal-rank merges are applied left to right.
    Every input row is returned once. Existing columns with the same names as the results are
    overwritten; all others are unchanged.
    """
    definition = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> list:
        codec = _get_codec(definition.value)
        ids = codec.encode(texts)
        return [
            ids.to_arrow(),
            ids.lengths,
            *([codec.decode(ids.to_arrow())] if decode else []),
        ]

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded string" if decode else ""
    )
    return map_text_batches(docs, encode, schema)


def decode_token_ids(
    spark: SparkSession, ids: Column, tokenizer_path: str | None = None
) -> Column:
    """Decode token ids to text, skipping null and unknown ids. A null array is treated as empty."""
    definition = _broadcast_tokenizer(spark, tokenizer_path)

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return _get_codec(definition.value).decode(batch)

    return decode(ids)


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges, given as ``(left, right): (rank, result)``, lowest rank first.

    Symbols stay at their original indices, and a doubly linked list skips the deleted ones. The
    heap uses lazy deletion: entries invalidated by a merge are detected and skipped when popped.
    """
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(merges.get, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    # The trailing sentinel is also at index -1, so it terminates the linked list at both ends.
    symbols = [*symbols, TOMBSTONE]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    while heap:
        merge, pos = heappop(heap)
        successor = next_pos[pos]
        if merges.get((symbols[pos], symbols[successor])) != merge:
            continue
        symbols[pos] = merged_id = merge[1]
        symbols[successor] = TOMBSTONE
        left, right = prev_pos[pos], next_pos[successor]
        next_pos[pos], prev_pos[right] = right, pos
        if merge := merges.get((symbols[left], merged_id)):
            heappush(heap, (merge, left))
        if merge := merges.get((merged_id, symbols[right])):
            heappush(heap, (merge, pos))
    return [symbol for symbol in symbols if symbol != TOMBSTONE]


class Codec:
    """BPE encoder and decoder built from a tokenizer file's vocabulary and merges."""

    def __init__(self, definition: str):
        config = _validate_tokenizer(json.loads(definition))
        model = config["model"]
        tokenizer = load_tokenizer(definition)
        self._ids = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        id_to_token = {
            token_id: token for token, token_id in {**vocab, **self._special}.items()
        }
        self._strings = pa.array(
            [id_to_token.get(i, "") for i in range(max(id_to_token) + 1)]
        )
        self._cached_piece = lru_cache(PIECE_CACHE_SIZE)(self._encode_piece)
        use_word_cache = drops_whitespace(tokenizer)
        self._words = (
            WordCache(self._encode_each, WORD_CACHE_SIZE) if use_word_cache else None
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as a row of token ids."""
        return (
            self._words.encode(texts)
            if self._words
            else self._encode_each(texts.to_pylist())
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode ids with the tokenizer's decoder, or join tokens with spaces if it has none."""
        flat_ids = ids.flatten().fill_null(TOMBSTONE).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._strings))
        offsets = Ragged.of(
            flat_ids, ids.value_lengths().fill_null(0).to_numpy()
        ).offsets
        offsets -= np.searchsorted(np.flatnonzero(~is_valid), offsets)
        tokens = pa.LargeListArray.from_arrays(
            offsets, self._strings.take(flat_ids[is_valid])
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in tokens], pa.string()
        )

    def _encode_each(self, texts: list[str]) -> Ragged:
        rows = list(map(self._encode_text, texts))
        return Ragged.of(
            np.fromiter(chain.from_iterable(rows), np.int32), list(map(len, rows))
        )

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for segment in self._around_special.split(text):
            if segment in self._special:
                ids.append(self._special[segment])
                continue
            if self._normalizer is not None:
                segment = self._normalizer.normalize_str(segment)
            for piece, _ in self._splitter.pre_tokenize_str(segment):
                is_cacheable = len(piece) <= MAX_CACHED_WORD_LENGTH
                ids += (
                    self._cached_piece(piece)
                    if is_cacheable
                    else self._encode_piece(piece)
                )
        return ids

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        char_ids = map(self._ids.get, [*piece[:-1], piece[-1:] + self._word_end])
        symbols = [symbol for symbol in char_ids if symbol is not None]
        return tuple(merge_symbols(symbols, self._merges))


@kept_by_worker
def _get_codec(definition: str) -> Codec:
    """Return the codec, cached per Python worker so that its word cache is reused across tasks."""
    return Codec(definition)


def _broadcast_tokenizer(spark: SparkSession, tokenizer_path: str | None):
    definition = read_tokenizer(tokenizer_path)
    _validate_tokenizer(json.loads(definition))
    prepare_workers(spark)
    return spark.sparkContext.broadcast(definition)


def _validate_tokenizer(config: dict) -> dict:
    """Return the config, or raise ``ValueError`` if its token ids rely on unsupported features."""
    model = config["model"]
    if "merges" not in model or not config.get("pre_tokenizer"):
        raise ValueError("the tokenizer must be a BPE model with a pre-tokenizer")
    unsupported = [option for option in UNSUPPORTED_OPTIONS if model.get(option)] + [
        option
        for option in ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[option] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
    return config
