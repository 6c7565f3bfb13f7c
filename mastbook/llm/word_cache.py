"""Word-level tokenization cache that avoids re-encoding frequent words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mastbook.llm.batches import Ragged, Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
WHITESPACE = " \t\n\v\f\r"
WORD_CACHE_SIZE = 1_000_000
MAX_CACHED_WORD_LENGTH = 48

EncodeFn = Callable[[list[str]], Ragged]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the word BPE in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, regardless of its definition."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace acts only as a delimiter, so texts can be encoded word by word."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_text = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    words = ["of", "the", "1", "2", ",", ".", "end"]
    expected_ids = [token for word in words for token in encode(word)]
    return all(
        space not in added_text
        and encode(space + space.join(words) + space) == expected_ids
        for space in WHITESPACE
    )


class WordCache:
    """Bounded cache of token ids by word that evicts the newest half when full.

    Older entries are more valuable because frequent words tend to appear early. The cache persists
    in a Python worker across jobs, so it uses flat arrays rather than one object per word. Words
    are looked up by hash and verified by string comparison.
    """

    def __init__(self, encode: EncodeFn, capacity: int = WORD_CACHE_SIZE):
        self._encode = encode
        self._capacity = capacity
        # One row per word in insertion order. Row 0 is an empty-word sentinel for failed lookups.
        self._words = pa.array([""])
        self._ids = Ragged.of(np.zeros(0, np.int32), [0])
        # Lookup index: word hashes in ascending order and their corresponding rows.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def __len__(self) -> int:
        return len(self._words)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text as 32-bit integers."""
        words = Words.of(texts)
        vocabulary = words.vocabulary.cast(pa.string())
        hashes = words.hashes()
        rows = self._rows[np.searchsorted(self._hashes, hashes)]
        is_miss = np.asarray(pc.not_equal(self._words.take(rows), vocabulary))
        is_short = pc.utf8_length(vocabulary).to_numpy() <= MAX_CACHED_WORD_LENGTH
        # Append long words last so they can be evicted as soon as this batch is encoded.
        cacheable = np.flatnonzero(is_miss & is_short)
        transient = np.flatnonzero(is_miss & ~is_short)
        misses = np.concatenate([cacheable, transient])
        new_size = len(self) + len(cacheable)
        rows[misses] = self._learn(vocabulary.take(misses), hashes[misses])
        ids = words.codes._replace(values=rows[words.codes.values]).expand(self._ids)
        self._keep_oldest(
            new_size if new_size <= self._capacity else 1 + self._capacity // 2
        )
        return ids

    def _learn(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Encode words, append them to the cache and return their row indices."""
        ids = self._encode(words.to_pylist())
        rows = len(self) + np.arange(len(words))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = Ragged(
            np.concatenate([self._ids.values, ids.values.astype(np.int32)]),
            np.concatenate(
                [self._ids.offsets, self._ids.offsets[-1] + ids.offsets[1:]]
            ),
        )
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._rows = np.insert(self._rows, positions, rows[order])
        return rows

    def _keep_oldest(self, count: int) -> None:
        if count < len(self):
            keep_mask = self._rows < count
            offsets = self._ids.offsets[: count + 1]
            self._words = self._words[:count]
            self._ids = Ragged(self._ids.values[: offsets[-1]], offsets)
            self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]
