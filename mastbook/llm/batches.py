"""Vectorised helpers for the Arrow batches that a task sees."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 << 20


class Ragged(NamedTuple):
    """Rows of different lengths. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Cut ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each value, the number of its row."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def places(self) -> np.ndarray:
        """For each value, its place within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        """The rows one by one, as views."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Add up, row by row, one amount per value. A row's sum doesn't depend on other rows."""
        return np.bincount(self.owners(), amounts, len(self.offsets) - 1).astype(float)

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value by the whole row of ``table`` that it numbers."""
        lengths = table.lengths[self.values]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        picks = np.repeat(table.offsets[self.values] - ends[:-1], lengths)
        picks += np.arange(len(picks))
        return Ragged(table.values[picks], ends[self.offsets])

    def to_arrow(self) -> pa.Array:
        """The rows as an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


class Words(NamedTuple):
    """Texts as rows of codes into their distinct words, so that work on a word is done once."""

    vocabulary: pa.Array
    codes: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts at runs of ASCII white space."""
        pieces = pc.ascii_split_whitespace(texts)
        coded = pieces.flatten().dictionary_encode()
        return cls._without_blanks(
            coded.dictionary, coded.indices.to_numpy(), pieces.offsets
        )

    def respelled(self, spellings: pa.Array) -> "Words":
        """Give each word of the vocabulary a new spelling. Words that become empty go."""
        coded = spellings.dictionary_encode()
        codes = coded.indices.to_numpy()[self.codes.values]
        return self._without_blanks(coded.dictionary, codes, self.codes.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word of the vocabulary."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    @classmethod
    def _without_blanks(
        cls, vocabulary: pa.Array, codes: np.ndarray, offsets
    ) -> "Words":
        offsets = np.asarray(offsets, np.int64)
        blanks = np.flatnonzero(codes == vocabulary.index("").as_py())
        kept = Ragged(
            np.delete(codes, blanks), offsets - np.searchsorted(blanks, offsets)
        )
        return cls(vocabulary, kept)


def to_byte_arrays(strings: pa.Array) -> Ragged:
    """The bytes of each value of a string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def pad_words(words: pa.Array, before: str, after: str) -> pa.Array:
    """Each word between two marks."""
    return pc.binary_join_element_wise(before, words.cast(pa.string()), after, "")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit integers that spreads every input bit (SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of rows with equal values in all columns begins."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``size`` bytes, to bound working memory."""
    starts = find_run_starts(to_byte_arrays(texts).offsets[:-1] // size).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by integer keys, so that no group spans two of them."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        starts = find_run_starts(*(held[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield held[: starts[-1]]
            held = held[starts[-1] :]
    if held is not None and len(held):
        yield held
