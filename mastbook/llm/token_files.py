"""Read and write tokenized training data as Arrow stream files of fixed-length sequences.

Documents are tokenized, terminated with an end-of-document token, concatenated in ``doc_id`` order
and packed into sequences. Each task writes one uncompressed stream file with these columns:

- ``input_ids``: a fixed-size list of token ids, 16-bit if the vocabulary fits, otherwise 32-bit;
- ``attention_mask``: a fixed-size list of bits, false only for the padding at the end of the file;
- ``doc_ids``, ``doc_ends``: the documents that end in the sequence and their end offsets.

No document spans two files. The Parquet table ``manifest`` lists the files in order and is
published last. Each task attempt writes to a unique file name, so orphaned files from a lost
executor never appear in the manifest.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mastbook.llm.batches import Ragged, slice_by_bytes
from mastbook.llm.documents import prepare_workers, stored, text_or_empty
from mastbook.llm.word_cache import (
    WordCache,
    drops_whitespace,
    load_tokenizer,
    read_tokenizer,
)
from mastbook.llm.worker_cache import kept_by_worker
from mastbook.operators.frames import get_shuffle_partitions
from mastbook.storage.files import (
    make_folder,
    resolve,
    save_table,
    generate_unique_name,
)
from mastbook.storage.scratch import drop_staged_tables

MANIFEST = "manifest"
TOKENS_PER_BATCH = 1 << 19
WORDS_PER_CALL = 512
DOCUMENT_FIELDS = ("doc_id", "start", "n_tokens", "ids_crc32")


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str | None = None,
    sequence_length: int = 2048,
) -> DataFrame:
    """Write token files to ``folder`` and return the manifest: ``file``, ``start``, ``n_tokens``.

    The folder must be writable by PyArrow on the executors. Null or empty texts produce only
    ``end_id``, and long texts span as many sequences as needed. Every row is written: null ids sort
    first, and rows with the same id are ordered by text. Other columns are ignored. Empty input
    produces an empty manifest. Rerunning overwrites the manifest but does not delete earlier files.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError(
            "sequence_length must be positive, and end_id can't be negative"
        )
    spark = docs.sparkSession
    prepare_workers(spark)
    make_folder(spark, folder)
    folder_uri = _resolve_uri(spark, folder)
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    max_token_id = max(end_id, *load_tokenizer(definition.value).get_vocab().values())
    id_type = np.uint16 if max_token_id < 1 << 16 else np.uint32

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_batches(
            batches, _get_encoder(definition.value), end_id, id_type
        )
        sequences = _pack_sequences(encoded, sequence_length, id_type)
        if (first_batch := next(sequences, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"{generate_unique_name(f'tokens-{partition_id:06}')}.arrows"
        n_tokens = 0
        file_system, path = FileSystem.from_uri(f"{folder_uri}/{file_name}")
        with file_system.open_output_stream(path) as sink:
            with pa.ipc.new_stream(sink, first_batch.schema) as writer:
                for batch in chain([first_batch], sequences):
                    writer.write_batch(batch)
                    n_tokens += batch["attention_mask"].flatten().true_count
        yield pa.record_batch(
            {"part": [partition_id], "file": [file_name], "n_tokens": [n_tokens]}
        )

    sorted_docs = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_docs = sorted_docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    files = stored(
        sorted_docs.mapInArrow(write_partition, "part long, file string, n_tokens long")
    )
    # An unpartitioned window is safe here: there is only one row per task.
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    entries = files.select("file", start.alias("start"), "n_tokens")
    manifest = save_table(entries, f"{folder}/{MANIFEST}")
    drop_staged_tables(files)
    return manifest


def read_documents(
    spark: SparkSession, folder: str, with_ids: bool = False
) -> DataFrame:
    """Read the token files into one row per document, with ``doc_id``, ``start`` and ``n_tokens``.

    ``start`` is the global token offset, excluding padding. ``ids_crc32`` is the checksum of the
    token ids as little-endian 32-bit integers. Set ``with_ids`` to include them as ``token_ids``.
    """
    prepare_workers(spark)
    folder_uri = _resolve_uri(spark, folder)

    def read_partition(
        manifest_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(
            batch.to_pylist() for batch in manifest_batches
        ):
            file_system, path = FileSystem.from_uri(f"{folder_uri}/{entry['file']}")
            start = entry["start"]
            with file_system.open_input_stream(path) as source:
                for doc_ids, ids in _unpack_documents(pa.ipc.open_stream(source)):
                    checksums = pa.array(map(crc32, ids.rows()), pa.int64())
                    arrays = [doc_ids, start + ids.offsets[:-1], ids.lengths, checksums]
                    columns = dict(zip(DOCUMENT_FIELDS, arrays))
                    if with_ids:
                        columns["token_ids"] = ids.to_arrow().cast(pa.list_(pa.int64()))
                    yield pa.record_batch(columns)
                    start += len(ids.values)

    schema = ", ".join(f"{name} long" for name in DOCUMENT_FIELDS)
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    return manifest.repartition(get_shuffle_partitions(manifest)).mapInArrow(
        read_partition, schema + (", token_ids array<long>" if with_ids else "")
    )


class SequenceFile:
    """Memory-mapped, random-access reader for a token file on a trainer's local disk.

    Opening the file reads only the batch headers. All batches except the last have the same row
    count, so a sequence is located by dividing its index by the batch size.
    """

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._length = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        batch_index, row = divmod(range(self._length)[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI so PyArrow uses the same file system as Spark."""
    file_system, location = resolve(spark, folder)
    return file_system.makeQualified(location).toUri().toASCIIString().rstrip("/")


@kept_by_worker
def _get_encoder(definition: str) -> Callable[[pa.Array], Ragged]:
    """Return an encoder, cached per Python worker so its word cache is reused across tasks."""
    tokenizer = load_tokenizer(definition)
    encode = partial(tokenizer.encode, add_special_tokens=False)

    def encode_words(words: list[str]) -> Ragged:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = words[start : start + WORDS_PER_CALL]
            encoding = encode(chunk, is_pretokenized=True)
            ids += encoding.ids
            word_ids = np.array(encoding.word_ids, np.int64)
            lengths[start : start + len(chunk)] = np.bincount(
                word_ids, minlength=len(chunk)
            )
        return Ragged.of(np.array(ids, np.int32), lengths)

    def encode_texts(texts: pa.Array) -> Ragged:
        rows = [np.array(encode(text).ids, np.int32) for text in texts.to_pylist()]
        return Ragged.of(np.concatenate(rows), list(map(len, rows)))

    return (
        WordCache(encode_words).encode if drops_whitespace(tokenizer) else encode_texts
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encode: Callable, end_id: int, id_type: type
) -> Iterator[tuple[pa.Array, Ragged]]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            ids = encode(batch["text"][chunk])
            terminated_ids = np.insert(
                ids.values.astype(id_type), ids.offsets[1:], end_id
            )
            yield batch["doc_id"][chunk], Ragged.of(terminated_ids, ids.lengths + 1)


def _pack_sequences(
    encoded: Iterable[tuple[pa.Array, Ragged]], length: int, id_type: type
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of documents into equal-sized sequence batches; the last may be smaller."""
    capacity = length * max(1, TOKENS_PER_BATCH // length)
    tokens = np.zeros(0, id_type)
    ends = np.zeros(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch_doc_ids, ids in encoded:
        ends = np.concatenate([ends, len(tokens) + ids.offsets[1:]])
        tokens = np.concatenate([tokens, ids.values])
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        while len(tokens) >= capacity:
            n_docs = np.searchsorted(ends, capacity, "right")
            yield _build_record_batch(
                tokens[:capacity], ends[:n_docs], doc_ids[:n_docs], length
            )
            tokens = tokens[capacity:]
            ends = ends[n_docs:] - capacity
            doc_ids = doc_ids[n_docs:]
    if len(tokens):
        yield _build_record_batch(tokens, ends, doc_ids, length)


def _build_record_batch(
    tokens: np.ndarray, ends: np.ndarray, doc_ids: pa.Array, length: int
) -> pa.RecordBatch:
    padded = np.pad(tokens, (0, -len(tokens) % length))
    mask = np.arange(len(padded)) < len(tokens)
    offsets = np.searchsorted(
        ends, np.arange(0, len(padded) + 1, length), "right"
    ).astype(np.int32)
    relative_ends = ((ends - 1) % length + 1).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(offsets, relative_ends),
        }
    )


def _unpack_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield the documents ending in each batch, including tokens buffered from earlier batches."""
    pending = []
    for batch in batches:
        tokens = batch["input_ids"].flatten().to_numpy()
        rows = batch["doc_ends"].value_parent_indices().to_numpy()
        ends = (
            rows * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        if len(ends):
            ids = np.concatenate([*pending, tokens[: ends[-1]]], dtype="<u4")
            offsets = np.concatenate([[0], ends + sum(map(len, pending))])
            yield batch["doc_ids"].flatten(), Ragged(ids, offsets)
            pending, tokens = [], tokens[ends[-1] :]
        pending.append(tokens)
