"""A quality classifier based on supervised subword embeddings.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Each word and each
of its character n-grams is hashed to a learned embedding. A document is represented by the mean of
its embeddings and an end-of-text embedding, and a softmax layer classifies that mean. Case and
punctuation are preserved because they are strong quality signals. So is repetition, which a bag of
words cannot capture: each repeated word bigram therefore adds an embedding for the distance to its
previous occurrence in the document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from mastbook.llm.batches import (
    Ragged,
    Words,
    to_byte_arrays,
    pad_words,
    splitmix64,
    slice_by_bytes,
)
from mastbook.llm.documents import stored, map_text_batches
from mastbook.llm.training import sample_labelled_docs
from mastbook.storage.scratch import drop_staged_tables

NGRAM_LENGTHS = (3, 4, 5)
# Bucket 0 is end-of-text, bucket b is a bigram repeated within 2**b words, and the rest are hashed.
END_OF_TEXT = 0
FIRST_HASH_BUCKET = 32

# A document's bucket ids, and the weight of each in its mean embedding.
FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters. The sample is capped by example count and bytes."""

    max_examples: int = 4_000
    max_bytes: int = 16 << 20
    buckets: int = 1 << 18
    dimensions: int = 16
    epochs: int = 6
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and an output layer with columns for low and high quality."""

    embeddings: np.ndarray
    output: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Whole documents are sampled by a hash of their id until the example or byte limit is reached.
    Null labels are ignored. With no training examples, the model scores every text 0.5.
    """
    sampled = stored(sample_labelled_docs(docs, labels, "quality", config.max_examples))
    sizes = sampled.select("draw", octet_length("text").alias("size"))
    # The unpartitioned window only processes the sizes of at most max_examples rows.
    within_budget = (
        sizes.where(col("size") <= config.max_bytes)
        .withColumn("so_far", F.sum("size").over(Window.orderBy("draw")))
        .where(col("so_far") <= config.max_bytes)
    )
    examples = (
        sampled.join(broadcast(within_budget), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    drop_staged_tables(sampled)
    bags = _build_feature_bags(examples["text"].combine_chunks(), config.buckets)
    return _fit_sgd(bags, examples["label"].to_numpy(), config)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, the probability that a text is high quality.

    The score depends only on the full text, so identical texts get identical scores. A text that is
    null or has no words is scored on the end-of-text marker alone, like a very short text. Each row
    is returned once with its other columns unchanged; an existing ``quality`` column is replaced.
    """
    # Averaging and the output layer commute, so executors need only each bucket's two logits.
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(
        (model.embeddings @ model.output).T.copy()
    )

    def score_batch(texts: pa.Array) -> list:
        words = Words.of(texts)
        subwords = _hash_subwords(words, broadcast_logits.value.shape[1])
        repeats = _hash_repeated_bigrams(words)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return words.codes.sums(word_values[words.codes.values])

        logit_sums = [
            sum_per_text(subwords.sums(logits[subwords.values]))
            + repeats.sums(logits[repeats.values])
            + logits[END_OF_TEXT]
            for logits in broadcast_logits.value
        ]
        n_features = sum_per_text(subwords.lengths) + repeats.lengths + 1
        return [_softmax(np.array(logit_sums) / n_features)[1]]

    return map_text_batches(docs, score_batch, "quality double")


def _hash_subwords(words: Words, n_buckets: int) -> Ragged:
    """Return each vocabulary word's bucket ids: the whole word first, then its character n-grams."""
    padded_words = pad_words(words.vocabulary, " ", " ")
    utf32_bytes = (
        to_byte_arrays(padded_words).values.tobytes().decode().encode("utf-32-le")
    )
    chars = Ragged.of(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(padded_words).to_numpy()
    )
    n_chars = len(chars.values)
    max_length = max(NGRAM_LENGTHS)
    padded_chars = np.pad(chars.values, (0, max_length))
    remaining_chars = np.repeat(chars.lengths, chars.lengths) - chars.places()

    hashes = np.zeros((n_chars, 1 + len(NGRAM_LENGTHS)), np.uint64)
    is_valid = remaining_chars[:, None] >= np.array(
        [np.iinfo(np.int64).max, *NGRAM_LENGTHS]
    )
    hashes[chars.offsets[:-1], 0], is_valid[chars.offsets[:-1], 0] = (
        words.hashes(),
        True,
    )
    ngram_hashes = np.ones(n_chars, np.uint64)
    for length in range(1, max_length + 1):
        ngram_hashes = (
            ngram_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded_chars[length - 1 :][:n_chars]
        )
        if length in NGRAM_LENGTHS:
            hashes[:, 1 + NGRAM_LENGTHS.index(length)] = splitmix64(ngram_hashes)
    lengths = 1 + sum(
        np.maximum(chars.lengths - length + 1, 0) for length in NGRAM_LENGTHS
    )
    bucket_offsets = (
        hashes[is_valid] % np.uint64(n_buckets - FIRST_HASH_BUCKET)
    ).astype(np.int32)
    return Ragged.of(FIRST_HASH_BUCKET + bucket_offsets, lengths)


def _hash_repeated_bigrams(words: Words) -> Ragged:
    """Return the distance bucket of every repeated bigram in each text."""
    codes = words.codes.values.astype(np.int64)
    positions = words.codes.places()
    bigrams = np.roll(codes, 1) * len(words.vocabulary) + codes
    order = np.argsort(bigrams, kind="stable")
    distances = np.zeros(len(codes), np.int64)
    distances[order[1:]] = np.diff(order) * (np.diff(bigrams[order]) == 0)
    repeat_indices = np.flatnonzero((distances > 0) & (distances < positions))
    bit_lengths = np.frexp(distances[repeat_indices])[1]
    return Ragged(bit_lengths, np.searchsorted(repeat_indices, words.codes.offsets))


def _build_feature_bags(texts: pa.Array, n_buckets: int) -> list[FeatureBag]:
    bags = []
    for batch_slice in slice_by_bytes(texts, 1 << 19):
        words = Words.of(texts[batch_slice])
        subwords = words.codes.expand(_hash_subwords(words, n_buckets))
        for features in zip(subwords.rows(), _hash_repeated_bigrams(words).rows()):
            all_features = np.concatenate([*features, [END_OF_TEXT]], dtype=np.int32)
            bucket_ids, counts = np.unique(all_features, return_counts=True)
            bags.append((bucket_ids, (counts / counts.sum()).astype(np.float32)))
    return bags


def _fit_sgd(
    bags: list[FeatureBag], labels: np.ndarray, config: TrainingConfig
) -> QualityModel:
    """Minimise cross-entropy with SGD, decaying the learning rate linearly to zero.

    The embedding update is divided by the bag's squared norm, so the mean embedding moves equally
    far for short and long documents. Otherwise long documents would barely affect training.
    """
    rng = np.random.default_rng(config.seed)
    shape = (config.buckets, config.dimensions)
    embeddings = (2 * rng.random(shape, np.float32) - 1) / np.float32(config.dimensions)
    output = np.zeros((config.dimensions, 2), np.float32)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(config.epochs)])
    lr_schedule = np.linspace(
        config.learning_rate, 0, len(order), endpoint=False, dtype=np.float32
    )
    for example_index, lr in zip(order, lr_schedule):
        bucket_ids, weights = bags[example_index]
        vectors = embeddings.take(bucket_ids, axis=0)
        mean_embedding = weights @ vectors
        error = _softmax(mean_embedding @ output)
        error[labels[example_index]] -= 1
        embeddings[bucket_ids] = vectors - np.outer(
            weights, lr * (output @ error) / (weights @ weights)
        )
        output -= lr * np.outer(mean_embedding, error)
    return QualityModel(embeddings, output)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax along the first axis."""
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
