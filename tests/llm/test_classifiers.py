"""Tests for the toxicity and quality classifiers. All toxic and low-quality text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from mastbook.llm.quality import (
    TrainingConfig,
    _build_feature_bags,
    _softmax,
    train_quality_model,
    with_quality,
)
from mastbook.llm.training import is_held_out, sample_labelled_docs
from tests.llm.corpus import make_documents, generate_text
from tests.support import to_multiset, make_df

LABEL_SCHEMA = "doc_id long, toxic int, quality int"
SMALL_TRAINING_CONFIG = TrainingConfig(buckets=1 << 14)


def make_toxic_text(seed, suffixes=("ish", "er", "ling", "head", "oid", "y")):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(80), "grumb" + rng.choice(suffixes))
    return " ".join(words)


def make_low_quality_text(seed):
    words = generate_text(seed, 40).split()
    return " ".join(
        f"{word} " * 6 if seed % 2 else f"{word.upper()}!!" for word in words
    )


def example(seed):
    kind = seed % 7
    text = (
        make_toxic_text(seed)
        if kind == 0
        else make_low_quality_text(seed) if kind == 1 else generate_text(seed, 80)
    )
    return text, int(kind == 0), int(kind != 1)


@pytest.fixture(scope="module")
def corpus(spark):
    examples = [example(seed) for seed in range(700)]
    labels = make_df(
        spark,
        [(doc_id, *flags) for doc_id, (_, *flags) in enumerate(examples)],
        LABEL_SCHEMA,
    )
    return make_documents(spark, [text for text, *_ in examples]), labels


@pytest.fixture(scope="module")
def quality(corpus):
    return train_quality_model(
        corpus[0], corpus[1].where(~is_held_out()), SMALL_TRAINING_CONFIG
    )


def test_sample_respects_limit_and_has_one_row_per_valid_id(spark):
    rows = [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")]
    docs = make_df(spark, rows, "doc_id long, text string")
    labels = make_df(
        spark,
        [(1, 0, 0), (1, 1, 0), (2, 0, 0), (3, None, 0), (None, 1, 0)],
        LABEL_SCHEMA,
    )
    assert to_multiset(
        sample_labelled_docs(docs, labels, "toxic", 9).drop("draw")
    ) == to_multiset([("a", 1), ("", 0)])
    assert sample_labelled_docs(docs, labels, "toxic", 1).count() == 1


def test_quality_model_classifies_held_out_documents(corpus, quality):
    scored = with_quality(corpus[0].where(is_held_out()), quality).collect()
    assert all((row.quality >= 0.3) == example(row.doc_id)[2] for row in scored)


def test_quality_score_is_softmax_of_averaged_embeddings(spark, quality):
    texts = ["", "é é é é", make_low_quality_text(1), generate_text(2, 50)]
    expected = [
        _softmax(weights @ quality.embeddings[indices] @ quality.output)[1]
        for indices, weights in _build_feature_bags(
            pa.array(texts), SMALL_TRAINING_CONFIG.buckets
        )
    ]
    scored = (
        with_quality(make_documents(spark, texts), quality).orderBy("doc_id").collect()
    )
    assert [row.quality for row in scored] == pytest.approx(expected, abs=1e-5)
