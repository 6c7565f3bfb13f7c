"""Preprocessing pipeline that converts raw documents into token ids for training.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory that
contains the labels and the benchmark. All stages except the last preserve the input columns. Null
text is treated as empty, nulls in other columns are passed through, extra columns are allowed, and
empty input produces empty output. Duplicate rows are removed by the second stage.

This module belongs to ``mastbook.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from mastbook.llm.bpe import with_tokens
from mastbook.llm.decontamination import drop_contaminated
from mastbook.llm.documents import read_table, stored
from mastbook.llm.jaccard import drop_near_duplicates
from mastbook.llm.pii import redact_pii
from mastbook.llm.queries import read_training_labels
from mastbook.llm.shingles import Similarity
from mastbook.llm.toxicity import drop_toxic, train_toxicity
from mastbook.storage.scratch import drop_staged_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled corpus. Empty texts are kept."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster.

    Documents are linked by identical text or at least 80% Jaccard similarity on 5-word shingles.
    """
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text is not null."""
    return redact_pii(docs).withColumn("n_chars", coalesce(length("text"), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-tripped ``decoded`` text."""
    return with_tokens(docs, decode=True).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = stored(stage(spark, docs, sf_dir))
        drop_staged_tables(previous_docs)
    return docs
