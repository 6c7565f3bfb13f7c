"""Queries that apply an operator to a corpus folder and return a report with one row per document.

The folder contains ``documents.parquet`` and, for some reports, ``labels.parquet`` or
``benchmark.parquet``. Large outputs are reported as digests, so that two runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from mastbook.llm.bpe import with_tokens
from mastbook.llm.decontamination import with_contamination
from mastbook.llm.documents import read_table, stored, text_or_empty
from mastbook.llm.jaccard import with_components
from mastbook.llm.pii import PII_KINDS, with_pii
from mastbook.llm.quality import train_quality_model, with_quality
from mastbook.llm.sharding import stored_size, with_shards
from mastbook.llm.shingles import Similarity
from mastbook.llm.substring_dedup import with_repeats_removed
from mastbook.llm.token_files import read_documents, write_token_files
from mastbook.llm.training import is_held_out
from mastbook.storage.scratch import resolve_output_folder

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
END_OF_DOCUMENT = 2
NEAR_DUPLICATE_SIMILARITY = Similarity(words=3, percent=90)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set."""
    docs = _read_corpus_documents(spark, corpus)
    model = train_quality_model(docs, read_training_labels(spark, corpus))
    return _select_predictions(
        with_quality(docs, model), col("quality"), QUALITY_THRESHOLD
    )


def bpe_round_trip(
    spark: SparkSession, corpus: str, tokenizer: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return with_tokens(
        _read_corpus_documents(spark, corpus), tokenizer, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        _sha256(array_join(col("token_ids").cast("array<string>"), " "), "ids_sha256"),
        _sha256(col("decoded"), "decoded_sha256"),
    )


def token_file_export(
    spark: SparkSession,
    corpus: str,
    folder: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow token files, and report each document as read back from them."""
    folder = resolve_output_folder(spark, folder, "token_files")
    write_token_files(
        _read_corpus_documents(spark, corpus), folder, END_OF_DOCUMENT, tokenizer
    )
    return read_documents(spark, folder)


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    plain_spans = F.filter("pii", lambda span: ~span["disguised"])
    return with_pii(_read_corpus_documents(spark, corpus)).select(
        "doc_id",
        *[count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        _sha256(format_spans(plain_spans), "base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Report whether each document contains benchmark items, verbatim or re-parameterised."""
    benchmark = read_table(spark, corpus, "benchmark")
    return with_contamination(_read_corpus_documents(spark, corpus), benchmark).drop(
        "text"
    )


def shard_assignment(spark: SparkSession, corpus: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, partitioned by language and length.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard rebuilds the
    tree, with no guarantee that assignments stay stable.
    """
    metadata = read_table(spark, corpus, "documents").select(
        "doc_id",
        "lang",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded = with_shards(
        stored(metadata),
        ["lang", "size"],
        shards=shards,
        size=col("size"),
        group=col("text_crc32"),
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's connected component at 90% Jaccard similarity of 3-word shingles."""
    return with_components(
        _read_corpus_documents(spark, corpus), NEAR_DUPLICATE_SIMILARITY
    ).drop("text")


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Report per-document removals when only each 100-byte substring's first occurrence is kept."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return with_repeats_removed(_read_corpus_documents(spark, corpus)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        _sha256(col("kept"), "kept_sha256"),
    )


def read_training_labels(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, corpus, "labels").where(~is_held_out())


def _read_corpus_documents(spark: SparkSession, corpus: str) -> DataFrame:
    return read_table(spark, corpus, "documents").select("doc_id", "text")


def _select_predictions(
    scored: DataFrame, score: Column, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )


def _sha256(value: Column, alias: str) -> Column:
    return sha2(value, 256).alias(alias)
