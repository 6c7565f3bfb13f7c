"""Holdout split and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from mastbook.llm.documents import text_or_empty

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row is in the evaluation holdout (20% of ids). False for null ids."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` examples with ``text``, ``label`` (0 or 1) and ``draw`` (the id hash).

    Ids are sampled first, so only ``size`` rows are broadcast and unsampled text is not shuffled.
    Labels with a null id or a value other than 0 or 1 are ignored. An id with both labels gets
    label 1, and an id with multiple texts uses the lexicographically smallest.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label", xxhash64("doc_id").alias("draw"))
    )
