"""Shared helpers for reading document text and joining operator results back to documents."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    first,
    inline,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.types import StructType

from mastbook.llm.batches import SLICE_BYTES, slice_by_bytes
from mastbook.llm.worker_cache import use_system_allocator
from mastbook.operators.joins import lookup_join
from mastbook.storage.files import resolve, generate_unique_name
from mastbook.storage.scratch import shared_folder, staged

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bytes of text to score or encode per batch. Intermediate arrays are about 30 times this size.
TARGET_BATCH_BYTES = 1 << 20


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_digest() -> Column:
    """Return a 128-bit text hash, used as a join key so that duplicates are processed once."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its ``digest`` and its lowest ``doc_id`` as ``first_id``.

    Duplicates are combined map-side, so a reducer receives at most one copy from each map task.
    """
    return docs.groupBy(text_digest().alias("digest")).agg(
        F.min("doc_id").alias("first_id"), first(text_or_empty()).alias("text")
    )


def map_text_batches(
    docs: DataFrame, batch_fn: Callable[[pa.Array], list], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to text batches of about 1 MB.

    Requires no shuffle, and only the text column is sent to the Python workers.
    """
    prepare_workers(docs.sparkSession)
    result_schema = StructType.fromDDL(schema)

    @arrow_udf(result_schema)
    def text_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        use_system_allocator()
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, TARGET_BATCH_BYTES):
                yield pa.StructArray.from_arrays(
                    batch_fn(texts[batch_slice]), result_schema.names
                )
        pa.default_memory_pool().release_unused()

    # Wrap the UDF in a generator (inline) so a downstream filter can't make Spark evaluate it twice.
    return docs.drop(*result_schema.names).select(
        "*", inline(array(text_results(text_or_empty())))
    )


def join_results(docs: DataFrame, results: DataFrame, **join_keys: Column) -> DataFrame:
    """Add the non-key columns of ``results``, which must be unique per key, to each document."""
    result_cols = [name for name in results.columns if name not in join_keys]
    keyed_docs = docs.drop(*result_cols).select(
        struct("*").alias("document"),
        *[key.alias(name) for name, key in join_keys.items()],
    )
    return lookup_join(keyed_docs, results, list(join_keys)).select(
        "document.*", *result_cols
    )


def stored(df: DataFrame) -> DataFrame:
    """Stage ``df`` in the shared directory and clean up its upstream shuffle files.

    Text shuffles are as large as the corpus, and their files would otherwise accumulate until
    garbage collection triggers a cleanup.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return staged(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return a staged table of the duplicate values in ``column``, each with its ``count``."""
    return stored(df.groupBy(column).count().where(col("count") > 1))


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and cap the Arrow batch size if no limit is set.

    Workers process one slice at a time, so larger batches only waste off-heap memory: each batch is
    held in Arrow vectors, in the socket buffer and in the worker.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES))
    _ship_library(spark)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, once per session."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, which Spark has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{shared_folder(spark)}/{generate_unique_name(package_dir.name)}.zip"
    file_system, hadoop_path = resolve(spark, zip_path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(zip_path)
