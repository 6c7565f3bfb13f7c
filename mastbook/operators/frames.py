"""Helpers for combining DataFrames and running Spark actions."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    create_map,
    inline,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# The maximums keep a sort or aggregation within a few hundred MB; the minimum avoids tiny tasks.
MAX_ROWS_PER_TASK = 200_000
MAX_BYTES_PER_TASK = 64_000_000
MIN_ROWS_PER_TASK = 10_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins with it are optimised away."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).limit(0).select(*null_columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_named_map(columns: Mapping[str, Column]) -> Column:
    """Build a map column from names to values of the same type, to explode into a row per name."""
    return create_map(
        *[arg for name, value in columns.items() for arg in (lit(name), value)]
    )


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated once per row, at this point in the query plan.

    Catalyst inlines a projected expression into every filter on it and pushes those filters below
    joins. A regex would then run several times, including on rows that the join drops. Wrapping
    the columns in a generator prevents this.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*aliased_columns))))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame) -> int:
    """Count the rows in ``df`` and return a partition count that keeps each task small.

    By default, Spark uses at most the configured number of shuffle partitions and coalesces them
    by compressed size. Highly compressible rows then need many times that size in task memory.
    """
    return _partitions_for_count(df.sparkSession, df.count())


def estimate_text_partitions(df: DataFrame, text_col: str) -> int:
    """Like ``estimate_partitions``, but also limit the bytes of ``text_col`` per task."""
    row_count, total_bytes = df.agg(count("*"), F.sum(octet_length(text_col))).first()
    partitions_by_size = math.ceil((total_bytes or 0) / MAX_BYTES_PER_TASK)
    return max(_partitions_for_count(df.sparkSession, row_count), partitions_by_size)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _partitions_for_count(spark: SparkSession, row_count: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, row_count // MIN_ROWS_PER_TASK),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )
