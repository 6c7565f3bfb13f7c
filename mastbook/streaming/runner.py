"""Helpers for writing streams to tables without losing or duplicating rows on restart.

After an interruption, Spark replays the unfinished micro-batch with the same rows. Every writer
here is idempotent, so processing a batch twice produces the same table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from mastbook.operators.joins import lookup_join
from mastbook.storage.append_table import build_pushdown_filter
from mastbook.storage.keyed_table import KeyedTable


def process_available_batches(
    stream: DataFrame, folder: str, write_batch: Callable[[DataFrame], None]
) -> None:
    """Pass all available rows, or the aggregates they update, to ``write_batch`` in micro-batches."""
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def materialize_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], path: str
) -> DataFrame:
    """Upsert a streaming aggregate into a keyed table, and return that table."""
    table = KeyedTable(aggregate_df.sparkSession, path, aggregate_df.schema, keys)
    process_available_batches(aggregate_df, path, table.replace)
    return table.read()


def materialize_derived_table(
    facts: DataFrame,
    fact_keys: Sequence[str],
    group_keys: Sequence[str],
    partition_column: str,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
) -> DataFrame:
    """Incrementally update a table derived from a streaming aggregate, and return that table.

    A stream without watermarks allows only one aggregation. Its output is stored as facts, and
    ``transform`` recomputes every group with a changed fact, so rows can also be deleted.

    The facts are partitioned by ``partition_column``, a low-cardinality fact key that must be
    constant within a group. Each batch reads only the partitions it changed.
    """
    spark = facts.sparkSession
    fact_table = KeyedTable(
        spark, f"{path}/_facts", facts.schema, fact_keys, [partition_column]
    )
    derived_table = KeyedTable(
        spark, path, transform(fact_table.read()).schema, group_keys
    )

    def write_batch(batch_df: DataFrame) -> None:
        written_df = fact_table.replace(batch_df.hint("rebalance", partition_column))
        changed_groups = written_df.select(*group_keys).distinct()
        partition_facts = fact_table.read(
            within=build_pushdown_filter(written_df, partition_column)
        )
        derived_table.replace(
            transform(
                lookup_join(partition_facts, changed_groups, group_keys, "left_semi")
            ),
            cleared=changed_groups,
        )

    process_available_batches(facts, path, write_batch)
    return derived_table.read()
