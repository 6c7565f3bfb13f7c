"""Row numbers and running totals for groups that may be too large for one task.

A window function would send each group to a single task. Instead, rows are sorted across many
partitions, and only the per-partition totals are combined to compute offsets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from mastbook.operators.joins import lookup_join
from mastbook.storage.scratch import staged

PIECE, POSITION = "_piece", "_position"


def stage_sorted(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort and stage ``df`` with partition ids and positions for ``with_group_row_numbers``.

    Range partition boundaries depend on sampling, so the result must be materialised.
    """
    return staged(with_partition_positions(df.orderBy(*sort_cols)))


def with_partition_positions(sorted_df: DataFrame) -> DataFrame:
    """Add partition ids and row positions, stable only once the input or output is materialised."""
    position_columns = {
        PIECE: spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    return sorted_df.withColumns(position_columns)


def with_group_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    start: int = 1,
    broadcast_offsets: bool = False,
) -> DataFrame:
    """Add row numbers within each group, ordered by partition id and position.

    A group's positions must be consecutive within each partition. ``stage_sorted`` guarantees this
    when its sort order begins with ``group_cols``. Set ``broadcast_offsets`` when each partition
    holds only a few groups, to broadcast their offsets and avoid shuffling the rows.
    """
    partition_stats = df.groupBy(*group_cols, PIECE).agg(
        F.min(POSITION).alias("first"), count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy(PIECE)
    ) - col("size")
    offsets = partition_stats.select(
        *group_cols, PIECE, (preceding_count - col("first") + start).alias("_shift")
    )
    return (
        lookup_join(
            df,
            broadcast(offsets) if broadcast_offsets else offsets,
            [*group_cols, PIECE],
        )
        .withColumn(output_col, col(POSITION) + col("_shift"))
        .drop(PIECE, POSITION, "_shift")
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add an inclusive running total of ``value_col`` per group to a ``stage_sorted`` result."""
    partition_totals = df.groupBy(*group_cols, PIECE).agg(
        F.sum(value_col).alias("_run")
    )
    preceding_total = F.sum("_run").over(
        Window.partitionBy(*group_cols).orderBy(PIECE)
    ) - col("_run")
    offsets = partition_totals.select(
        *group_cols, PIECE, preceding_total.alias("_shift")
    )
    local_running_total = F.sum(value_col).over(
        Window.partitionBy(*group_cols, PIECE).orderBy(POSITION)
    )
    return (
        lookup_join(
            df.withColumn(output_col, local_running_total),
            offsets,
            [*group_cols, PIECE],
        )
        .withColumn(output_col, col(output_col) + col("_shift"))
        .drop(PIECE, POSITION, "_shift")
    )
