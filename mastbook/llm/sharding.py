"""Partition similar documents into shards of nearly equal byte size, one per k-d tree leaf.

Each node is split along its widest dimension at the byte-weighted median; a node that must yield an
odd number of shards is split proportionally. All nodes of a level are split together, using one
distributed sort of their metadata and a running sum. A split may fall between equal values, so skew
in source or length doesn't unbalance the shards.

This module uses only built-in Spark functions.
"""

from collections.abc import Sequence
from math import ceil, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from mastbook.llm.documents import text_or_empty
from mastbook.operators.joins import lookup_join
from mastbook.operators.numbering import (
    with_group_row_numbers,
    with_running_total,
    stage_sorted,
)
from mastbook.storage.files import publishing
from mastbook.storage.scratch import drop_staged_tables, staged

ROW_OVERHEAD_BYTES = 8
# Duplicates stay in one shard if they total at most this fraction of it, or the largest row's size.
MAX_GROUP_FRACTION = 0.02


def stored_size() -> Column:
    """Return a document's size in its shard: the UTF-8 bytes of its text, plus its id."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def with_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the gapless row number in the shard by ``doc_id``.

    Pass either the number of ``shards`` or ``target_bytes``, the average shard size to aim for.
    ``size`` and ``group`` default to ``stored_size`` and the text. Rows with the same group and
    dimensions are co-located unless their total size exceeds what ``MAX_GROUP_FRACTION`` allows. A
    shard deviates from the average by at most the size of the largest set of co-located rows.

    Dimensions are min-max scaled over the whole table. Non-numeric dimensions are ordered by hash,
    and nulls, NaNs and infinities are treated as the minimum. Ties are broken by hash. A null text
    counts as zero bytes, null ids get the first slots, and duplicate rows get separate slots in the
    same shard. With too few rows, or a text larger than a shard, some shards stay empty. Each row
    is returned once with its other columns; existing ``shard`` and ``slot`` columns are replaced.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give either target_bytes or shards, as a positive number")
    if not dimensions:
        raise ValueError("give at least one dimension")
    df = docs.select(
        struct("*").dropFields("shard", "slot").alias("document"),
        "doc_id",
        coalesce(stored_size() if size is None else size, lit(0)).alias("size"),
        xxhash64(text_or_empty() if group is None else group).alias("group"),
        array(*[_to_coordinate(docs, name) for name in dimensions]).alias("point"),
    )
    axes = [col("point")[axis] for axis in range(len(dimensions))]
    total_size, max_row_size, axis_mins, axis_maxes = df.agg(
        coalesce(F.sum("size"), lit(0)),
        coalesce(F.max("size"), lit(0)),
        array(*[coalesce(F.min(axis), lit(0.0)) for axis in axes]),
        array(*[coalesce(F.max(axis), lit(0.0)) for axis in axes]),
    ).first()
    shards = shards or max(1, ceil(total_size / target_bytes))
    scaled_axes = [
        coalesce((axis - low) / (high - low or 1), lit(0.0))
        for axis, low, high in zip(axes, axis_mins, axis_maxes)
    ]
    df = _with_shard_units(
        df.withColumn("point", array(*scaled_axes)),
        max(max_row_size, MAX_GROUP_FRACTION * total_size / shards),
    )

    units = df.groupBy("unit").agg(
        F.min("point").alias("point"), F.sum("size").alias("size")
    )
    units = level = staged(units.withColumns({"shard": lit(0), "leaves": lit(shards)}))
    for _ in range((shards - 1).bit_length()):
        previous_level = level
        level = _sort_by_widest_dimension(units, axes)
        drop_staged_tables(previous_level)
        units = _split_nodes(level)
    assigned_df = lookup_join(df, units.select("unit", "shard"), ["unit"])
    sort_keys = ["shard", "doc_id", "unit"]
    sorted_df = stage_sorted(assigned_df.select("document", *sort_keys), *sort_keys)
    drop_staged_tables(level)
    return with_group_row_numbers(sorted_df, ["shard"], "slot", start=0).select(
        "document.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_path: str) -> None:
    """Publish the result of ``with_shards`` as one Parquet file per shard, sorted by slot."""
    sorted_df = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    with publishing(sharded.sparkSession, output_path) as staging_path:
        sorted_df.write.parquet(staging_path, partitionBy=["shard"])


def _to_coordinate(docs: DataFrame, column_name: str) -> Column:
    if isinstance(docs.schema[column_name].dataType, NumericType):
        value = col(column_name).cast("double")
        return when(F.abs(value) < inf, value)
    return when(col(column_name).isNotNull(), xxhash64(column_name).cast("double"))


def _with_shard_units(df: DataFrame, max_group_size: float) -> DataFrame:
    """Add ``unit``, the co-location key: a row's group or, if the group is oversized, its id."""
    df = df.withColumn("group", xxhash64("group", "point"))
    oversized_groups = (
        df.groupBy("group")
        .agg((F.sum("size") > max_group_size).alias("heavy"))
        .where("heavy")
    )
    unit = xxhash64("group", when(col("heavy"), col("doc_id")))
    return lookup_join(df, oversized_groups, ["group"]).withColumn("unit", unit)


def _sort_by_widest_dimension(units: DataFrame, axes: list[Column]) -> DataFrame:
    """Sort each node along its widest dimension. A node is identified by its first ``shard``."""
    widths = array(*[F.max(axis) - F.min(axis) for axis in axes])
    node_stats = units.groupBy("shard").agg(
        F.sum("size").alias("total"),
        array_position(widths, array_max(widths)).cast("int").alias("axis"),
    )
    coordinate = element_at("point", col("axis"))
    projected_units = lookup_join(units, node_stats, ["shard"]).withColumn(
        "along", coordinate
    )
    return stage_sorted(projected_units, "shard", "along", "point", "unit")


def _split_nodes(sorted_units: DataFrame) -> DataFrame:
    """Assign each unit to the child node that contains the midpoint of its byte range."""
    n_leaves = col("leaves")
    n_left_leaves = shiftright("leaves", 1)
    midpoint = col("reached") - col("size") / 2
    is_right = midpoint * n_leaves >= col("total") * n_left_leaves.cast("double")
    return with_running_total(sorted_units, ["shard"], "size", "reached").select(
        "unit",
        "point",
        "size",
        (col("shard") + when(is_right, n_left_leaves).otherwise(0)).alias("shard"),
        when(is_right, n_leaves - n_left_leaves)
        .otherwise(n_left_leaves)
        .alias("leaves"),
    )
