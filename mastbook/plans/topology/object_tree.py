"""The managed object hierarchy. An object with several parents uses the lowest parent ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from mastbook.operators.forest import aggregate_subtrees, trace_to_root
from mastbook.operators.frames import union_by_name
from mastbook.schemas import Table
from mastbook.sources.tables import SourceLike, open_source
from mastbook.storage.scratch import staged


def object_tree_depth(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Trace every object to its root, detecting orphaned branches and cycles."""
    objects = open_source(spark, source).read(Table.OBJECTS)
    nodes = objects.groupBy("co_gid").agg(F.min("co_parent_gid")).toDF("gid", "parent")
    return trace_to_root(staged(nodes)).withColumnsRenamed(
        {"gid": "co_gid", "top": "top_gid"}
    )


def object_subtree_sizes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the descendants and actual cells below each object to measure its outage impact."""
    tables = open_source(spark, source)
    metric_tables = {
        "descendants": Table.OBJECTS,
        "lte_cell_count": Table.LTE_CELLS,
        "umts_cell_count": Table.UMTS_CELLS,
    }
    indicators = union_by_name(
        tables.actual(table)
        .withColumnRenamed("obj_gid", "co_gid")
        .withColumn(name, lit(1))
        for name, table in metric_tables.items()
    )
    nodes = indicators.groupBy(col("co_gid").alias("gid")).agg(
        F.min("co_parent_gid").alias("parent"),
        *[coalesce(F.max(name), lit(0)).alias(name) for name in metric_tables],
    )
    totals = aggregate_subtrees(
        staged(nodes.where(col("descendants") == 1)), list(metric_tables)
    )
    return totals.withColumnRenamed("gid", "co_gid").select(
        "co_gid",
        "children",
        "descendants",
        "height",
        "lte_cell_count",
        "umts_cell_count",
    )
