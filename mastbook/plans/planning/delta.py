"""Parameter-level diff between planned and actual configurations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from mastbook.operators.frames import create_named_map, union_by_name
from mastbook.operators.joins import lookup_join
from mastbook.schemas import ACTUAL_CONF_ID, Table, get_parameter_columns
from mastbook.sources.tables import SourceLike, open_source

COMPARED_TABLES = (Table.LTE_CELLS, Table.CARRIERS, Table.UMTS_CELLS)


def plan_delta(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the planned LTE cell, carrier and 3G cell values that have no matching actual value.

    An object without an actual row is flagged ``is_new``, and all its parameters are listed.
    """
    tables = open_source(spark, source)
    settings = union_by_name(
        tables.read(table).select(
            lit(table).alias("table_name"),
            "obj_gid",
            "conf_id",
            create_named_map(
                {p: col(p).cast("string") for p in get_parameter_columns(table)}
            ).alias("values"),
        )
        for table in COMPARED_TABLES
    )
    object_keys = ["table_name", "obj_gid"]
    planned_rows = settings.where(col("conf_id") != ACTUAL_CONF_ID)
    actual_rows = settings.where(col("conf_id") == ACTUAL_CONF_ID)
    # Most objects have no plan, so filter them out before exploding to one row per parameter.
    actual_rows = lookup_join(
        actual_rows,
        planned_rows.select(*object_keys).distinct(),
        object_keys,
        "left_semi",
    )

    exploded_values = explode("values").alias("parameter", "value")
    planned = planned_rows.select(*object_keys, "conf_id", exploded_values).distinct()
    actual = actual_rows.select(*object_keys, exploded_values).distinct()
    parameter_keys = [*object_keys, "parameter"]
    actual_values = actual.groupBy(*parameter_keys).agg(
        F.min("value").alias("actual_value"), lit(False).alias("is_new")
    )
    changes = lookup_join(planned, actual, actual.columns, "left_anti")
    changes = changes.withColumnRenamed("value", "planned_value")
    return lookup_join(changes, actual_values, parameter_keys).fillna({"is_new": True})
