"""Faults in the raw tables, found before they distort a report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from mastbook.codebooks import LABELS
from mastbook.functions.paths import ancestor_paths, is_descendant_of
from mastbook.functions.radio import decode_label
from mastbook.operators.frames import union_by_name
from mastbook.operators.joins import lookup_join
from mastbook.operators.placement import STATION_TAGS, resolve_objects
from mastbook.plans.cells.network import SOURCE_QUARANTINE, read_object_dictionary
from mastbook.schemas import LTE, SETTINGS_TABLES, UMTS, Table, get_parameter_columns
from mastbook.sources.tables import SourceLike, open_source
from mastbook.storage.files import save_table
from mastbook.storage.scratch import resolve_output_folder, staged


class RejectedRowsError(ValueError):
    """Strict mode met settings rows that can't be placed in the network."""


def source_rejects(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """The actual settings rows whose path doesn't tell their station or cell, with the reason.

    They are kept whole in ``<folder>/source_rejects``. With ``strict``, the job then fails if there
    are any.
    """
    tables = open_source(spark, source)
    settings = {table: tables.actual(table) for table in STATION_TAGS}
    placed = resolve_objects(
        settings, read_object_dictionary(tables), keep_rejects=True
    )
    target = (
        f"{resolve_output_folder(spark, folder, 'source_rejects')}/{SOURCE_QUARANTINE}"
    )
    bad = placed.where(isnotnull("reason")).drop("co_gid", "co_parent_gid", "co_name")
    rejects = save_table(bad, target)
    if strict and not rejects.isEmpty():
        raise RejectedRowsError(
            f"{rejects.count()} settings rows can't be placed; see {target}"
        )
    return rejects.select("table_name", "obj_gid", "co_dn", "reason")


def code_usage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """How many actual rows and objects use each code. A null label marks a code nobody defined."""
    tables = open_source(spark, source)
    uses = union_by_name(
        tables.actual(table).select(
            lit(name).alias("column_name"),
            col(name).alias("code"),
            decode_label(name).alias("label"),
            "obj_gid",
        )
        for table in SETTINGS_TABLES
        for name in get_parameter_columns(table)
        if name in LABELS
    )
    return uses.groupBy("column_name", "code", "label").agg(
        count("*").alias("row_count"), count_distinct("obj_gid").alias("objects")
    )


def source_key_conflicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Keys with several rows, which multiply report rows: plain repeats and contradictions."""
    tables = open_source(spark, source)

    def keyed(table: Table) -> DataFrame:
        rows = tables.read(table)
        gid, *others = rows.columns
        values = [name for name in others if name != "conf_id"]
        content = array(*[col(name).cast("string") for name in values])
        labels = {"table_name": lit(table), "gid": col(gid), "content": content}
        return rows.withColumns(labels).drop(gid, *values)

    key = ["table_name", "gid", "conf_id"]
    rows = union_by_name(map(keyed, (Table.OBJECTS, *SETTINGS_TABLES)))
    # Only keys are shuffled at first. The rows' content travels for the few that are repeated.
    repeated = rows.groupBy(*key).count().where(col("count") > 1)
    variants = (
        lookup_join(rows, staged(repeated), key, "left_semi")
        .groupBy(*key, "content")
        .count()
    )
    return variants.groupBy(*key).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        when(count("*") == 1, "repeat").otherwise("conflict").alias("kind"),
    )


def object_parent_check(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Objects whose parent id and path disagree, or whose parent is unknown or themselves.

    Each object is first held against one path of its parent, which clears nearly all. A parent may
    have further paths, so the remaining suspects look up each of their own path's beginnings.
    Children are thus never paired with all the rows of their parent.
    """
    objects = open_source(spark, source).read(Table.OBJECTS).drop("co_name")
    child = objects.columns
    parents = objects.select(
        col("co_gid").alias("co_parent_gid"), col("co_dn").alias("above")
    )
    one_path = parents.groupBy("co_parent_gid").agg(
        F.min("above").alias("above"), lit(True).alias("known")
    )
    problem = (
        when(col("co_gid") == col("co_parent_gid"), "own_parent")
        .when(isnull("known"), "unknown_parent")
        .when(isnull("co_dn") | isnull("above"), "null_path")
        .when(~is_descendant_of("co_dn", "above"), "path_mismatch")
    )
    children = lookup_join(
        objects.where(isnotnull("co_parent_gid")), one_path, ["co_parent_gid"]
    )
    suspects = staged(
        children.select(*child, problem.alias("problem"))
        .where(isnotnull("problem"))
        .distinct()
    )
    beginnings = suspects.where(col("problem") == "path_mismatch").select(
        *child, explode(ancestor_paths("co_dn")).alias("above")
    )
    cleared = beginnings.join(parents, ["co_parent_gid", "above"])
    return lookup_join(suspects, cleared, child, "left_anti")


def incomplete_cells(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Actual cells without a carrier, barring settings or station: they vanish or show gaps."""
    tables = open_source(spark, source)

    def ids(table: Table) -> DataFrame:
        return tables.actual(table).select("obj_gid", lit(table).alias("role"))

    def has(table: Table) -> Column:
        return bool_or(col("role") == table.value)

    # One pass over the dictionary finds the parents of all three kinds of children.
    parents = tables.read(Table.OBJECTS).select(
        col("co_gid").alias("obj_gid"), "co_parent_gid"
    )
    children = union_by_name(
        map(ids, (Table.CARRIERS, Table.BARRING, Table.UMTS_CELLS))
    )
    children = staged(
        children.join(parents, "obj_gid").where(isnotnull("co_parent_gid"))
    )
    is_umts = col("role") == Table.UMTS_CELLS.value
    lte_parts = children.where(~is_umts).select(
        col("co_parent_gid").alias("obj_gid"), "role"
    )
    stations = ids(Table.UMTS_STATIONS).withColumnRenamed("obj_gid", "co_parent_gid")
    hosted = children.where(is_umts).join(stations, "co_parent_gid", "left_semi")
    hosted = hosted.select("obj_gid", lit(Table.UMTS_STATIONS).alias("role"))

    needs = (
        (LTE, Table.LTE_CELLS, Table.CARRIERS, "carrier"),
        (LTE, Table.LTE_CELLS, Table.BARRING, "sib"),
        (UMTS, Table.UMTS_CELLS, Table.UMTS_STATIONS, "station"),
    )
    gaps = [
        when(
            has(cell) & ~has(part),
            struct(lit(tech).alias("tech"), lit(name).alias("of")),
        )
        for tech, cell, part, name in needs
    ]
    evidence = union_by_name(
        [ids(Table.LTE_CELLS), ids(Table.UMTS_CELLS), lte_parts, hosted]
    )
    found = evidence.groupBy("obj_gid").agg(explode(array(*gaps)).alias("gap"))
    return found.where(isnotnull("gap")).select(
        "gap.tech", "obj_gid", col("gap.of").alias("missing")
    )
