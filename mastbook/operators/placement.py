"""Resolve settings rows to the station and cell they belong to.

A settings row only has an object id. Its station and cell are encoded in the object's path, which
is stored in the object dictionary. The dictionary is by far the largest table, so the settings
tables are unioned and resolved with a single join.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from mastbook.functions.paths import path_number
from mastbook.operators.frames import union_by_name, with_expensive_columns
from mastbook.schemas import Table

# The path tags that hold the station and cell numbers required by each table.
STATION_TAGS = {
    Table.CARRIERS: "MRBTS",
    Table.CHANNELS: "MRBTS",
    Table.MODULES: "MRBTS",
    Table.SHARING: "MRBTS",
    Table.ADDRESSES: "MRBTS",
    Table.UMTS_CELLS: "WBTS",
}
CELL_TAGS = {Table.CARRIERS: "LNCEL", Table.CHANNELS: "LCELL"}

# Barring rows need neither number: they are joined to their cell on the parent id.
RESOLVED_TABLES = (*STATION_TAGS, Table.BARRING)


def resolve_objects(
    settings: Mapping[Table, DataFrame], objects: DataFrame, keep_rejects: bool = False
) -> DataFrame:
    """Join each settings row to every dictionary row with the same object id.

    Adds ``table_name``, the ``station`` and ``cell`` numbers parsed from the path, and the
    dictionary columns. Rows missing their object or a required number are dropped or, with
    ``keep_rejects``, flagged with a ``reason``.
    """
    all_settings = union_by_name(
        df.withColumn("table_name", lit(table)) for table, df in settings.items()
    )
    join_condition = col("obj_gid") == col("co_gid")
    if keep_rejects:
        joined = all_settings.join(objects, join_condition, "left")
    else:
        joined = all_settings.join(
            objects.where(is_candidate_path(settings)), join_condition
        )
    parsed = with_expensive_columns(
        joined,
        station=_extract_tag_number(STATION_TAGS, settings),
        cell=_extract_tag_number(CELL_TAGS, settings),
    )
    missing_station = isnull("station") & _is_from_tables(
        STATION_TAGS.keys() & settings.keys()
    )
    missing_cell = isnull("cell") & _is_from_tables(CELL_TAGS.keys() & settings.keys())
    if not keep_rejects:
        return parsed.where(~(missing_station | missing_cell))
    reject_reason = (
        when(isnull("co_gid"), "no_object")
        .when(missing_station & isnull("co_dn"), "null_path")
        .when(missing_station, "no_station_number")
        .when(missing_cell, "no_cell_number")
    )
    return parsed.withColumn("reason", reject_reason)


def is_candidate_path(tables: Iterable[Table]) -> Column:
    """Build a cheap predicate to filter out paths irrelevant to ``tables`` before the shuffle."""
    most_selective_tags = {
        CELL_TAGS.get(table) or STATION_TAGS.get(table) for table in tables
    }
    if None in most_selective_tags:
        return lit(True)
    return reduce(
        operator.or_,
        [col("co_dn").contains(f"{tag}-") for tag in sorted(most_selective_tags)],
    )


def _is_from_tables(tables: Iterable[Table]) -> Column:
    return col("table_name").isin(sorted(table.value for table in tables))


def _extract_tag_number(tags: Mapping[Table, str], tables: Iterable[Table]) -> Column:
    """Extract a number from the path, using the tag configured for the row's source table."""
    selected_tags = {table: tags[table] for table in tables if table in tags}
    number = lit(None).cast("string")
    for tag in sorted(set(selected_tags.values())):
        tables_with_tag = [
            table for table in selected_tags if selected_tags[table] == tag
        ]
        number = when(
            _is_from_tables(tables_with_tag), path_number("co_dn", tag)
        ).otherwise(number)
    return number
