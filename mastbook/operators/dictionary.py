"""Prefilter the object dictionary to the rows a job needs before shuffling any paths.

Filter keys are staged first so that Spark has size statistics and can filter the dictionary during
the scan when the keys are small enough to broadcast. The same steps apply at any data size.

Station lookups also accept placed rows (which already have a ``station`` column) instead of raw
objects. This avoids parsing the paths again.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit

from mastbook.functions.paths import path_number
from mastbook.operators.frames import union_by_name, with_expensive_columns
from mastbook.operators.placement import is_candidate_path
from mastbook.schemas import Table
from mastbook.storage.scratch import staged


def stage_distinct_keys(keys: DataFrame) -> DataFrame:
    """Stage the distinct non-null values of a single-column DataFrame."""
    return staged(keys.distinct().dropna())


def get_child_stations(objects: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the LTE ``station`` from the path of each child of the given parents."""
    children = objects.join(parents.toDF("co_parent_gid"), "co_parent_gid", "left_semi")
    return _with_station(children).select("station")


def get_station_parents(objects: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the parent id of each object whose path contains one of the given LTE stations."""
    return (
        _with_station(objects)
        .join(stations, "station", "left_semi")
        .select("co_parent_gid")
    )


def stage_related_objects(
    objects: DataFrame,
    stations: DataFrame,
    parents: DataFrame,
    also: Column | None = None,
) -> DataFrame:
    """Stage objects that match the given LTE stations, parents, or optional ``also`` predicate."""
    # Avoid null-key skew: spread objects without a station using a join key that never matches.
    join_key = coalesce("station", concat(lit("below "), "co_parent_gid"))
    joined = (
        _with_station(objects)
        .join(stations.toDF("wanted"), join_key == col("wanted"), "left")
        .join(parents.toDF("parent"), col("co_parent_gid") == col("parent"), "left")
    )
    is_match = isnotnull("wanted") | isnotnull("parent")
    return staged(
        joined.where(is_match if also is None else is_match | also).select(
            objects.columns
        )
    )


def prefilter_objects(
    objects: DataFrame, settings: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return all dictionary rows referenced by the settings tables, possibly with a few extras.

    Objects whose paths contain the tables' tags are kept without a join. The rest are matched on id
    alone, and paths are fetched afterwards for the few that match.
    """
    is_candidate = is_candidate_path(settings)
    remaining = objects.where(~is_candidate | isnull("co_dn"))
    ids = union_by_name(
        df.select(col("obj_gid").alias("co_gid")) for df in settings.values()
    )
    matched_ids = stage_distinct_keys(
        remaining.select("co_gid").join(ids, "co_gid", "left_semi")
    )
    return objects.where(is_candidate).unionByName(
        remaining.join(matched_ids, "co_gid", "left_semi")
    )


def _with_station(objects: DataFrame) -> DataFrame:
    if "station" in objects.columns:
        return objects
    return with_expensive_columns(objects, station=path_number("co_dn", "MRBTS"))
