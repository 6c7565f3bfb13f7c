"""Tables maintained by incrementally merging dumps, which may arrive out of order.

Each row tracks the dump dates on which it was observed. A merge first removes existing data for the
dates being loaded, so a late, duplicate or replaced dump gives the same result as a full rebuild,
without rereading earlier dumps.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_prepend,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_format,
    exists,
    explode,
    flatten,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import StructType

from mastbook.operators.frames import estimate_partitions, union_by_name
from mastbook.operators.line_counts import line_bitmap_bucket, count_lines_in_bucket
from mastbook.plans.dumps.loads import load_pending
from mastbook.plans.history.changes import get_states_per_dump
from mastbook.schemas import LTE
from mastbook.sources.dumps import Dumps
from mastbook.sources.tables import SourceLike
from mastbook.storage.keyed_table import KeyedTable
from mastbook.storage.scratch import resolve_output_folder

VERSIONED_SETTINGS = ("FreqBW", "phyCellId", "pMax", "dlMimoMode", "TXRX")

HISTORY_SCHEMA = """
    CELLID string, version int, valid_from date, valid_to date, last_seen date, FreqBW string,
    phyCellId bigint, pMax bigint, dlMimoMode string, TXRX string, seen_on array<date>"""
REGISTRY_SCHEMA = """
    tech string, station string, first_seen date, last_seen date, dumps bigint, records bigint,
    Site string, IP string,
    sightings array<struct<dump_date: date, records: bigint, Site: string, IP: string>>"""
SUMMARY_SCHEMA = (
    "dump_date date, records bigint, cells binary, sites binary, ips binary"
)

SKETCHED_COLUMNS = {"cells": "CELLID", "sites": "Site", "ips": "IP"}

# Sketches have 2**14 registers: at most 16 KB each, for a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def cell_history(
    spark: SparkSession, source: SourceLike, folder: str | None = None, loads: int = 2
) -> DataFrame:
    """Update and return ``<folder>/cell_history``, an SCD Type 2 table of LTE cell settings.

    Each row is one version of a cell, valid from ``valid_from`` (inclusive) to ``valid_to``
    (exclusive). A cell's absence from a dump neither closes nor opens a version.
    """
    return _update_history(spark, source, folder, loads).read().drop("seen_on")


def cell_settings_on_date(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return each LTE cell's radio settings as of ``day``, such as the date of a past drive test.

    ``confirmed_on`` is the date of the latest dump on or before ``day`` that contains the cell. The
    history table is updated first. ``day`` defaults to today.
    """
    day = day or date.today()
    versions = _update_history(spark, source, folder, loads=1).read()
    is_effective = (col("valid_from") <= day) & (
        isnull("valid_to") | (col("valid_to") > day)
    )
    confirmed_on = array_max(F.filter("seen_on", lambda d: d <= day)).alias(
        "confirmed_on"
    )
    return versions.where(is_effective).select(
        "CELLID", "valid_from", confirmed_on, *VERSIONED_SETTINGS
    )


def _update_history(
    spark: SparkSession, source: SourceLike, folder: str | None, loads: int
) -> KeyedTable:
    path = f"{resolve_output_folder(spark, folder, 'cell_history')}/cell_history"
    history = KeyedTable(spark, path, StructType.fromDDL(HISTORY_SCHEMA), ["CELLID"])

    def upsert_batch(dumps: Dumps) -> None:
        existing = history.read()
        dates = [file.dump_date for file in dumps.files.collect()]
        incoming = get_states_per_dump(dumps, "CELLID", VERSIONED_SETTINGS)
        # The line count is an upper bound on the number of states and requires no parsing.
        num_partitions = estimate_partitions(union_by_name([existing, dumps.body()]))
        merged = merge_versions(existing, incoming, dates, num_partitions)
        history.replace(merged, cleared=existing.where(_seen_on_any(dates)))

    load_pending(Dumps.open(spark, source).of(LTE), path, upsert_batch, loads)
    return history


def merge_versions(
    history: DataFrame, incoming: DataFrame, dates: Sequence[date], num_partitions: int
) -> DataFrame:
    """Recompute the history of cells that appear, or previously appeared, in dumps for ``dates``.

    A version's dates before ``min(dates)`` stay in a single run. Only later dates are exploded, so
    loading the latest dump costs one row per version. Rows are repartitioned by cell into
    ``num_partitions`` partitions.
    """
    settings = struct(*VERSIONED_SETTINGS).alias("settings")
    earlier_dates = F.filter("seen_on", lambda d: d < min(dates))
    later_dates = F.filter("seen_on", lambda d: (d > min(dates)) & ~d.isin(*dates))
    runs = array_prepend(transform(later_dates, lambda d: array(d)), earlier_dates)
    existing_runs = history.withColumn("touched", _seen_on_any(dates)).withColumn(
        "run", explode(runs)
    )
    new_runs = incoming.withColumns({"touched": lit(True), "run": array("dump_date")})
    combined = union_by_name(
        df.select("CELLID", settings, "touched", "run")
        for df in (existing_runs, new_runs)
    )

    # The remaining steps need only this one shuffle, and the windows share a single sort.
    date_window = Window.partitionBy("CELLID").orderBy("first")
    cell_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versioned = (
        combined.repartition(num_partitions, "CELLID")
        .withColumn("first", get("run", 0))
        .withColumn("touched", bool_or("touched").over(cell_window))
        .where(col("touched") & isnotnull("first"))
        .withColumn("next_date", lead("first").over(date_window))
        .withColumn(
            "differs", ~lag("settings").over(date_window).eqNullSafe(col("settings"))
        )
        .withColumn("version", count_if("differs").over(date_window).cast("int"))
    )
    versions = versioned.groupBy("CELLID", "version", "settings").agg(
        F.min("first").alias("valid_from"),
        max_by("next_date", "first").alias("valid_to"),
        F.max(array_max("run")).alias("last_seen"),
        sort_array(flatten(collect_list("run"))).alias("seen_on"),
    )
    return versions.select("*", "settings.*").drop("settings")


def _seen_on_any(dates: Sequence[date]) -> Column:
    return exists("seen_on", lambda d: d.isin(*dates))


def station_registry_upsert(
    spark: SparkSession, source: SourceLike, folder: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert every station found in any dump into ``<folder>/station_registry`` and return it.

    A station's record count, site and IP address come from the latest dump that contains it, so a
    late-arriving dump never overwrites newer values.
    """
    path = (
        f"{resolve_output_folder(spark, folder, 'station_registry')}/station_registry"
    )
    registry = KeyedTable(
        spark, path, StructType.fromDDL(REGISTRY_SCHEMA), ["tech", "station"]
    )

    def upsert_batch(dumps: Dumps) -> None:
        batch_keys = [f"{file.tech} {file.dump_date}" for file in dumps.files.collect()]

        def is_outside_batch(observation: Column) -> Column:
            return ~concat_ws(" ", "tech", observation["dump_date"]).isin(batch_keys)

        retained = F.filter("sightings", is_outside_batch)
        existing = registry.read().withColumns(
            {"touched": size(retained) < size("sightings"), "sightings": retained}
        )
        merged = _merge_stations(existing, dumps.records("station", "Site", "IP"))
        registry.replace(merged, cleared=existing.where("touched"))

    load_pending(Dumps.open(spark, source), path, upsert_batch, loads)
    return registry.read().drop("sightings")


def _merge_stations(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Recompute stations flagged ``touched`` or in ``records``, which must cover whole dumps."""
    key_cols = ["tech", "station"]
    first_record = F.min(struct("line_no", "Site", "IP")).alias("first")
    observation = struct("dump_date", "records", "first.Site", "first.IP")
    incoming = (
        records.where(isnotnull("station"))
        .groupBy(*key_cols, "dump_date", line_bitmap_bucket())
        .agg(count_lines_in_bucket().alias("records"), first_record)
        .groupBy(*key_cols, "dump_date")
        .agg(F.sum("records").alias("records"), F.min("first").alias("first"))
        .select(
            *key_cols, array(observation).alias("sightings"), lit(True).alias("touched")
        )
    )
    merged = (
        union_by_name([existing, incoming])
        .groupBy(*key_cols)
        .agg(
            sort_array(flatten(collect_list("sightings"))).alias("sightings"),
            bool_or("touched").alias("touched"),
        )
    )
    latest = try_element_at("sightings", lit(-1))
    return merged.where(col("touched") & latest.isNotNull()).select(
        *key_cols,
        array_min("sightings.dump_date").alias("first_seen"),
        latest["dump_date"].alias("last_seen"),
        size("sightings").cast("bigint").alias("dumps"),
        *[latest[name].alias(name) for name in ("records", "Site", "IP")],
        "sightings",
    )


def approx_archive_counts(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Estimate the distinct LTE cells, sites and IP addresses per month and over ``all`` time.

    Each dump is aggregated once into HyperLogLog sketches in ``<folder>/dump_summaries``. Period
    estimates are computed from those sketches alone. The record counts are exact.
    """
    path = f"{resolve_output_folder(spark, folder, 'approx_archive_counts')}/dump_summaries"
    summaries = KeyedTable(
        spark, path, StructType.fromDDL(SUMMARY_SCHEMA), ["dump_date"]
    )

    def upsert_batch(dumps: Dumps) -> None:
        records = dumps.records(*SKETCHED_COLUMNS.values()).distinct()
        sketches = [
            hll_sketch_agg(column, SKETCH_LG_CONFIG_K).alias(name)
            for name, column in SKETCHED_COLUMNS.items()
        ]
        by_dump = records.groupBy("dump_date")
        batch_summaries = by_dump.agg(count("*").alias("records"), *sketches)
        summaries.replace(batch_summaries, cleared=dumps.files)

    load_pending(Dumps.open(spark, source).of(LTE), path, upsert_batch)
    periods = explode(array(date_format("dump_date", "yyyy-MM"), lit("all")))
    estimates = [
        hll_sketch_estimate(hll_union_agg(n)).alias(n) for n in SKETCHED_COLUMNS
    ]
    by_period = summaries.read().withColumn("period", periods).groupBy("period")
    return by_period.agg(F.sum("records").alias("records"), *estimates)
