"""Archive all primary dumps in two typed history tables, partitioned by date."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from mastbook.operators.frames import union_by_name, run_concurrently
from mastbook.plans.dumps.checks import (
    LINE_QUARANTINE,
    quarantine_lines,
    quarantined_lines,
)
from mastbook.plans.dumps.loads import load_pending
from mastbook.schemas import CELL_TABLE_SCHEMAS, TECH_COLUMN_MAPPING, LTE, UMTS
from mastbook.sources.dumps import Dumps, prepare_records_for_storage
from mastbook.sources.tables import SourceLike
from mastbook.storage.files import make_folder, overwrite_partitions
from mastbook.storage.scratch import resolve_output_folder

HISTORY_TABLES = {LTE: "lte_history", UMTS: "umts_history"}


def dump_archive_load(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    only: Sequence[date] = (),
    again: Sequence[date] = (),
    loads: int = 1,
) -> DataFrame:
    """Incrementally load primary dumps into the archive and return counts for each dump.

    ``only`` restricts the run to the given dates. Dates in ``again`` are reloaded without affecting
    other partitions. ``loads`` splits a backlog into batches to limit the work lost on failure.
    """
    folder = resolve_output_folder(spark, folder, "dump_archive_load")
    dumps = Dumps.open(spark, source).primary()
    for table in (*HISTORY_TABLES.values(), LINE_QUARANTINE):
        make_folder(spark, f"{folder}/{table}")
    selected_dumps = dumps.where(col("dump_date").isin(*only)) if only else dumps
    load_pending(
        selected_dumps, folder, partial(_archive_dumps, spark, folder), loads, again
    )

    archived = union_by_name(
        read_history(spark, folder, tech).select(
            lit(tech).alias("tech"),
            "dump_date",
            col(station_col).alias("station"),
            "Site",
        )
        for tech, station_col in TECH_COLUMN_MAPPING["station"].items()
    )
    key_cols = ["tech", "dump_date"]
    station_site_counts = archived.groupBy(*key_cols, "station", "Site").count()
    dump_counts = station_site_counts.groupBy(*key_cols).agg(
        F.sum("count").alias("records"),
        count_distinct("station").alias("stations"),
        count_distinct("Site").alias("sites"),
    )
    rejected_lines = quarantined_lines(dumps, folder)
    reject_counts = rejected_lines.groupBy("file_id").agg(count("*").alias("rejected"))
    return (
        dumps.files.join(dump_counts, key_cols, "left")
        .join(reject_counts, "file_id", "left")
        .select(*key_cols, "file_id", "records", "rejected", "stations", "sites")
        .fillna(0)
    )


def read_history(spark: SparkSession, folder: str, tech: str) -> DataFrame:
    """Read a technology's archived records. Filtering on ``dump_date`` prunes partitions."""
    schema = f"dump_date date, line_no bigint, {CELL_TABLE_SCHEMAS[tech].toDDL()}"
    history = spark.read.schema(schema).parquet(f"{folder}/{HISTORY_TABLES[tech]}")
    return history.select("dump_date", "line_no", *CELL_TABLE_SCHEMAS[tech].names)


def _archive_dumps(spark: SparkSession, folder: str, dumps: Dumps) -> None:
    """Overwrite the dumps' date partitions and quarantined lines, with one job per table."""

    def write_records(tech: str) -> None:
        records = prepare_records_for_storage(dumps.of(tech).body(), tech).drop(
            "tech", "file_id"
        )
        dates = [str(file.dump_date) for file in dumps.of(tech).files.collect()]
        overwrite_partitions(
            records, f"{folder}/{HISTORY_TABLES[tech]}", "dump_date", dates
        )

    writers = [partial(write_records, tech) for tech in HISTORY_TABLES]
    run_concurrently(
        spark, [*writers, partial(quarantine_lines, dumps, dumps.rejects(), folder)]
    )
