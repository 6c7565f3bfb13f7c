"""Exactly-once streaming ingestion of dump lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    when,
)

from mastbook.operators.frames import create_empty_df, union_by_name, run_concurrently
from mastbook.plans.dumps.checks import LINE_QUARANTINE
from mastbook.schemas import LTE, UMTS, Table
from mastbook.sources.dumps import (
    Dumps,
    get_rejected_lines,
    validate_lines,
    prepare_records_for_storage,
)
from mastbook.sources.tables import SourceLike
from mastbook.storage.append_table import AppendTable, build_pushdown_filter
from mastbook.storage.scratch import drop_staged_tables, resolve_output_folder, staged
from mastbook.streaming.runner import process_available_batches

RECORD_TABLES = {LTE: "lte_records", UMTS: "umts_records"}
UNLISTED_LINES_TABLE = "unlisted_lines"

# Line kinds: a valid LTE or UMTS record, any other line of a known dump, or a line of an unknown dump.
NO_RECORD, NO_DUMP = "no_record", "no_dump"
LINE_KINDS = (*RECORD_TABLES, NO_RECORD, NO_DUMP)
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def stream_dump_ingest(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Append every dump's lines to the tables in ``<folder>/ingest`` and return per-file counts.

    Valid records are cast and written to their technology's table; invalid lines are quarantined.
    Redelivered lines are deduplicated against the stored rows of the same files, so streaming state
    doesn't grow with the input. Lines of files that aren't listed yet are stored in
    ``unlisted_lines``, from which they can be replayed.
    """
    path = f"{resolve_output_folder(spark, folder, 'stream')}/ingest"
    dumps = Dumps.open(spark, source)
    line_stream = dumps.source.stream(Table.DUMP_LINES)
    file_listing = dumps.source.read(Table.DUMP_FILES)

    def route_lines(lines: DataFrame) -> dict[str, DataFrame]:
        lines_by_kind = {
            kind: lines.where(col("kind") == kind).drop("kind") for kind in LINE_KINDS
        }

        def get_data_lines(kind: str) -> DataFrame:
            return dumps.described(
                lines_by_kind[kind].where(col("line_no") > 0), "tech", "dump_date"
            )

        return {
            **{
                name: prepare_records_for_storage(get_data_lines(tech), tech)
                for tech, name in RECORD_TABLES.items()
            },
            LINE_QUARANTINE: get_rejected_lines(get_data_lines(NO_RECORD)),
            UNLISTED_LINES_TABLE: lines_by_kind[NO_DUMP]
            .join(file_listing, "file_id", "left_anti")
            .distinct(),
        }

    tables = {
        name: AppendTable(spark, f"{path}/{name}", df.schema, ["file_id", "line_no"])
        for name, df in route_lines(
            _classify_lines(create_empty_df(spark, line_stream.schema), dumps)
        ).items()
    }

    def write_batch(batch_df: DataFrame) -> None:
        # One open writer per kind lets tasks skip the sort. This affects only the stream's session.
        batch_df.sparkSession.conf.set(MAX_FILE_WRITERS_SETTING, len(LINE_KINDS) + 1)
        # A batch may be an entire backlog. Caching would store its text uncompressed and make every
        # reader fetch all of it. Staging allows column pruning and partition pruning by kind.
        lines = staged(_classify_lines(batch_df, dumps), ["kind"])
        try:
            file_filter = build_pushdown_filter(lines, "file_id")
            append_tasks = [
                partial(tables[name].add, df, file_filter)
                for name, df in route_lines(lines).items()
            ]
            run_concurrently(spark, append_tasks)
        finally:
            drop_staged_tables(lines)

    process_available_batches(line_stream, path, write_batch)

    ingested_df = union_by_name(
        table.read() for name, table in tables.items() if name != UNLISTED_LINES_TABLE
    )
    counts = ingested_df.groupBy("file_id").agg(
        count_if(isnull("reason")).alias("records"),
        count("reason").alias("rejected"),
        count_distinct("Site").alias("sites"),
    )
    return dumps.files.select("file_id", "tech", "dump_date").join(counts, "file_id")


def _classify_lines(lines: DataFrame, dumps: Dumps) -> DataFrame:
    """Add a ``kind`` column that assigns each line one of ``LINE_KINDS``."""
    tech_lookup = dumps.files.select("file_id", "tech")
    lines_with_tech = lines.join(
        broadcast(tech_lookup) if dumps.is_small else tech_lookup, "file_id", "left"
    )
    kind = when(isnull("tech"), NO_DUMP).when(isnull("reason"), col("tech"))
    return validate_lines(lines_with_tech).select(
        *lines.columns, kind.otherwise(NO_RECORD).alias("kind")
    )
