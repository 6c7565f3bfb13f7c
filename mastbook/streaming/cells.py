"""Streaming jobs that track each cell's latest settings, lock state changes and antenna layout."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, max_by, min_by, pmod, struct

from mastbook.functions.paths import path_number
from mastbook.operators.frames import with_expensive_columns
from mastbook.operators.placement import is_candidate_path
from mastbook.operators.tally import aggregate_antenna_layouts
from mastbook.schemas import ACTUAL_CONF_ID, LTE, UMTS, Table
from mastbook.sources.dumps import Dumps
from mastbook.sources.tables import SourceLike, open_source
from mastbook.storage.scratch import drop_staged_tables, resolve_output_folder, staged
from mastbook.streaming.runner import materialize_derived_table, materialize_aggregate

STATION_BUCKETS = 32

TRACKED_SETTINGS = (
    "Site",
    "CellName",
    "FreqBW",
    "phyCellId",
    "pMax",
    "dlMimoMode",
    "administrativeState",
    "cellBarred",
    "primPlmnCellres",
    "TXRX",
    "IP",
)


def stream_cell_state(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Update ``<folder>/cell_state`` with each LTE cell's first record in its latest dump."""
    dumps = Dumps.open(spark, source, streaming=True).of(LTE).primary()
    records = dumps.records("CELLID", *TRACKED_SETTINGS).where(isnotnull("CELLID"))
    sort_key = struct("dump_date", (-col("line_no")).alias("earliness"))
    latest = max_by(struct("dump_date", *TRACKED_SETTINGS), sort_key)
    cells = (
        records.groupBy("CELLID")
        .agg(latest.alias("latest"))
        .select("CELLID", "latest.*")
    )
    return materialize_aggregate(
        cells,
        ["CELLID"],
        f"{resolve_output_folder(spark, folder, 'stream')}/cell_state",
    )


def stream_lock_changes(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Update ``<folder>/lock_changes`` with the 3G cells locked or unlocked between dumps.

    A late-arriving dump is ordered by its dump date, and may insert, update or delete rows.
    """
    cell_keys = ["co_dn", "co_name"]
    dumps = Dumps.open(spark, source, streaming=True).of(UMTS).primary()
    records = dumps.records(*cell_keys, "wcel_acs_31").dropna()
    first_state = min_by("wcel_acs_31", "line_no").alias("new_state")
    states = records.groupBy(*cell_keys, "dump_date").agg(first_state)

    def detect_state_changes(state_history: DataFrame) -> DataFrame:
        cell_window = Window.partitionBy(*cell_keys).orderBy("dump_date")
        transitions = state_history.select(
            *cell_keys,
            "dump_date",
            lag("dump_date").over(cell_window).alias("previous_date"),
            lag("new_state").over(cell_window).alias("old_state"),
            "new_state",
        )
        return transitions.where(col("old_state") != col("new_state"))

    path = f"{resolve_output_folder(spark, folder, 'stream')}/lock_changes"
    bucketed_states = states.withColumn(
        "bucket", pmod(F.hash("co_dn"), STATION_BUCKETS)
    )
    return materialize_derived_table(
        bucketed_states,
        ["bucket", *cell_keys, "dump_date"],
        cell_keys,
        "bucket",
        detect_state_changes,
        path,
    )


def stream_cell_txrx(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Update ``<folder>/cell_txrx`` with each cell's antenna layout from the channel rows so far.

    Object paths are parsed once per run, so micro-batches join only against the extracted ids.
    """
    tables = open_source(spark, source)
    parsed_objects = with_expensive_columns(
        tables.read(Table.OBJECTS).where(is_candidate_path([Table.CHANNELS])),
        station=path_number("co_dn", "MRBTS"),
        cell=path_number("co_dn", "LCELL"),
    )
    cell_lookup = staged(
        parsed_objects.select(
            col("co_gid").alias("obj_gid"), "station", "cell"
        ).dropna()
    )
    channels = tables.stream(Table.CHANNELS).where(col("conf_id") == ACTUAL_CONF_ID)
    path = f"{resolve_output_folder(spark, folder, 'stream')}/cell_txrx"
    layouts = materialize_aggregate(
        aggregate_antenna_layouts(channels.join(cell_lookup, "obj_gid")),
        ["CELLID"],
        path,
    )
    drop_staged_tables(cell_lookup)
    return layouts
