"""Streaming jobs that track each site's availability, IP addresses and co-located stations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    date_sub,
    datediff,
    isnotnull,
    lit,
    pmod,
    size,
)

from mastbook.operators.frames import union_by_name
from mastbook.operators.joins import salted_join
from mastbook.operators.line_counts import line_bitmap_bucket, count_lines_in_bucket
from mastbook.schemas import TECH_COLUMN_MAPPING, LTE, UMTS
from mastbook.sources.dumps import Dumps
from mastbook.sources.tables import SourceLike
from mastbook.storage.append_table import AppendTable, build_pushdown_filter
from mastbook.storage.scratch import drop_staged_tables, resolve_output_folder, staged
from mastbook.streaming.runner import (
    process_available_batches,
    materialize_derived_table,
    materialize_aggregate,
)

# Periods are tumbling windows aligned to the origin date, extending both before and after it.
PERIOD_DAYS = 28
PERIOD_ORIGIN = date(2018, 1, 1)


def stream_site_availability(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Update ``<folder>/site_availability`` with off-air LTE counts per site and four-week period.

    Lines are deduplicated with bitmaps, so streaming state holds one bit per line instead of a row.
    """
    dumps = Dumps.open(spark, source, streaming=True).of(LTE).primary()
    records = dumps.records("Site", "administrativeState", "cellBarred").where(
        isnotnull("Site")
    )
    days_into_period = pmod(datediff("dump_date", lit(PERIOD_ORIGIN)), PERIOD_DAYS)
    is_locked = col("administrativeState").isin("locked", "shutting down")
    is_off_air = is_locked | (col("cellBarred") == "barred")
    group_keys = ["period_start", "Site"]
    bucket_counts = (
        records.withColumn("period_start", date_sub("dump_date", days_into_period))
        .groupBy(*group_keys, "file_id", line_bitmap_bucket())
        .agg(
            count_lines_in_bucket().alias("lines"),
            count_lines_in_bucket(is_off_air).alias("off_air"),
        )
    )

    def aggregate_availability(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*group_keys).agg(
            F.sum("lines").alias("records"),
            F.sum("off_air").alias("off_air_records"),
            (F.sum("off_air") / F.sum("lines")).alias("off_air_share"),
        )

    path = f"{resolve_output_folder(spark, folder, 'stream')}/site_availability"
    return materialize_derived_table(
        bucket_counts,
        [*group_keys, "file_id", "word"],
        group_keys,
        "period_start",
        aggregate_availability,
        path,
    )


def stream_site_ips(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Update ``<folder>/site_ips`` with each site's IP addresses and their first and last dates."""
    keys = ["Site", "tech", "IP"]
    records = (
        Dumps.open(spark, source, streaming=True)
        .primary()
        .records("Site", "IP")
        .dropna()
    )
    dates = collect_set("dump_date")
    addresses = records.groupBy(*keys).agg(
        array_min(dates).alias("first_seen"),
        array_max(dates).alias("last_seen"),
        size(dates).cast("bigint").alias("dumps"),
    )
    return materialize_aggregate(
        addresses, keys, f"{resolve_output_folder(spark, folder, 'stream')}/site_ips"
    )


def stream_station_pairing(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Update ``<folder>/station_pairs`` with LTE and 3G stations that share a site on a dump date.

    Either side may arrive arbitrarily late, so stations are buffered in a stored table. A
    stream-stream join would put all the state for a skewed site in a single task.
    """
    path = f"{resolve_output_folder(spark, folder, 'stream')}/station_pairs"
    records = (
        Dumps.open(spark, source, streaming=True).primary().records("Site", "station")
    )
    station_stream = records.select("dump_date", "Site", "tech", "station").dropna()
    station_table = AppendTable(
        spark, f"{path}/_stations", station_stream.schema, station_stream.columns
    )
    pair_schema = _join_colocated_stations(
        station_table.read(), station_table.read()
    ).schema
    pair_table = AppendTable(spark, path, pair_schema, pair_schema.names)

    def write_batch(batch_df: DataFrame) -> None:
        incoming_df = staged(batch_df.distinct())
        date_filter = build_pushdown_filter(incoming_df, "dump_date")
        existing_df = station_table.read().where(date_filter)
        new_df = incoming_df.join(existing_df, incoming_df.columns, "left_anti")
        # Write pairs first: until the stations are stored, a replayed batch still treats them as new.
        pair_table.add(
            union_by_name(
                [
                    _join_colocated_stations(
                        new_df, union_by_name([existing_df, new_df])
                    ),
                    _join_colocated_stations(existing_df, new_df),
                ]
            ),
            date_filter,
        )
        station_table.add(incoming_df, date_filter)
        drop_staged_tables(incoming_df)

    process_available_batches(station_stream, path, write_batch)
    return pair_table.read()


def _join_colocated_stations(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join LTE stations in ``left_df`` to 3G stations in ``right_df`` on dump date and site."""
    join_keys = ["dump_date", "Site"]
    lte_df, umts_df = (
        df.where(col("tech") == tech).select(
            *join_keys, col("station").alias(TECH_COLUMN_MAPPING["station"][tech])
        )
        for tech, df in ((LTE, left_df), (UMTS, right_df))
    )
    return salted_join(lte_df, umts_df, join_keys).withColumnRenamed("co_dn", "WBTS")
