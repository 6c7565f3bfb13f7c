"""Tests for writing dumps and for reading and archiving a dump directory."""

import csv
import logging
import os
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id
from mastbook.functions.dump_format import format_dump_name, build_header_line
from mastbook.operators.frames import union_by_name
from mastbook.schemas import UMTS, Table
from mastbook.sources.dumps import Dumps, prepare_records_for_storage
from mastbook.storage import files
from mastbook.storage.scratch import staged
from tests.support import (
    to_multiset,
    settings,
    write_tables,
)

DAY, NEXT_DAY = date(2018, 5, 7), date(2018, 5, 8)


def list_visible_names(directory):
    return sorted(
        path.name for path in directory.iterdir() if not path.name.startswith("_")
    )


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_catalog_too_large_to_broadcast_returns_same_records(spark, odd):
    large_catalog_dumps = Dumps.open(spark, odd, small_catalog=3)
    assert not large_catalog_dumps.is_small
    assert to_multiset(large_catalog_dumps.primary().records()) == to_multiset(
        Dumps.open(spark, odd).primary().records()
    )


def test_reloading_long_lines_limits_bytes_per_partition(spark, tmp_path):
    # Synthetic dump with some duplicate lines.
    line_count = 8000
    line = f"0,007,S,{'n' * 10_000},1,2,3,,,,ip"
    tables = {
        Table.DUMP_FILES: [(0, format_dump_name(UMTS, DAY), 0)],
        Table.DUMP_LINES: [
            (0, n % line_count + 1, line) for n in range(line_count + 100)
        ],
    }
    dumps = Dumps.open(spark, write_tables(tmp_path, tables)).of(UMTS)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        cells_df = dumps.cell_tables()[UMTS].withColumn("task", spark_partition_id())
        partition_bytes = [
            n
            for _, n in cells_df.groupBy("task").agg(F.sum(length("co_name"))).collect()
        ]
    assert (
        sum(partition_bytes) == line_count * 10_000
        and max(partition_bytes) <= 64_000_000
    )


def test_storing_large_dump_limits_rows_per_partition_regardless_of_shuffle_config(
    spark,
):
    # Synthetic dump with some duplicate lines.
    line_count = 400_000
    lines_df = spark.range(line_count + 50_000).select(
        lit(0).alias("file_id"),
        (col("id") % line_count + 1).alias("line_no"),
        lit("0,007,S,cell,1,2,3,,,,ip").alias("line"),
        lit(UMTS).alias("tech"),
        lit(DAY).alias("dump_date"),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        records_df = prepare_records_for_storage(staged(lines_df), UMTS).withColumn(
            "task", spark_partition_id()
        )
        row_counts = [n for _, n in records_df.groupBy("task").count().collect()]
    assert sum(row_counts) == line_count and max(row_counts) <= 200_000
