"""Helpers for building small tables and comparing results."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastbook.definitions import build_definition_sql
from mastbook.schemas import SCHEMAS, Table

# Lower the AQE thresholds so test-sized partitions can count as skewed, without forcing a split.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": 32,
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at(
    module: ModuleType, function: str, call: int, after: bool = False
) -> Iterator[None]:
    """Patch a module's function to raise ``Stopped`` on invocation number ``call`` (1-based).

    That invocation runs the original function first only if ``after`` is true.
    """
    original = getattr(module, function)
    call_counter = count(1)

    def wrapper(*args):
        if next(call_counter) != call:
            return original(*args)
        if after:
            original(*args)
        raise Stopped

    with patch.object(module, function, wrapper):
        yield


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """A small DataFrame, with its columns and types given as in ``key int, name string``."""
    return spark.createDataFrame(_to_arrow_table(rows, StructType.fromDDL(schema_ddl)))


def append_rows(source_dir: Path | str, table: Table, rows: Iterable[tuple]) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = Path(source_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, SCHEMAS[table]), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(source_dir: Path, tables: Mapping[Table, Iterable[tuple]]) -> str:
    """Write all source tables and return the directory path. Omitted tables are written empty."""
    for table in Table:
        append_rows(source_dir, table, tables.get(table, ()))
    return str(source_dir)


def read_tables(source_dir: str) -> dict[Table, list[tuple]]:
    """Read the rows of every table in a source directory."""
    arrow_tables = {
        table: pq.read_table(f"{source_dir}/{table}.parquet") for table in Table
    }
    return {
        table: [tuple(r.values()) for r in data.to_pylist()]
        for table, data in arrow_tables.items()
    }


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view per source table and disk spilling disabled."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for table in Table:
        path = Path(source_dir) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table)
    return connection


def run_reference_query(source_dir: str, name: str) -> list[dict]:
    """Run the named SQL definition on the source tables in DuckDB and return rows as dicts."""
    with connect_duckdb(source_dir) as connection:
        result = connection.sql(build_definition_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    values = (row.values() if isinstance(row, dict) else row for row in collected)
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in values
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
