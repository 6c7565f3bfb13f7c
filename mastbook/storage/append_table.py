"""An append-only Parquet table with idempotent writes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mastbook.operators.frames import create_empty_df
from mastbook.storage.files import list_names, save_table


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build an ``IN`` filter for predicate pushdown from a column's distinct values in ``df``.

    The values are collected to the driver. Use a dump-level column, such as the dump's id or date,
    so that there are never more values than files in the folder listing.
    """
    return col(column).isin(
        [value for (value,) in df.select(column).distinct().collect()]
    )


class AppendTable:
    """An append-only table in which each load is published as the folder ``load=<n>``.

    Incoming rows are deduplicated against stored keys, so replaying a load, e.g. after a restart,
    adds no rows. Keys must be non-null, and rows with the same key must be identical.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Read all currently stored rows."""
        if load_paths := self._loads():
            return self.spark.read.schema(self.schema).parquet(*load_paths.values())
        return create_empty_df(self.spark, self.schema)

    def add(self, df: DataFrame, within: Column) -> None:
        """Append the rows whose keys aren't stored yet. ``df`` must already be deduplicated.

        ``within`` is a predicate that every row of ``df`` must satisfy. Only stored rows that match
        it are compared, so the scan can skip the rest using Parquet statistics.
        """
        new_df = df.join(self.read().where(within), self.keys, "left_anti")
        load_id = max(self._loads(), default=-1) + 1
        save_table(new_df.select(*self.schema.names), f"{self.path}/load={load_id}")

    def _loads(self) -> dict[int, str]:
        names = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith("load=")
        ]
        return {
            int(name.removeprefix("load=")): f"{self.path}/{name}" for name in names
        }
