"""The common source interface and its Parquet implementation."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from mastbook.schemas import (
    ACTUAL_CONF_ID,
    DUMP_TABLES,
    SCHEMAS,
    SETTINGS_TABLES,
    Table,
)


class SchemaMismatchError(ValueError):
    """A declared column is missing from a source table or has an incompatible type."""


class Source(ABC):
    """Base class for sources that read tables with their declared schemas."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table."""

    @abstractmethod
    def stored_schema(self, table: Table) -> StructType:
        """Return the table's physical schema at the source."""

    def stream(self, table: Table) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        raise ValueError(f"{type(self).__name__} can't be read as a stream")

    def pinned(self) -> "Source":
        """Return this source pinned to its current snapshot, if it supports snapshots."""
        return self

    def actual(self, table: Table) -> DataFrame:
        """Read the live network's rows, excluding planned configurations from settings tables."""
        df = self.read(table)
        return (
            df.where(col("conf_id") == ACTUAL_CONF_ID)
            if table in SETTINGS_TABLES
            else df
        )

    def dump_lines(self, file_ids: Sequence[int]) -> DataFrame:
        """Read the lines of the given dumps, pushing the id filter down to the scan."""
        return self.read(Table.DUMP_LINES).where(col("file_id").isin(*file_ids))

    def dump_sizes(self, file_ids: Sequence[int]) -> dict[int, int]:
        """Return a size per dump for detecting growth, without reading the line text."""
        line_counts = self.dump_lines(file_ids).groupBy("file_id").count()
        return dict.fromkeys(file_ids, 0) | dict(line_counts.collect())

    def check(self, table: Table) -> None:
        """Validate a table against its declared schema. Extra columns are allowed."""
        stored_types = {
            field.name.lower(): field.dataType for field in self.stored_schema(table)
        }
        errors = []
        for field in SCHEMAS[table]:
            if field.name not in stored_types:
                errors.append(f"{field.name} is missing")
            elif not self.fits(stored_types[field.name], field.dataType):
                actual = stored_types[field.name].simpleString()
                expected = field.dataType.simpleString()
                errors.append(f"{field.name} is {actual}, not {expected}")
        if errors:
            raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")

    def fits(self, stored: DataType, declared: DataType) -> bool:
        """Return whether a stored type is compatible with the declared type."""
        return stored == declared


@dataclass(frozen=True)
class ParquetSource(Source):
    """Reads each table from ``<folder>/<table>.parquet``, which may be a file or a folder."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stored_schema(self, table: Table) -> StructType:
        return self.spark.read.parquet(self.path(table)).schema

    def stream(self, table: Table) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A file stream treats a plain path as a folder. A glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{table}}}.parquet")


@dataclass(frozen=True)
class CombinedSource(Source):
    """Reads the configuration tables from one source and the dumps from another."""

    configuration: Source
    dumps: Source

    def read(self, table: Table) -> DataFrame:
        return self._holder(table).read(table)

    def stored_schema(self, table: Table) -> StructType:
        return self._holder(table).stored_schema(table)

    def stream(self, table: Table) -> DataFrame:
        return self._holder(table).stream(table)

    def actual(self, table: Table) -> DataFrame:
        return self._holder(table).actual(table)

    def dump_lines(self, file_ids: Sequence[int]) -> DataFrame:
        return self.dumps.dump_lines(file_ids)

    def dump_sizes(self, file_ids: Sequence[int]) -> dict[int, int]:
        return self.dumps.dump_sizes(file_ids)

    def pinned(self) -> "CombinedSource":
        return CombinedSource(self.configuration.pinned(), self.dumps)

    def check(self, table: Table) -> None:
        self._holder(table).check(table)

    def _holder(self, table: Table) -> Source:
        return self.dumps if table in DUMP_TABLES else self.configuration


SourceLike = Source | str


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Pin a source to its current snapshot, or create a ``ParquetSource`` from a folder path."""
    return (
        source.pinned()
        if isinstance(source, Source)
        else ParquetSource(spark, str(source))
    )
