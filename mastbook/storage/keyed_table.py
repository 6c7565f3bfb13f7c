"""A versioned Parquet table that supports upserts and deletes by key."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from mastbook.operators.frames import create_empty_df, union_by_name
from mastbook.operators.joins import lookup_join
from mastbook.storage.files import list_names, save_table, get_size_bytes

CHANGES_PER_SNAPSHOT = 8

_SNAPSHOT, _CHANGE = "snapshot", "change"
_CHANGE_FIELDS = [
    StructField("_removed", BooleanType()),
    StructField("_version", IntegerType()),
]


class KeyedTable:
    """A merge-on-read table: a snapshot plus versioned change sets, each in its own folder.

    A change set holds only the affected keys, so its cost is independent of the table size. It is
    committed by one atomic rename, so readers never see a partial update. A key may have any
    number of rows. Earlier versions stay readable until they are deleted.

    Changes are compacted into a new snapshot only once they are as large as the previous one, so
    compaction never costs more than they did. ``partition_by`` lists the key columns that
    partition every folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.partition_by = list(partition_by)

    def version(self) -> int | None:
        """Return the latest version, starting at 0, or ``None`` if nothing has been written."""
        return max((version for _, version in self._stored()), default=None)

    def read(
        self, version: int | None = None, within: Column | None = None
    ) -> DataFrame:
        """Read the latest or given version, optionally filtered by the key predicate ``within``."""
        snapshot_path, change_paths = self._folders(version)
        if snapshot_path is None:
            return create_empty_df(self.spark, self.schema)
        snapshot_df = self._scan([snapshot_path], self.schema, within)
        if not change_paths:
            return snapshot_df
        changes_df = self._scan(
            change_paths, StructType([*self.schema, *_CHANGE_FIELDS]), within
        )
        latest_versions = changes_df.groupBy(*self.keys).agg(
            F.max("_version").alias("_version")
        )
        if len(change_paths) > 1:
            changes_df = lookup_join(
                changes_df, latest_versions, latest_versions.columns, "left_semi"
            )
        unchanged_df = lookup_join(snapshot_df, latest_versions, self.keys, "left_anti")
        return unchanged_df.unionByName(self._rows_in(changes_df))

    def replace(self, df: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Upsert ``df``, replacing all stored rows whose keys appear in ``df`` or ``cleared``.

        ``df`` is evaluated once. The returned DataFrame reads its rows back from storage.
        """
        df = df.select(*self.schema.names)
        current_version = self.version()
        if current_version is None:
            return save_table(df, self._folder(_SNAPSHOT, 0), self.partition_by)
        new_version = current_version + 1
        changes_df = df.withColumn("_removed", lit(False))
        if cleared is not None:
            changes_df = union_by_name(
                [changes_df, cleared.select(*self.keys, lit(True).alias("_removed"))]
            )
        changes_df = changes_df.withColumn("_version", lit(new_version))
        written_df = save_table(
            changes_df, self._folder(_CHANGE, new_version), self.partition_by
        )
        if self._needs_snapshot():
            save_table(
                self.read(), self._folder(_SNAPSHOT, new_version), self.partition_by
            )
        return self._rows_in(written_df)

    def _needs_snapshot(self) -> bool:
        snapshot_path, change_paths = self._folders(None)
        return len(change_paths) >= CHANGES_PER_SNAPSHOT and get_size_bytes(
            self.spark, snapshot_path
        ) <= sum(get_size_bytes(self.spark, path) for path in change_paths)

    def _scan(
        self, folders: list[str], schema: StructType, within: Column | None
    ) -> DataFrame:
        # Partition discovery supports only one root folder per scan.
        path_groups = (
            [[folder] for folder in folders] if self.partition_by else [folders]
        )
        df = union_by_name(
            self.spark.read.schema(schema).parquet(*paths) for paths in path_groups
        )
        return (df if within is None else df.where(within)).select(*schema.names)

    def _rows_in(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.where(~col("_removed")).select(*self.schema.names)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}-{version:08d}"

    def _stored(self) -> list[tuple[str, int]]:
        pattern = re.compile(f"({_SNAPSHOT}|{_CHANGE})-([0-9]+)")
        matches = map(pattern.fullmatch, list_names(self.spark, self.path))
        return [(match[1], int(match[2])) for match in matches if match]

    def _folders(self, version: int | None) -> tuple[str | None, list[str]]:
        """Return the paths of a version's base snapshot, if any, and its subsequent change sets."""
        entries = [
            (kind, n) for kind, n in self._stored() if version is None or n <= version
        ]
        if not entries:
            return None, []
        snapshot_version = max(n for kind, n in entries if kind == _SNAPSHOT)
        change_paths = [
            self._folder(kind, n) for kind, n in entries if n > snapshot_version
        ]
        return self._folder(_SNAPSHOT, snapshot_version), change_paths
