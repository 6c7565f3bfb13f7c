"""Atomic publishing of output on the cluster's file system.

Output is written to a staging path next to its target and renamed into place when complete, so an
interrupted job exposes no partial writes. The previous version is backed up in ``_replaced``. This
requires a file system with atomic folder renames, and one writer per target at a time.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

STAGING_DIR = "_drafts"
COMMITTED_DIR = "_finished"
REPLACED_DIR = "_replaced"


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    modified_at: datetime


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and sorts by timestamp."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if it doesn't exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, using only metadata."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_entries_oldest_first(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's entries by modification time, oldest first."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is no folder {folder}")
    entries = sorted(
        (status.getModificationTime(), status.getPath().getName())
        for status in fs.listStatus(hadoop_path)
    )
    return [
        FileEntry(name, datetime.fromtimestamp(millis / 1000, UTC))
        for millis, name in entries
    ]


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename ``draft`` to ``target``. Any previous version is backed up and restored on failure."""
    parent, name = _split_path(target)
    backup_path = f"{parent}/{REPLACED_DIR}/{generate_unique_name(name)}"
    try:
        if exists(spark, target):
            _move(spark, target, backup_path)
        _move(spark, draft, target)
    except BaseException:
        if exists(spark, backup_path) and not exists(spark, target):
            _move(spark, backup_path, target)
        raise


def publish_atomically(spark: SparkSession, drafts: str, folder: str) -> None:
    """Publish every entry of ``drafts`` under the same name in ``folder``, all or nothing.

    A single rename commits the staged output. If the job is interrupted after that, the next call
    to ``finish_publishing`` moves the remaining entries into place.
    """
    finish_publishing(spark, folder)
    commit_path = f"{folder}/{COMMITTED_DIR}/{generate_unique_name('drafts')}"
    _move(spark, drafts, commit_path)
    finish_publishing(spark, folder)
    fs, hadoop_path = resolve(spark, commit_path)
    fs.delete(hadoop_path, False)


def finish_publishing(spark: SparkSession, folder: str) -> None:
    """Publish any pending output that ``publish_atomically`` has committed in a folder."""
    for commit in list_names(spark, f"{folder}/{COMMITTED_DIR}"):
        for name in list_names(spark, f"{folder}/{COMMITTED_DIR}/{commit}"):
            publish(
                spark, f"{folder}/{COMMITTED_DIR}/{commit}/{name}", f"{folder}/{name}"
            )


@contextmanager
def drafting(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique staging path in ``folder``, and delete anything left there on exit."""
    staging_path = f"{folder}/{STAGING_DIR}/{generate_unique_name('draft')}"
    try:
        yield staging_path
    finally:
        fs, hadoop_path = resolve(spark, staging_path)
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path, and publish it as ``target`` if the block succeeds."""
    with drafting(spark, _split_path(target)[0]) as staging_path:
        yield staging_path
        publish(spark, staging_path, target)


def save_table(
    df: DataFrame, target: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as a Parquet table and return a DataFrame that reads it."""
    spark = df.sparkSession
    with publishing(spark, target) as staging_path:
        df.write.parquet(staging_path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(target)


def overwrite_partitions(
    df: DataFrame, target: str, column: str, values: Iterable[str]
) -> None:
    """Overwrite the given partitions of a table with ``df``, leaving other partitions unchanged.

    A listed partition with no new rows becomes empty. The values must not require path escaping.
    """
    spark = df.sparkSession
    with drafting(spark, target) as staging_path:
        df.write.parquet(staging_path, partitionBy=[column])
        for partition in (f"{column}={value}" for value in values):
            make_folder(spark, f"{staging_path}/{partition}")
            publish(spark, f"{staging_path}/{partition}", f"{target}/{partition}")


def _split_path(path: str) -> tuple[str, str]:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (parent if separator else "."), name


def _move(spark: SparkSession, origin: str, destination: str) -> None:
    make_folder(spark, _split_path(destination)[0])
    fs, source_path = resolve(spark, origin)
    if not fs.rename(source_path, resolve(spark, destination)[1]):
        raise OSError(f"could not rename {origin} to {destination}")
