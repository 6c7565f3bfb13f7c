"""Scratch storage for intermediate results, in a folder shared by all executors."""

import logging
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mastbook.storage.files import resolve, generate_unique_name

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_working_copies: dict[DataFrame, str] = {}

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mastbook-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, folder: str | None, job: str) -> str:
    """Return ``folder`` if given, otherwise a unique output path for this run of the job."""
    output_folder = folder or f"{shared_folder(spark)}/{generate_unique_name(job)}"
    log.info("%s writes to %s", job, output_folder)
    return output_folder


def staged(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder and return the staged table.

    This truncates the lineage, survives executor loss, and gives downstream queries column pruning
    and accurate sizes for join planning. The table is deleted when the application exits, or
    earlier by ``drop_staged_tables`` or ``drop_all_staged_tables``.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{generate_unique_name('staged')}"
    df.write.parquet(path, partitionBy=list(partition_by))
    fs, hadoop_path = resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _working_copies[staged_df] = path
    return staged_df


def stage_bucketed(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Stage ``df`` as a bucketed table, so that joining or grouping by ``keys`` doesn't shuffle it.

    Spark keeps bucketing metadata only in its catalog, so the table is registered there just long
    enough to load it.
    """
    spark = df.sparkSession
    name = generate_unique_name("staged")
    path = f"{shared_folder(spark)}/{name}"
    table_name = name.replace("-", "_")
    fs, hadoop_path = resolve(spark, path)
    writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
    try:
        writer.saveAsTable(
            table_name, "parquet", path=fs.makeQualified(hadoop_path).toString()
        )
        staged_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    fs.deleteOnExit(hadoop_path)
    _working_copies[staged_df] = path
    return staged_df


def write_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitioning and row order."""
    sc = df.sparkSession.sparkContext
    folder = shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def drop_staged_tables(*copies: DataFrame) -> None:
    """Delete the given staged tables after their last use. Other DataFrames are ignored."""
    for df in copies:
        if path := _working_copies.pop(df, None):
            fs, hadoop_path = resolve(df.sparkSession, path)
            fs.delete(hadoop_path, True)


def drop_all_staged_tables(spark: SparkSession) -> None:
    """Delete all of a session's staged tables to free space between jobs.

    DataFrames that depend on them can't be read afterwards. Published output isn't affected.
    """
    drop_staged_tables(
        *[df for df in list(_working_copies) if df.sparkSession is spark]
    )
