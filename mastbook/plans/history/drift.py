"""Configuration drift between the live network and the latest dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnotnull, lit, when

from mastbook.operators.frames import union_by_name
from mastbook.operators.site_reports import DRIVE_TEST_COLUMNS, drive_test_list
from mastbook.plans.cells.network import ALL_TABLES, read_network
from mastbook.schemas import LTE, TECHNOLOGIES, UMTS
from mastbook.sources.dumps import Dumps
from mastbook.sources.tables import SourceLike


def live_drift(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return cells whose drive-test data in the latest dumps is stale: new, gone or changed."""
    dumps = Dumps.open(spark, source).newest()
    network = read_network(spark, source, ALL_TABLES)
    cells_by_side = {
        "live": {LTE: network.equipped_cells(), UMTS: network.umts_cells()},
        "dumped": {tech: dumps.of(tech).records() for tech in TECHNOLOGIES},
    }
    combined = union_by_name(
        drive_test_list(cells_by_side[side]).withColumn("side", lit(side))
        for side in cells_by_side
    )
    # Dumps don't distinguish an empty site from a null one, so exclude both from the comparison.
    settings = (
        combined.where(col("Site") != "")
        .groupBy("tech", *DRIVE_TEST_COLUMNS)
        .agg(*[bool_or(col("side") == side).alias(side) for side in cells_by_side])
    )
    status = (
        when(~bool_or("dumped"), "new")
        .when(~bool_or("live"), "gone")
        .when(bool_or(col("live") != col("dumped")), "changed")
    )
    cells = settings.groupBy("tech", "station", "Site", "sector_name").agg(
        status.alias("status")
    )
    return cells.where(isnotnull("status"))
