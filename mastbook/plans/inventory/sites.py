"""Site-level reports on technologies, layers and cell states, with one row per site."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    when,
)

from mastbook.codebooks import BARRED_STATES, LAYERS, LOCKED_STATES, RESERVED_STATES
from mastbook.operators.frames import union_by_name
from mastbook.operators.site_reports import drive_test_list
from mastbook.plans.cells.network import ALL_TABLES, HARDWARE_TABLES, read_network
from mastbook.schemas import LTE, UMTS, Table
from mastbook.sources.tables import SourceLike

# States that keep a cell off air, mapped to their column name and matching labels.
BLOCKING_STATES = {
    "locked": ("administrativeState", LOCKED_STATES),
    "barred": ("cellBarred", BARRED_STATES),
    "reserved": ("primPlmnCellres", RESERVED_STATES),
}


def site_technology_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Classify each site as LTE only, 3G only or both, with its cell and station counts."""
    network = read_network(spark, source, (*HARDWARE_TABLES, Table.UMTS_CELLS))
    lte = network.equipped_carriers().select("Site", "MRBTS", "CELLID")
    umts = network.umts_cells().select("Site", "co_dn", "co_name")
    cells = union_by_name([lte, umts]).where(isnotnull("Site")).distinct()
    stations = cells.groupBy("Site", "MRBTS", "co_dn").agg(
        count("CELLID").alias("lte_cells"), count("co_name").alias("umts_cells")
    )
    coverage = (
        when(count("co_dn") == 0, "LTE only")
        .when(count("MRBTS") == 0, "3G only")
        .otherwise("both")
    )
    return stations.groupBy("Site").agg(
        F.sum("lte_cells").alias("lte_cell_count"),
        count("MRBTS").alias("lte_stations"),
        F.sum("umts_cells").alias("umts_cell_count"),
        count("co_dn").alias("umts_stations"),
        coverage.alias("coverage"),
    )


def site_drive_test_readiness(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report whether all of a site's cells are on air, with locked, barred and reserved counts.

    A cell with a null state and no known blocking state counts as unknown, so its site isn't ready.
    """

    def any_match(condition: Column) -> Column:
        return count_if(condition) > 0

    flags = {
        state: any_match(col(name).isin(*labels))
        for state, (name, labels) in BLOCKING_STATES.items()
    }
    is_blocked = greatest(*flags.values())
    has_null_state = any_match(
        greatest(*[isnull(name) for name, _ in BLOCKING_STATES.values()])
    )
    flags |= {
        "unknown": ~is_blocked & has_null_state,
        "on_air": ~is_blocked & ~has_null_state,
    }
    network = read_network(spark, source, ALL_TABLES)
    cells = (
        drive_test_list({LTE: network.equipped_cells(), UMTS: network.umts_cells()})
        .groupBy("Site", "tech", "station", "sector_name")
        .agg(*[flag.alias(state) for state, flag in flags.items()])
    )
    return cells.groupBy("Site").agg(
        count("*").alias("cells"),
        *[count_if(state).alias(f"{state}_cells") for state in flags],
        bool_and("on_air").alias("ready"),
    )


def site_layer_matrix(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each site's LTE cell counts pivoted by layer, for rollout tracking."""
    carriers = read_network(spark, source).carriers().where(isnotnull("Site"))
    cells = carriers.select("Site", "Layer", "CELLID").distinct()
    layer = col("Layer")
    return cells.groupBy("Site").agg(
        *[
            count_if(layer == name).alias(name.lower().replace("-", "_"))
            for name in LAYERS
        ],
        count_if(layer.isNull()).alias("no_layer"),
        count("*").alias("total"),
    )
