"""Apply a plan to stored tables incrementally, writing only the affected data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from mastbook.operators.dictionary import (
    stage_distinct_keys,
    stage_related_objects,
    get_station_parents,
    get_child_stations,
)
from mastbook.operators.frames import union_by_name
from mastbook.operators.joins import lookup_join
from mastbook.plans.cells.network import (
    HARDWARE_TABLES,
    WIDE_TABLES,
    Network,
    StagedResolvedTables,
    read_object_dictionary,
)
from mastbook.schemas import (
    ACTUAL_CONF_ID,
    CELL_TABLE_SCHEMAS,
    LTE,
    Table,
    get_parameter_columns,
)
from mastbook.sources.tables import Source, SourceLike, open_source
from mastbook.storage.files import exists, save_table
from mastbook.storage.keyed_table import KeyedTable
from mastbook.storage.scratch import resolve_output_folder

FIRST_PLAN_CONF_ID = 2
PLANNED_STATIONS = "_planned_stations"


def plan_apply(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    plan: int = FIRST_PLAN_CONF_ID,
) -> DataFrame:
    """Upsert a plan into the LTE cell settings stored in ``<folder>/lte_cell_settings``.

    The table is initialised from the actual settings. Rows are deduplicated by keeping the greatest
    per cell. Returns the merged table, with each row's ``action`` relative to the initial version.
    """
    cell_settings = open_source(spark, source).read(Table.LTE_CELLS)
    values = struct(*get_parameter_columns(Table.LTE_CELLS))

    def get_settings(conf_id: int) -> DataFrame:
        by_cell = cell_settings.where(col("conf_id") == conf_id).groupBy("obj_gid")
        return by_cell.agg(F.max(values).alias("values")).select("obj_gid", "values.*")

    planned = get_settings(plan)
    path = f"{resolve_output_folder(spark, folder, 'plan_apply')}/lte_cell_settings"
    target = KeyedTable(spark, path, planned.schema, ["obj_gid"])
    if target.version() is None:
        target.replace(get_settings(ACTUAL_CONF_ID))
    target.replace(planned)

    initial = target.read(version=0).select("obj_gid", values.alias("before"))
    action = (
        when(isnull("before"), "inserted")
        .when(values == col("before"), "unchanged")
        .otherwise("updated")
    )
    return (
        target.read()
        .join(initial, "obj_gid", "left")
        .withColumn("action", action)
        .drop("before")
    )


def lte_wide_refresh(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    plan: int = FIRST_PLAN_CONF_ID,
) -> DataFrame:
    """Incrementally refresh the wide table in ``<folder>/lte_wide`` with a plan, and return it.

    If the table doesn't exist, it is built from the actual settings. In each settings table, an
    object's planned rows then replace its actual rows, and any previous plan is reverted. Only
    the stations that either plan can affect are rebuilt and replaced. Actual and planned rows
    are resolved together, so the refresh takes a single pass over the object dictionary.
    """
    tables = open_source(spark, source)
    path = f"{resolve_output_folder(spark, folder, 'lte_wide_refresh')}/lte_wide"
    wide = KeyedTable(spark, path, CELL_TABLE_SCHEMAS[LTE], ["MRBTS"])
    network = _read_actual_and_planned(tables, plan)
    if wide.version() is None:
        wide.replace(_select_configuration(network, ACTUAL_CONF_ID).lte_wide())

    # Save a version's planned stations before committing it, so a crash can't lose them.
    current_path, next_path = (
        f"{path}/{PLANNED_STATIONS}/{wide.version() + i}" for i in (0, 1)
    )
    affected = save_table(_find_affected_stations(network, plan), next_path)
    if exists(spark, current_path):
        affected = stage_distinct_keys(
            affected.union(spark.read.schema(affected.schema).parquet(current_path))
        )
    if not affected.isEmpty():
        wide.replace(
            _apply_plan(network, plan, affected).lte_wide(),
            cleared=affected.toDF("MRBTS"),
        )
    return wide.read()


def _read_actual_and_planned(tables: Source, plan: int) -> Network:
    """Read actual and planned settings, resolving wide-table inputs in the object dictionary."""

    def read_settings(table: Table) -> DataFrame:
        return tables.read(table).where(col("conf_id").isin(ACTUAL_CONF_ID, plan))

    get_resolved = StagedResolvedTables(
        {t: read_settings(t) for t in WIDE_TABLES}, read_object_dictionary(tables)
    ).rows_of
    return Network(
        lambda table: (
            get_resolved(table) if table in WIDE_TABLES else read_settings(table)
        )
    )


def _select_configuration(network: Network, conf_id: int) -> Network:
    return Network(
        lambda table: network.rows_of(table).where(col("conf_id") == conf_id)
    )


def _find_affected_stations(network: Network, plan: int) -> DataFrame:
    """Return the stations whose wide-table rows a plan can change.

    Cell and barring rows are attributed to the stations in the paths of their cell's carriers,
    which may differ from the station in their own path.
    """
    get_planned = _select_configuration(network, plan).rows_of
    barring_parents = get_planned(Table.BARRING).select("co_parent_gid")
    cells = stage_distinct_keys(
        barring_parents.union(get_planned(Table.LTE_CELLS).select("obj_gid"))
    )
    hardware_stations = [
        get_planned(table).select("station") for table in HARDWARE_TABLES
    ]
    return (
        union_by_name(
            [
                get_child_stations(network.rows_of(Table.CARRIERS), cells),
                *hardware_stations,
            ]
        )
        .distinct()
        .dropna()
    )


def _apply_plan(network: Network, plan: int, stations: DataFrame) -> Network:
    """Return the network for the given stations, with planned rows replacing actual ones."""
    is_actual = col("conf_id") == ACTUAL_CONF_ID
    is_planned = col("conf_id") == plan
    cells = stage_distinct_keys(
        get_station_parents(network.rows_of(Table.CARRIERS), stations)
    )
    barring = stage_related_objects(network.rows_of(Table.BARRING), stations, cells)

    def get_merged_rows(table: Table) -> DataFrame:
        df = barring if table == Table.BARRING else network.rows_of(table)
        if table in HARDWARE_TABLES:
            df = lookup_join(df, stations, ["station"], "semi")
        planned = df.where(is_planned)
        planned_ids = planned.select("obj_gid").distinct()
        return planned.unionByName(
            lookup_join(df.where(is_actual), planned_ids, ["obj_gid"], "anti")
        )

    return Network(get_merged_rows)
