"""Change detection between consecutive dumps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    count_if,
    datediff,
    desc,
    explode,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    struct,
    when,
)

from mastbook.operators.frames import create_named_map
from mastbook.schemas import LTE
from mastbook.sources.dumps import Dumps
from mastbook.sources.tables import SourceLike

COMPARED_PARAMETERS = (
    "CellName",
    "eutraCelId",
    "FreqBW",
    "phyCellId",
    "pMax",
    "dlMimoMode",
    "administrativeState",
    "cellBarred",
    "primPlmnCellres",
    "TXRX",
)

# Split a module summary only on spaces before a count, since product names may contain spaces.
_ENTRY_SEPARATOR = " (?=[0-9]+x)"
_ENTRY = r"(?s)\A([0-9]{1,9})x(.+)\z"


def get_states_per_dump(
    dumps: Dumps, key: str, columns: Sequence[str], filled: bool = False
) -> DataFrame:
    """Return ``columns`` from the first record of each cell or station in each LTE dump.

    If ``filled`` is true, records with a null in any of ``columns`` are skipped.
    """
    records = dumps.of(LTE).records(key, *columns)
    first_record = min_by(struct(*columns), "line_no").alias("first")
    return (
        records.dropna(subset=[key, *columns] if filled else [key])
        .groupBy(key, "dump_date")
        .agg(first_record)
        .select(key, "dump_date", "first.*")
    )


def dump_diff(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return cells added, removed or changed between the two latest LTE dumps, by parameter."""
    dumps = Dumps.open(spark, source).of(LTE).primary()
    latest_ids = [
        file.file_id for file in dumps.files.orderBy(desc("dump_date")).head(2)
    ]
    new_id, old_id = latest_ids if len(latest_ids) == 2 else (None, None)
    records = dumps.where(col("file_id").isin(old_id, new_id)).records(
        "CELLID", *COMPARED_PARAMETERS
    )
    values = array(*[col(name).cast("string") for name in COMPARED_PARAMETERS])
    value_aggs = [
        min_by(values, when(col("file_id") == file_id, col("line_no"))).alias(side)
        for side, file_id in (("old_value", old_id), ("new_value", new_id))
    ]
    cells = records.where(isnotnull("CELLID")).groupBy("CELLID").agg(*value_aggs)

    old, new = col("old_value"), col("new_value")
    is_changed = ~old.eqNullSafe(new)
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    value_pairs = arrays_zip(
        lit(list(COMPARED_PARAMETERS)).alias("parameter"), old, new
    )
    return (
        cells.where(is_changed)
        .select("CELLID", change_type.alias("change"), inline_outer(value_pairs))
        .where(isnull("parameter") | is_changed)
        .fillna({"parameter": "*"})
        .select("CELLID", "parameter", "change", old, new)
    )


def network_growth(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count LTE cells and sites per layer and dump, with first-seen cells and the net change."""
    records = (
        Dumps.open(spark, source).of(LTE).primary().records("CELLID", "Layer", "Site")
    )
    entities = create_named_map({"cell": col("CELLID"), "site": col("Site")})
    # Collect the dump dates for both cells and sites in a single shuffle.
    observations = (
        records.dropna(subset=["CELLID", "Layer"])
        .select("dump_date", "Layer", explode(entities).alias("kind", "member"))
        .where(isnotnull("member"))
        .groupBy("Layer", "kind", "member")
        .agg(
            posexplode(sort_array(collect_set("dump_date"))).alias(
                "earlier", "dump_date"
            )
        )
    )
    is_cell = col("kind") == "cell"
    totals = observations.groupBy("dump_date", "Layer").agg(
        count_if(is_cell).alias("cells"),
        count_if(~is_cell).alias("sites"),
        count_if(is_cell & (col("earlier") == 0)).alias("new_cells"),
    )
    previous_count = lag("cells").over(Window.partitionBy("Layer").orderBy("dump_date"))
    return totals.withColumn("cell_change", col("cells") - previous_count)


def locked_cell_spells(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each continuous period an LTE cell was locked; ``ended_on`` is null if ongoing."""
    states = get_states_per_dump(
        Dumps.open(spark, source).primary(), "CELLID", ["administrativeState", "Site"]
    )
    is_locked = col("administrativeState").eqNullSafe("locked")
    # Gaps and islands: rows in the same period share the next date the cell was not locked.
    date_desc_window = Window.partitionBy("CELLID").orderBy(desc("dump_date"))
    ended_on = F.min(when(~is_locked, col("dump_date"))).over(date_desc_window)
    first_date = F.min("dump_date")
    last_date = F.max("dump_date")
    periods = (
        states.withColumn("ended_on", ended_on)
        .where(is_locked)
        .groupBy("CELLID", "ended_on")
        .agg(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            F.count("*").alias("dumps"),
            datediff(last_date, first_date).alias("days"),
            min_by("Site", "dump_date").alias("Site"),
        )
    )
    return periods.select(
        "CELLID", "first_date", "last_date", "dumps", "days", "ended_on", "Site"
    )


def module_swaps(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the products whose module count changed since the station's previous dump."""
    inventory = get_states_per_dump(
        Dumps.open(spark, source).primary(), "MRBTS", ["RMOD"], filled=True
    )
    window = Window.partitionBy("MRBTS").orderBy("dump_date")
    lag_exprs = {"previous_date": lag("dump_date"), "previous": lag("RMOD")}
    lagged = inventory.withColumns(
        {name: expr.over(window) for name, expr in lag_exprs.items()}
    )

    key_cols = ["MRBTS", "dump_date", "previous_date"]
    summaries = create_named_map(
        {"old_count": col("previous"), "new_count": col("RMOD")}
    )
    entries = (
        lagged.where(col("previous") != col("RMOD"))
        .select(*key_cols, explode(summaries).alias("side", "tally"))
        .withColumn("entry", explode(split("tally", _ENTRY_SEPARATOR)))
        .where(col("entry").rlike(_ENTRY))
    )
    count = regexp_extract("entry", _ENTRY, 1).cast("bigint")
    product = regexp_extract("entry", _ENTRY, 2).alias("product")
    totals = [
        F.sum(when(col("side") == side, count).otherwise(0)).alias(side)
        for side in ("old_count", "new_count")
    ]
    products = entries.groupBy("MRBTS", "dump_date", product, "previous_date").agg(
        *totals
    )
    return products.where(col("old_count") != col("new_count"))
