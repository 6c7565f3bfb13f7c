"""Aggregate hardware inventories into one summary string per station or cell."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    sort_array,
    struct,
)

from mastbook.functions.paths import build_cell_key
from mastbook.functions.radio import antenna_text, decode_label


def summarise_value_counts(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return one row per key with its value counts as a string like ``3xA 1xB``, sorted by value.

    Rows are counted before ``collect_list``, so each key collects only one entry per distinct
    value, however many rows it has.
    """
    entry = concat(count("*").cast("string"), lit("x"), value_col)
    value_counts = df.groupBy(key_col, value_col).agg(entry.alias("entry"))
    entries = sort_array(collect_list(struct(value_col, "entry")))["entry"]
    return value_counts.groupBy(key_col).agg(array_join(entries, " ").alias(output_col))


def aggregate_antenna_layouts(channels: DataFrame) -> DataFrame:
    """Count resolved channel rows by cell and direction, for batch or streaming input.

    Returns ``CELLID``, ``tx_channels``, ``rx_channels`` and the formatted layout ``TXRX``. Channels
    with an unknown direction are ignored.
    """
    direction = decode_label("ch_direction")
    tx_count = count_if(direction == "TX")
    rx_count = count_if(direction == "RX")
    return (
        channels.where(direction.isNotNull())
        .groupBy(build_cell_key("station", "cell").alias("CELLID"))
        .agg(
            tx_count.alias("tx_channels"),
            rx_count.alias("rx_channels"),
            antenna_text(tx_count, rx_count).alias("TXRX"),
        )
    )
