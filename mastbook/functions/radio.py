"""Column expressions that derive sites, layers, carriers and labels from raw settings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    create_map,
    get,
    lit,
    substring,
    substring_index,
    try_element_at,
    when,
)

from mastbook.codebooks import CELLS_PER_LAYER, LABELS, LAYERS

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def map_value(value: Column | str, mapping: Mapping) -> Column:
    """Look up ``value`` in ``mapping``; null if the value is null or unmapped."""
    lookup_map = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return try_element_at(lookup_map, value)


def decode_label(coded_column: str) -> Column:
    """Map a source column's integer codes to their labels."""
    return map_value(coded_column, LABELS[coded_column])


def site_of(cell_name: Column | str) -> Column:
    """Extract the site code (characters 2-9) from a cell name."""
    return substring(cell_name, 2, 8)


def extract_market(site: Column | str) -> Column:
    """Extract the market (the first two characters) from a site code."""
    return substring(site, 1, 2)


def layer_names() -> Column:
    """Return an array of all layer names in numbering order."""
    return lit(list(LAYERS))


def layer_of(cell_number: Column) -> Column:
    """Return the frequency layer for a cell number; null outside the numbering plan."""
    in_range = cell_number.between(1, CELLS_PER_LAYER * len(LAYERS))
    return when(
        in_range, get(layer_names(), ((cell_number - 1) / CELLS_PER_LAYER).cast("int"))
    )


def carrier_text(channel: Column, bandwidth_tenths: Column) -> Column:
    """Format channel and bandwidth (MHz) as ``2050/10`` or ``675/1.4``; null if either is null."""
    bandwidth_mhz = bandwidth_tenths / 10
    bandwidth_str = when(
        bandwidth_tenths % 10 == 0, bandwidth_mhz.cast("int").cast("string")
    ).otherwise(bandwidth_mhz.cast("decimal(10,1)").cast("string"))
    return concat(channel.cast("string"), lit("/"), bandwidth_str)


def extract_channel(carrier: Column | str) -> Column:
    """Extract the channel from a carrier string. 3G carriers contain only the channel."""
    return substring_index(carrier, "/", 1)


def extract_bandwidth_mhz(carrier: Column | str) -> Column:
    """Extract the bandwidth in MHz from an LTE carrier string as a decimal."""
    return substring_index(carrier, "/", -1).cast("decimal(10,1)")


def antenna_text(tx_count: Column, rx_count: Column) -> Column:
    """Format channel counts as, for example, ``2TX4RX``, omitting directions with no channels."""
    counts = {"TX": tx_count, "RX": rx_count}
    parts = [
        when(n > 0, concat(n.cast("string"), lit(name))) for name, n in counts.items()
    ]
    return concat_ws("", *parts)


def is_usable_ipv4(address: Column) -> Column:
    """Check whether the whole string is a canonical dotted IPv4 address other than ``0.0.0.0``."""
    return address.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z") & (address != "0.0.0.0")
