"""Reading object paths such as ``PLMN-PLMN/MRBTS-100007/LNBTS-100007/LNCEL-11``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    concat,
    contains,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    startswith,
    substring_index,
    transform,
    when,
)

SEPARATOR = "/"


def path_number(path: Column | str, tag: str) -> Column:
    """Extract the digits from the first ``<tag>-<digits>`` match; null if there is none.

    The result is a string, because ``0100`` and ``100`` are different stations.
    """
    return get(regexp_extract_all(path, lit(f"{tag}-([0-9]+)")), 0)


def build_cell_key(station: Column | str, cell: Column | str) -> Column:
    """Build ``<station>-<cell>``, the join key between a cell and its antenna channels."""
    return concat(station, lit("-"), cell)


def extract_station(cell_key: Column | str) -> Column:
    """Extract the station number from a cell key."""
    return substring_index(cell_key, "-", 1)


def extract_cell_number(cell_key: Column | str) -> Column:
    """Extract the cell number from a cell key."""
    return substring_index(cell_key, "-", -1)


def count_segments(path: Column | str) -> Column:
    """Count the path segments, including empty ones."""
    return octet_length(path) - octet_length(replace(path, lit(SEPARATOR))) + 1


def extract_top_segment(path: Column | str) -> Column:
    """Extract the segment below the network root, which identifies the station or controller."""
    second_segment = substring_index(substring_index(path, SEPARATOR, 2), SEPARATOR, -1)
    return when(contains(path, lit(SEPARATOR)), second_segment)


def extract_object_class(path: Column | str) -> Column:
    """Extract the object class, such as ``LNCEL``, from the last path segment."""
    return substring_index(substring_index(path, SEPARATOR, -1), "-", 1)


def is_descendant_of(path: Column | str, ancestor: Column | str) -> Column:
    """Check whether ``path`` extends ``ancestor`` by one or more segments."""
    return startswith(path, concat(ancestor, lit(SEPARATOR)))


def ancestor_paths(path: Column | str) -> Column:
    """Return an array of all ancestors of ``path``."""
    separators = array_repeat(lit(SEPARATOR), count_segments(path) - 1)
    return transform(
        separators,
        lambda sep, index: call_function("substring_index", path, sep, index + 1),
    )
