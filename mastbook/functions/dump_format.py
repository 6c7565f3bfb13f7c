"""File naming, line validation and parsing for CSV dumps.

Spark's CSV parser silently repairs stray quotes and short lines. Dumps can be truncated or edited
by hand, so lines are validated against a strict grammar and malformed ones get a reject reason.
"""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    size,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import LongType

from mastbook.schemas import CELL_TABLE_SCHEMAS, LTE, UMTS

# File name tags that identify a dump's technology. The spelling matches existing dump files.
NAME_TAGS = {LTE: "LTE_CFG_QUERRY", UMTS: "3G_CFG_QUERRY"}

_LEADING_DATE = "^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?![0-9])"
_NUMBER_OR_EMPTY = r"\A(?:-?[0-9]{1,18}(?:\.0)?)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_BARE_CONTENT = '[^",]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_BARE_CONTENT})'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT_UP_TO_COMMA = f'"?+((?<="){_QUOTED_CONTENT}|{_BARE_CONTENT})"?+,'


def format_dump_name(tech: str, dump_date: date) -> str:
    """Return the dump file name for a technology and date."""
    return f"{dump_date.isoformat()}_{NAME_TAGS[tech]}.csv"


def build_header_line(tech: str) -> str:
    """Return the expected CSV header for a technology's dump."""
    return ",".join(["", *CELL_TABLE_SCHEMAS[tech].names])


def parse_file_tech(file_name: Column) -> Column:
    """Parse the technology from a file name; null if the file is not a dump."""
    return coalesce(
        *[when(file_name.contains(tag), tech) for tech, tag in NAME_TAGS.items()]
    )


def date_in_name(file_name: Column) -> Column:
    """Parse the date prefix of a file name; null if it is missing or invalid."""
    return regexp_substr(file_name, lit(_LEADING_DATE)).try_cast("date")


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes; null if the quoting is malformed.

    Most lines contain no quotes and take a fast path that simply splits on commas.
    """
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(_CONTENT_UP_TO_COMMA))
    plain_fields = split(line, ",")
    return when(~line.contains('"'), plain_fields).when(
        line.rlike(_WELL_QUOTED_LINE), regex_fields
    )


def get_reject_reason(tech: str, line: Column, fields: Column) -> Column:
    """Return a line's first validation failure for the technology; null if the line is valid."""
    schema = CELL_TABLE_SCHEMAS[tech]
    numeric_fields = [
        _get_raw_field(tech, name, fields)
        for name in schema.names
        if _is_numeric_column(tech, name)
    ]
    numbers_valid = reduce(
        operator.and_, [field.rlike(_NUMBER_OR_EMPTY) for field in numeric_fields]
    )
    return (
        when(line == "", "blank")
        .when(fields.isNull(), "quoting")
        .when(size(fields) != len(schema) + 1, "field_count")
        .when(~numbers_valid, "number")
    )


def parse_field(tech: str, column_name: str, fields: Column) -> Column:
    """Parse one field of a valid record into its schema type. Empty fields become null."""
    raw_value = _get_raw_field(tech, column_name, fields)
    if _is_numeric_column(tech, column_name):
        return substring_index(raw_value, ".", 1).try_cast("bigint")
    return when(raw_value != "", replace(raw_value, lit('""'), lit('"')))


def _get_raw_field(tech: str, column_name: str, fields: Column) -> Column:
    return get(fields, CELL_TABLE_SCHEMAS[tech].names.index(column_name) + 1)


def _is_numeric_column(tech: str, column_name: str) -> bool:
    return CELL_TABLE_SCHEMAS[tech][column_name].dataType == LongType()
