"""Exact distinct line counts per file, unaffected by duplicate deliveries.

Each line is one bit in a 64-bit bucket of its file's bitmap. Buckets are combined with bitwise OR
before the shuffle, so up to 64 lines are shuffled as one number and duplicates set no new bits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright, when


def line_bitmap_bucket() -> Column:
    """Return the index of the bitmap bucket that holds the row's ``line_no``."""
    return shiftright("line_no", 6).alias("word")


def count_lines_in_bucket(condition: Column | None = None) -> Column:
    """Count the distinct lines matching ``condition`` in a group within one file and bucket."""
    line_bit = expr("shiftleft(1L, CAST(line_no & 63 AS INT))")
    matching_bit = (
        line_bit if condition is None else when(condition, line_bit).otherwise(0)
    )
    return bit_count(bit_or(matching_bit))


def count_lines_per_file(lines: DataFrame, **conditions: Column) -> DataFrame:
    """Count the distinct lines matching each named condition, per ``file_id``."""
    bucket_counts = lines.groupBy("file_id", line_bitmap_bucket()).agg(
        *[
            count_lines_in_bucket(condition).alias(name)
            for name, condition in conditions.items()
        ]
    )
    return bucket_counts.groupBy("file_id").agg(
        *[F.sum(name).alias(name) for name in conditions]
    )
