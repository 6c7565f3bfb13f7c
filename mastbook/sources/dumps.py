"""Select dumps from a source's file listing and parse their lines into records."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    isnotnull,
    isnull,
    lag,
    regexp_replace,
    row_number,
    substring,
    when,
    xxhash64,
)

from mastbook.functions.dump_format import (
    date_in_name,
    parse_field,
    get_reject_reason,
    split_fields,
    parse_file_tech,
)
from mastbook.functions.radio import map_value
from mastbook.operators.frames import (
    estimate_partitions,
    estimate_text_partitions,
    with_expensive_columns,
)
from mastbook.operators.line_counts import count_lines_per_file
from mastbook.schemas import (
    CELL_TABLE_SCHEMAS,
    TECH_COLUMN_MAPPING,
    TECHNOLOGIES,
    Table,
)
from mastbook.sources.tables import Source, SourceLike, open_source

# Dumps dated on or before this date are never selected as the latest.
DUMP_CUTOFF_DATE = date(2018, 1, 1)

# A catalog of up to this many files (a few megabytes) is held in memory and broadcast.
SMALL_CATALOG_THRESHOLD = 20_000

_PROVENANCE_COLUMNS = ("tech", "file_id", "dump_date", "line_no")

log = logging.getLogger(__name__)


def catalog(listing: DataFrame) -> DataFrame:
    """Return the listed dumps with ``tech``, ``dump_date``, ``is_primary`` and ``is_newest``.

    The first listed file for each technology and date is the primary dump for that date. ``dump``
    is a path-safe identifier derived from the file name.
    """
    name = F.col("file_name")
    dump_date = F.col("dump_date")
    dumps = listing.withColumns(
        {"tech": parse_file_tech(name), "dump_date": date_in_name(name)}
    )
    newest_first = Window.partitionBy("tech").orderBy(
        dump_date.desc_nulls_last(), "file_id"
    )
    is_primary = dump_date.isNotNull() & ~dump_date.eqNullSafe(
        lag(dump_date).over(newest_first)
    )
    is_top_ranked = dump_date.isNotNull() & (row_number().over(newest_first) == 1)
    name_occurrence = row_number().over(
        Window.partitionBy("tech", name).orderBy("file_id")
    )
    safe_name = substring(regexp_replace(name, "[^A-Za-z0-9.-]", "_"), 1, 60)
    return dumps.where(isnotnull("tech")).withColumns(
        {
            "is_primary": is_primary,
            "is_newest": is_top_ranked & (dump_date > DUMP_CUTOFF_DATE),
            "dump": concat_ws("-", safe_name, F.hex(xxhash64(name, name_occurrence))),
        }
    )


def validate_lines(
    lines: DataFrame, technologies: Sequence[str] = TECHNOLOGIES
) -> DataFrame:
    """Add ``fields`` and a reject ``reason`` (null if valid) to the given technologies' lines."""
    line, fields = F.col("line"), F.col("fields")
    reason = _select_by_tech(
        {tech: get_reject_reason(tech, line, fields) for tech in technologies}
    )
    return with_expensive_columns(lines, fields=split_fields(line)).withColumn(
        "reason", reason
    )


def get_rejected_lines(
    lines: DataFrame, technologies: Sequence[str] = TECHNOLOGIES
) -> DataFrame:
    """Return the distinct invalid lines of the given technologies, with their reject reason."""
    rejected = validate_lines(lines, technologies).where(isnotnull("reason"))
    return rejected.select("file_id", "line_no", "reason", "line").distinct()


def parse_records(
    lines: DataFrame, tech: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Parse one technology's valid lines into records with the given columns (default: all)."""
    fields = F.col("fields")
    values = [
        parse_field(tech, n, fields).alias(n)
        for n in columns or CELL_TABLE_SCHEMAS[tech].names
    ]
    return (
        validate_lines(lines, [tech])
        .where(isnull("reason"))
        .select(*_PROVENANCE_COLUMNS, *values)
    )


def prepare_records_for_storage(lines: DataFrame, tech: str) -> DataFrame:
    """Extract one technology's valid records, deduplicated and partitioned for writing.

    The deduplication shuffle uses range partitioning, so each output file holds contiguous lines
    from one or two dumps rather than a few lines from all of them. The partition count scales with
    the input to keep partition size bounded.
    """
    tech_lines = lines.where(F.col("tech") == tech)
    partitioned = tech_lines.repartitionByRange(
        estimate_partitions(tech_lines), "file_id", "line_no"
    )
    return parse_records(partitioned.distinct(), tech)


def to_cell_tables(records: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return each technology's records without the provenance columns."""
    return {
        tech: df.select(*CELL_TABLE_SCHEMAS[tech].names) for tech, df in records.items()
    }


@dataclass(frozen=True)
class Dumps:
    """A selection of dump files, with their catalog rows and methods to read their lines."""

    source: Source
    files: DataFrame
    small_catalog: int
    streaming: bool
    technologies: tuple[str, ...] = TECHNOLOGIES

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: SourceLike,
        streaming: bool = False,
        small_catalog: int = SMALL_CATALOG_THRESHOLD,
    ) -> "Dumps":
        """Open all dumps in a source. With ``streaming``, their lines are read as a stream."""
        tables = open_source(spark, source)
        files = catalog(tables.read(Table.DUMP_FILES))
        head = files.limit(small_catalog + 1).toArrow()
        if head.num_rows <= small_catalog:
            files = spark.createDataFrame(head)
        return cls(tables, files, small_catalog, streaming)

    @cached_property
    def file_ids(self) -> list[int]:
        """The IDs of the selected files, which are always pushed down to the line scan."""
        return [file_id for (file_id,) in self.files.select("file_id").collect()]

    @property
    def is_small(self) -> bool:
        """Whether the selection is small enough to broadcast its catalog rows."""
        return len(self.file_ids) <= self.small_catalog

    def where(self, condition: Column) -> "Dumps":
        """Select the files whose catalog row matches a condition."""
        return replace(self, files=self.files.where(condition))

    def of(self, tech: str) -> "Dumps":
        """Select the files of one technology."""
        return replace(self.where(F.col("tech") == tech), technologies=(tech,))

    def primary(self) -> "Dumps":
        """Select the primary file for each technology and date."""
        return self.where(F.col("is_primary"))

    def newest(self) -> "Dumps":
        """Select the latest file for each technology."""
        return self._pick(
            F.col("is_newest"), lambda _: f"dated after {DUMP_CUTOFF_DATE}"
        )

    def dated(self, day: date) -> "Dumps":
        """Select each technology's primary file for the given date."""
        return self.primary()._pick(F.col("dump_date") == day, lambda _: f"dated {day}")

    def named(self, file_names: Mapping[str, str]) -> "Dumps":
        """Select each technology's file by name."""
        matches_name = F.col("file_name") == map_value("tech", file_names)
        return self._pick(matches_name, lambda tech: f"named {file_names[tech]}")

    def lines(self) -> DataFrame:
        """Return the raw lines, including headers, with their file's ``tech`` and ``dump_date``."""
        if self.streaming:
            return self.described(
                self.source.stream(Table.DUMP_LINES), "tech", "dump_date"
            )
        return self.described(
            self.source.dump_lines(self.file_ids), "tech", "dump_date"
        )

    def described(self, df: DataFrame, *columns: str) -> DataFrame:
        """Inner-join to the selected files on ``file_id``, adding the given catalog columns."""
        files = self.files.select("file_id", *columns)
        return df.join(broadcast(files) if self.is_small else files, "file_id")

    def with_line_counts(self) -> DataFrame:
        """Return the catalog rows with a ``line_count`` that excludes the header."""
        counts = count_lines_per_file(self.lines(), line_count=F.col("line_no") > 0)
        return self.files.join(counts, "file_id", "left").fillna(0, ["line_count"])

    def body(self) -> DataFrame:
        """Return the raw lines, excluding headers."""
        return self.lines().where(F.col("line_no") > 0)

    def rejects(self) -> DataFrame:
        """Return the distinct invalid lines with their reject reason."""
        return get_rejected_lines(self.body(), self.technologies)

    def records(self, *columns: str, once: bool = False) -> DataFrame:
        """Return valid typed records, led by ``tech``, ``file_id``, ``dump_date`` and ``line_no``.

        A single-technology selection uses the columns of its cell table, all of them by default.
        A selection of both technologies uses the ``TECH_COLUMN_MAPPING`` columns, cast to string.

        Deduplicating redelivered lines requires a full shuffle, so it only runs if ``once`` is set.
        Most jobs use aggregations that are unaffected by duplicates.
        """
        lines = _deduplicate_lines(self.body()) if once else self.body()
        if len(self.technologies) == 1:
            return parse_records(lines, self.technologies[0], columns)
        values = map(_get_mapped_column, columns or TECH_COLUMN_MAPPING)
        return (
            validate_lines(lines)
            .where(isnull("reason"))
            .select(*_PROVENANCE_COLUMNS, *values)
        )

    def parsed(self, tech: str, condition: Column | None = None) -> DataFrame:
        """Return a technology's valid records and all its rejected lines, deduplicated.

        ``condition`` optionally filters the valid records. Only rejected rows have a ``reason`` and
        retain the raw ``line``.
        """
        fields = F.col("fields")
        is_rejected = isnotnull("reason")
        df = validate_lines(self.of(tech).body(), [tech]).select(
            *_PROVENANCE_COLUMNS,
            *[
                parse_field(tech, name, fields).alias(name)
                for name in CELL_TABLE_SCHEMAS[tech].names
            ],
            "reason",
            when(is_rejected, F.col("line")).alias("line"),
        )
        return (
            df if condition is None else df.where(condition | is_rejected)
        ).distinct()

    def cell_tables(self) -> dict[str, DataFrame]:
        """Return each technology's records in its cell table schema."""
        return to_cell_tables(
            {t: self.of(t).records(once=True) for t in self.technologies}
        )

    def _pick(
        self, condition: Column, describe_condition: Callable[[str], str]
    ) -> "Dumps":
        """Select a file per technology and log its name, or warn if none matches."""
        selected = self.where(condition)
        for tech in self.technologies:
            if file := selected.of(tech).files.first():
                log.info("opening the %s dump %s", tech, file.file_name)
            else:
                log.warning("there is no %s dump %s", tech, describe_condition(tech))
        return selected


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines. In batch mode, the partition count scales with the data size."""
    if not lines.isStreaming:
        lines = lines.repartition(
            estimate_text_partitions(lines, "line"), "file_id", "line_no"
        )
    return lines.distinct()


def _get_mapped_column(name: str) -> Column:
    fields = F.col("fields")
    tech_columns = TECH_COLUMN_MAPPING[name].items()
    values = {
        tech: parse_field(tech, col, fields).cast("string")
        for tech, col in tech_columns
    }
    return _select_by_tech(values).alias(name)


def _select_by_tech(exprs_by_tech: Mapping[str, Column]) -> Column:
    """Select the expression for each row's technology, which must be a key of the mapping."""
    (_, result), *remaining = exprs_by_tech.items()
    for tech, expr in remaining:
        result = when(F.col("tech") == tech, expr).otherwise(result)
    return result
