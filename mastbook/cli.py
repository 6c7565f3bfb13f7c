"""Command-line interface: ``python -m mastbook <command> ...``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mastbook.jobs import JOBS
from mastbook.plans.cells.tables import umts_site_listing
from mastbook.plans.dumps.checks import dump_catalog
from mastbook.plans.dumps.pull import pull
from mastbook.plans.intake.landing import extract_database
from mastbook.plans.reports.lookup import (
    LIVE,
    NEWEST,
    Origin,
    look_up_sites,
    look_up_stored,
    store_cell_tables,
)
from mastbook.schemas import TECHNOLOGIES
from mastbook.session import build_session
from mastbook.sources.database import DatabaseSource
from mastbook.sources.dump_folder import DumpFolderSource
from mastbook.sources.tables import CombinedSource, ParquetSource, Source

_PARSERS = {
    int: int,
    date: date.fromisoformat,
    bool: lambda text: json.loads(text.lower()) is True,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid input, print an error message and exit with status 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:27}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return
    if not (args.tables or args.database or args.dumps or args.loaded):
        parser.error("name a source with --tables, --database or --dumps")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("mastbook").setLevel(logging.INFO)
    spark = build_session(dict(args.conf))
    try:
        args.action(spark, _build_source(spark, args), args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"mastbook: {error}\n")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        parser.exit(2, f"mastbook: {error.getMessage()}\n")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    source_group = common_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--tables", metavar="FOLDER", help="a folder of Parquet tables"
    )
    source_group.add_argument(
        "--database", metavar="FILE", help="a JSON file of JDBC settings"
    )
    common_parser.add_argument(
        "--dumps", metavar="FOLDER", help="a folder of CSV dumps"
    )
    common_parser.add_argument("--folder", help="where the job keeps what it writes")
    common_parser.add_argument(
        "--show", type=int, default=100, metavar="N", help="rows to print"
    )
    common_parser.add_argument(
        "--output", metavar="PATH", help="write the whole result as new Parquet"
    )
    common_parser.set_defaults(loaded=False)
    key_value_opts = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common_parser.add_argument("--conf", **key_value_opts, help="a Spark setting")

    parser = argparse.ArgumentParser(prog="mastbook")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    sites_parser = add_command("sites", _report_sites)
    sites_parser.add_argument("sites", nargs="+", metavar="SITE")
    sites_parser.add_argument(
        "--loaded", action="store_true", help="use what 'load' kept in --folder"
    )
    for command_parser in (sites_parser, add_command("load", _load_cell_tables)):
        origin_group = command_parser.add_mutually_exclusive_group()
        origin_group.add_argument(
            "--origin", help="live (the default if on offer), newest or YYYY-MM-DD"
        )
        origin_group.add_argument(
            "--files", nargs=2, metavar=("LTE", "3G"), help="two dumps by name"
        )

    pull_parser = add_command("pull", _export_dumps)
    pull_parser.add_argument(
        "--date", type=date.fromisoformat, help="the dumps' date; default today"
    )
    pull_parser.add_argument(
        "--no-save", action="store_true", help="print the cell tables instead"
    )

    add_command("umts-site", _list_umts_cells).add_argument("site")
    add_command("dumps", _list_dumps)
    add_command("extract", _extract_snapshot)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--set", **key_value_opts, help="a parameter of the job; lists take commas"
    )
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.")
    return parser


def _report_sites(
    spark: SparkSession, source: Source, args: argparse.Namespace
) -> None:
    """Report on some sites: addresses, hardware check and drive-test list."""
    if args.loaded:
        reports = look_up_stored(
            spark, _require_folder(args), _resolve_origin(args), args.sites
        ).reports
    else:
        reports = look_up_sites(
            spark, source, _resolve_origin(args), args.sites, args.folder
        ).reports
    lte_first = {"ascending": [True, False, True]}
    _write_or_show(reports.ips.orderBy("Site", "tech", "IP", **lte_first), args, "ips")
    _write_or_show(reports.hardware.orderBy("Site", "layer_no"), args, "hardware")
    _write_or_show(
        reports.cells.orderBy("Site", "tech", "sector_name", **lte_first), args, "cells"
    )


def _load_cell_tables(
    spark: SparkSession, source: Source, args: argparse.Namespace
) -> None:
    """Keep the cell tables sorted by site, for quick lookups with 'sites --loaded'."""
    store_cell_tables(spark, source, _resolve_origin(args), _require_folder(args))


def _export_dumps(
    spark: SparkSession, source: Source, args: argparse.Namespace
) -> None:
    """Build the LTE and 3G cell tables and save them as dated dumps."""
    tables = pull(spark, source, args.folder, args.date, save=not args.no_save)
    if args.no_save:
        for tech, cells_df in tables.items():
            _write_or_show(cells_df, args, tech)


def _list_umts_cells(
    spark: SparkSession, source: Source, args: argparse.Namespace
) -> None:
    """List the 3G cells of one site."""
    _write_or_show(umts_site_listing(spark, source, args.site).orderBy("co_name"), args)


def _list_dumps(spark: SparkSession, source: Source, args: argparse.Namespace) -> None:
    """List the dumps that can be picked, newest first."""
    dumps_df = dump_catalog(spark, source)
    _write_or_show(
        dumps_df.orderBy(
            "dump_date", "tech", "file_id", ascending=[False, False, True]
        ),
        args,
    )


def _extract_snapshot(
    spark: SparkSession, source: Source, args: argparse.Namespace
) -> None:
    """Copy the database's ten tables as one consistent state."""
    if not isinstance(source, DatabaseSource):
        raise ValueError("extract takes --database as its only source")
    _write_or_show(extract_database(spark, source, args.folder), args)


def _run_job(spark: SparkSession, source: Source, args: argparse.Namespace) -> None:
    """Run any job by name."""
    job = JOBS[args.job]
    _, _, *job_params = inspect.signature(job).parameters.values()
    param_types = {parameter.name: parameter.annotation for parameter in job_params}
    raw_values = dict(args.set) | ({"folder": args.folder} if args.folder else {})
    if unknown := raw_values.keys() - param_types.keys():
        param_names = ", ".join(param_types) or "none"
        raise ValueError(
            f"{args.job} has no parameter {min(unknown)}; its parameters: {param_names}"
        )
    if missing := [
        p.name for p in job_params if p.default is p.empty and p.name not in raw_values
    ]:
        raise ValueError(f"{args.job} needs --set {missing[0]}=...")
    job_kwargs = {
        name: _parse_typed_value(text, param_types[name])
        for name, text in raw_values.items()
    }
    _write_or_show(job(spark, source, **job_kwargs), args)


def _resolve_origin(args: argparse.Namespace) -> Origin:
    default_origin = (
        NEWEST if args.dumps and not (args.tables or args.database) else LIVE
    )
    return (
        dict(zip(TECHNOLOGIES, args.files))
        if args.files
        else args.origin or default_origin
    )


def _require_folder(args: argparse.Namespace) -> str:
    if not args.folder:
        raise ValueError("name the place of the loaded tables with --folder")
    return args.folder


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source | None:
    sources: list[Source] = []
    if args.tables:
        sources.append(ParquetSource(spark, args.tables))
    if args.database:
        sources.append(
            DatabaseSource(spark, **json.loads(Path(args.database).read_text("utf-8")))
        )
    if args.dumps:
        sources.append(DumpFolderSource(spark, args.dumps))
    return CombinedSource(*sources) if len(sources) > 1 else next(iter(sources), None)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _parse_typed_value(text: str, annotation: type) -> object:
    if get_origin(annotation) is Sequence:
        return [
            _parse_typed_value(item, *get_args(annotation)) for item in text.split(",")
        ]
    base_type, *_ = get_args(annotation) or [annotation]
    return _PARSERS.get(base_type, str)(text)


def _write_or_show(df: DataFrame, args: argparse.Namespace, subdir: str = "") -> None:
    """Write the full result as Parquet under ``--output`` if set; otherwise show its first rows."""
    if args.output:
        df.write.parquet(f"{args.output}/{subdir}")
    else:
        df.show(args.show, truncate=False)
