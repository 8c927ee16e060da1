"""Command-line interface. See ``python -m fleetmart --help``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fleetmart.jobs import get_all_jobs
from fleetmart.layers.reports import (
    PREVIEW_ROWS,
    REPORT_HOST,
    REPORT_MONTH,
    build_standard_reports,
)
from fleetmart.layers.upstream import OPTIONAL_SOURCES, choose, chosen
from fleetmart.plans import build
from fleetmart.plans.backfill import apply_delivery
from fleetmart.plans.compaction import compact_table
from fleetmart.plans.deliveries import ChangedFileError
from fleetmart.plans.maintenance import MAX_FILE_ROWS
from fleetmart.session import build_session
from fleetmart.sources.csv_lines import read_lines
from fleetmart.storage.warehouse import (
    UnmanagedFolderError,
    MissingTableError,
    Warehouse,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job_func in get_all_jobs().items():
            print(f"{name:28} {inspect.getdoc(job_func).splitlines()[0]}")
        return 0
    if args.command == "run":
        args.options = _parse_job_options(parser, args)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.handler(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (
        build.BuildError,
        ChangedFileError,
        UnmanagedFolderError,
        MissingTableError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_build(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    _show(build.build_warehouse(warehouse, args.source, args.multiline))
    _show_reports(build.stored_reports(warehouse))


def _cmd_layer(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    _show(build.run_layer(warehouse, args.layer, args.source, args.multiline))


def _cmd_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    _show(build.resume_build(warehouse, args.source, args.at, args.multiline))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    apply_delivery(warehouse, read_lines(spark, args.files))
    _show(build.table_inventory(warehouse))


def _cmd_upstream(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    if args.use is not None:
        choose(warehouse, map(OPTIONAL_SOURCES.get, args.use))
        build.resume_build(warehouse)
    print(
        ", ".join(sorted(source.name for source in chosen(warehouse)))
        or "only the feeds"
    )


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    partition_stats = compact_table(
        Warehouse(spark, args.warehouse), args.table, args.max_rows
    )
    _show(partition_stats.groupBy().sum("row_cnt", "files_before", "files_after"))


def _cmd_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_reports(
        build_standard_reports(Warehouse(spark, args.warehouse), args.month, args.host)
    )


def _cmd_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    table_names = warehouse.tables(args.prefix)
    _show(warehouse.row_counts(table_names), len(table_names))


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show(spark.sql(args.statement), args.output)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        get_all_jobs()[args.job](spark, args.data, **args.options), args.output
    )


def _show(df: DataFrame, n: int = PREVIEW_ROWS) -> None:
    df.show(n, truncate=60)


def _show_reports(reports: dict[str, DataFrame]) -> None:
    for name, report in reports.items():
        print(f"{name} ({report.count()} rows)")
        _show(report)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _show(df)


def _parse_job_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict[str, Any]:
    """Parse ``--set name=value`` into job keyword arguments, inferring types from the defaults."""
    parameters = inspect.signature(get_all_jobs()[args.job]).parameters
    defaults = {
        name: p.default for name, p in parameters.items() if p.default is not p.empty
    }
    options = dict(setting.partition("=")[::2] for setting in args.set)
    if args.warehouse:
        options["warehouse_dir"] = args.warehouse
    if unknown := options.keys() - defaults.keys():
        parser.error(
            f"{args.job} takes {sorted(defaults) or 'no options'}, not {sorted(unknown)}"
        )
    converters = {int: int, float: float, dt.date: dt.date.fromisoformat}
    try:
        return {
            key: converters.get(type(defaults[key]), str)(val)
            for key, val in options.items()
        }
    except ValueError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetmart", description="An operations data warehouse"
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., None], summary: str
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=summary, description=summary)
        cmd.add_argument(
            "--warehouse", required=name != "run", help="folder of the stored tables"
        )
        cmd.set_defaults(handler=handler)
        return cmd

    build_cmd = add_command(
        "build", _cmd_build, "build all layers and the reports from CSV feeds"
    )
    layer_cmd = add_command(
        "layer", _cmd_layer, "run one layer from the stored layer before it"
    )
    layer_cmd.add_argument("layer", choices=build.LAYERS)
    resume_cmd = add_command("resume", _cmd_resume, "finish a build that stopped")
    resume_cmd.add_argument(
        "--at", choices=build.STEPS, help="default: the first unfinished step"
    )
    for cmd in (build_cmd, layer_cmd, resume_cmd):
        cmd.add_argument(
            "--source", required=cmd is build_cmd, help="folder of the <feed>.csv files"
        )
        cmd.add_argument(
            "--multiline",
            action=argparse.BooleanOptionalAction,
            help="whether fields may hold line breaks; by default this is found out for each file",
        )

    load_cmd = add_command(
        "load", _load, "add late CSV files and recompute the days that they touch"
    )
    load_cmd.add_argument("files", help="folder or pattern of files named <feed>*.csv")

    upstream_cmd = add_command(
        "upstream", _cmd_upstream, "show or choose what the layers are made from"
    )
    upstream_cmd.add_argument(
        "--use", nargs="*", choices=OPTIONAL_SOURCES, help="choose these, and rebuild"
    )
    compact_cmd = add_command(
        "compact",
        _cmd_compact,
        "merge the small files of a table that is stored by day",
    )
    compact_cmd.add_argument("table")
    compact_cmd.add_argument(
        "--max-rows", type=int, default=MAX_FILE_ROWS, help="rows in a full file"
    )

    reports_cmd = add_command(
        "reports", _cmd_reports, "show the four reports from the stored marts"
    )
    reports_cmd.add_argument(
        "--month", type=dt.date.fromisoformat, default=REPORT_MONTH
    )
    reports_cmd.add_argument("--host", default=REPORT_HOST)
    tables_cmd = add_command(
        "tables", _cmd_tables, "list the stored tables with their row counts"
    )
    tables_cmd.add_argument("--prefix", default="")

    sql_cmd = add_command("sql", _cmd_sql, "query the stored tables by name")
    sql_cmd.add_argument("statement")
    run_cmd = add_command(
        "run", _run, "run one job on a folder of Parquet input tables"
    )
    run_cmd.add_argument("job", choices=get_all_jobs(), metavar="job")
    run_cmd.add_argument(
        "--data", required=True, help="folder of the <table>.parquet inputs"
    )
    run_cmd.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="job option"
    )
    for cmd in (sql_cmd, run_cmd):
        cmd.add_argument("--output", help="new folder for the whole result as Parquet")
    subparsers.add_parser("jobs", help="list the jobs that 'run' takes")
    return parser
