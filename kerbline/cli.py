"""Command-line interface. Run ``python -m kerbline --help`` for usage."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from kerbline.functions.csv_dialect import STRICT
from kerbline.functions.free_form import FREE_FORM
from kerbline.jobs.cycles import rebuild_cycles, refresh_recent_cycles
from kerbline.jobs.fleet import refresh_from_files
from kerbline.jobs.imports import (
    ImportResult,
    check_bucket,
    import_feeds,
    set_aside_bad_files,
)
from kerbline.jobs.reports import export_reports, rebuild_reports, report_on
from kerbline.jobs.upkeep import compact_tables
from kerbline.jobs.warehouse import Warehouse
from kerbline.plans.documents import report_document
from kerbline.plans.report import look_up
from kerbline.queries.catalog import all_queries
from kerbline.runtime.session import build_session
from kerbline.schemas import FEEDS, Feed
from kerbline.streaming.imports import import_arriving_files

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a file is invalid or a QR code has no report."""
    options = _build_parser().parse_args(argv)
    # Suppress library warnings, which would duplicate the output that commands already print.
    logging.getLogger("kerbline").setLevel(logging.ERROR)
    return options.run(options) or 0


def _check(options: Options) -> int:
    """Check the CSV files without loading any, and copy their bad records to the quarantine."""
    bad_files = check_bucket(
        _get_warehouse(options), options.bucket, _select_feeds(options), options.dialect
    )
    for file in bad_files.orderBy("file_name").toLocalIterator():
        print(
            f"{file.file_name}: {file.bad_records} bad, from record {file.first_bad_record_no}"
        )
    return int(not bad_files.isEmpty())


def _import(options: Options) -> int:
    """Load CSV files into the base tables, up to each feed's first bad file."""
    warehouse = _get_warehouse(options)
    feeds = _select_feeds(options)
    return _print_import_results(
        import_feeds(warehouse, options.bucket, feeds, options.dialect)
    )


def _set_aside(options: Options) -> None:
    """Exclude files with bad records from future imports until they are fixed."""
    for feed in _select_feeds(options):
        bad_files = set_aside_bad_files(
            _get_warehouse(options), options.bucket, feed, options.dialect
        )
        for file in bad_files.orderBy("file_name").toLocalIterator():
            print(
                f"set aside {file.file_name}: record {file.first_bad_record_no} ({file.problem})"
            )


def _refresh(options: Options) -> int:
    """Run the full pipeline: import files, rebuild cycles and reports, and export the reports."""
    warehouse = _get_warehouse(options)
    feeds = _select_feeds(options)
    return _print_import_results(
        refresh_from_files(warehouse, options.bucket, feeds, options.dialect)
    )


def _watch(options: Options) -> None:
    """Import files as they arrive, skipping bad files without stopping the stream."""
    warehouse = _get_warehouse(options)
    feeds = _select_feeds(options)
    stream_dir = warehouse.path("file_stream")
    import_arriving_files(
        warehouse, options.bucket, stream_dir, options.interval, feeds, options.dialect
    ).finished()


def _cycles(options: Options) -> None:
    """Rebuild the cycle table from the stored deployments and pickups."""
    if options.last_days is None:
        rebuild_cycles(_get_warehouse(options))
    else:
        refresh_recent_cycles(_get_warehouse(options), options.last_days)


def _reports(options: Options) -> None:
    """Rebuild the report of every QR code from the stored tasks and rides."""
    rebuild_reports(_get_warehouse(options))


def _export(options: Options) -> None:
    """Export the stored reports as JSON Lines and print the output directory."""
    print(export_reports(_get_warehouse(options)))


def _compact(options: Options) -> None:
    """Compact the base tables into fewer files, clustered by vehicle and time."""
    compact_tables(_get_warehouse(options), options.file_bytes)


def _show(options: Options) -> int:
    """Print one QR code's current report as JSON."""
    warehouse = _get_warehouse(options)
    code = options.code
    if options.stored:
        report = look_up(warehouse.reports.read(), code)
    else:
        report = report_on(warehouse, code)
    status, document = report.select("status", report_document()).first()
    print(document or status, file=sys.stdout if document else sys.stderr)
    return int(document is None)


def _list(options: Options) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(options: Options) -> None:
    """Run a query on a data folder, and preview its result or write it as Parquet."""
    result = all_queries()[options.name](_get_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )

    ingest_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    ingest_parser.add_argument(
        "--bucket", required=True, help="the folder of the CSV files"
    )
    ingest_parser.add_argument(
        "--feed",
        action="append",
        choices=[feed.name for feed in FEEDS],
        help="may be repeated; default: all",
    )
    for feed in FEEDS:
        ingest_parser.add_argument(
            f"--{feed.name}-prefix", default=feed.prefix, metavar="PREFIX"
        )
    ingest_parser.add_argument(
        "--free-form",
        dest="dialect",
        action="store_const",
        const=FREE_FORM,
        default=STRICT,
        help="accept looser spellings of times, numbers and quotes",
    )

    parser = argparse.ArgumentParser(
        "kerbline", description="Fleet imports, cycles and reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("check", _check, ingest_parser)
    add_command("import", _import, ingest_parser)
    add_command("set-aside", _set_aside, ingest_parser)
    add_arg = add_command("cycles", _cycles, warehouse_parser)
    add_arg(
        "--last-days", type=int, help="rebuild only the cycles deployed in so many days"
    )
    add_command("reports", _reports, warehouse_parser)
    add_command("export", _export, warehouse_parser)
    add_command("refresh", _refresh, ingest_parser)
    add_arg = add_command("watch", _watch, ingest_parser)
    add_arg("--interval", help='like "1 minute"; without it, stop once caught up')
    add_arg = add_command("compact", _compact, warehouse_parser)
    add_arg(
        "--file-bytes",
        type=int,
        help="about how large each file gets; else a task's share",
    )
    add_arg = add_command("show", _show, warehouse_parser)
    add_arg("code")
    add_arg(
        "--stored",
        action="store_true",
        help="look it up in the report table, which is faster",
    )
    add_command("list", _list)
    add_arg = add_command("query", _query)
    add_arg("name", choices=all_queries(), metavar="name")
    add_arg("--data", required=True, help="the folder of the input tables")
    add_arg("--output", help="a new folder for the result")
    return parser


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(options: Options) -> Warehouse:
    return Warehouse(_get_session(), options.warehouse)


def _select_feeds(options: Options) -> list[Feed]:
    selected = (feed for feed in FEEDS if not options.feed or feed.name in options.feed)
    return [feed.under(getattr(options, f"{feed.name}_prefix")) for feed in selected]


def _print_import_results(results: list[ImportResult]) -> int:
    print(*results, sep="\n")
    return int(any(result.bad_file for result in results))
