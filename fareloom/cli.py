"""Command-line interface for scheduled jobs. Each command is safe to retry and exits non-zero on failure."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from fareloom.catalog import discover_queries
from fareloom.periods import Period
from fareloom.plans.layouts import (
    KEYED_ORDER_TABLE,
    LINE_QUARANTINE,
    MAILING_TABLE,
    ORDER_HISTORY,
    VISIT_TABLE,
)
from fareloom.plans.mailing_loads import refresh_mailings
from fareloom.plans.order_builds import merge_orders, publish_orders, run_weekly_refresh
from fareloom.plans.order_history import record_snapshot
from fareloom.plans.visit_loads import (
    import_history,
    load_visits_into_database,
    reload_days,
)
from fareloom.plans.whole_file_loads import load_whole_files
from fareloom.session import build_session
from fareloom.sources.database import SETTINGS_PREFIX, Database
from fareloom.sources.datasets import scan_lookups, scan_table
from fareloom.sources.tables import ParquetTable
from fareloom.streaming.running import run_available_now, read_export_stream, start
from fareloom.streaming.visits import VISIT_LOG, ingest_lines

_PATH_OPTION_HELP = {
    "data": "a data folder with <name>.parquet tables",
    "reports": "the folder of downloaded mailing reports",
    "exports": "a folder laid out as export_date=<day>/<file>; or, with --export-date, files or a flat folder",
    "inbox": "the folder in which exports land, laid out as export_date=<day>/<file>",
    "mailings": "the stored mailing table",
    "visits": "the stored visit table",
    "orders": "the stored order table",
    "history": "the stored table of order versions",
    "visit-log": "the stored table of all buying lines",
    "quarantine": "the stored table of bad lines",
    "dead-letters": "the folder in which failed batches are saved",
    "progress": "the folder in which the stream saves its progress",
    "output": "a new folder for the result as Parquet",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in `argv` (default: `sys.argv[1:]`) and return its exit code."""
    options = _build_parser().parse_args(argv)
    return options.run(SparkSession.getActiveSession() or build_session(), options) or 0


def _run_nightly_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the mailing table from the downloaded reports."""
    mailings = ParquetTable(spark, options.mailings, MAILING_TABLE)
    lookups = scan_lookups(spark, options.data)
    refresh_mailings(
        options.reports,
        lookups,
        mailings,
        options.as_of,
        database=_get_database(spark, options),
    )


def _run_weekly_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append visits with purchases for dates not yet loaded, and rebuild the order table."""
    visits = _get_visits_table(spark, options)
    orders = _get_orders_table(spark, options)
    run_weekly_refresh(
        options.exports,
        visits,
        orders,
        options.as_of,
        options.export_date,
        _get_database(spark, options),
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge exports into the visit table by visit id, and update the affected orders."""
    visits = _get_visits_table(spark, options)
    orders = _get_orders_table(spark, options)
    database = _get_database(spark, options)
    merge_orders(options.exports, visits, orders, options.as_of, options.export_date)
    if database:
        publish_orders(orders, database)


def _run_snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge exports up to the as-of date, rebuild the orders, and record changed versions in the history table."""
    history = ParquetTable(spark, options.history, ORDER_HISTORY)
    record_snapshot(
        options.exports,
        _get_visits_table(spark, options),
        _get_orders_table(spark, options),
        history,
        options.as_of,
    )


def _append_to_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append visits with purchases to a database table, for dates not yet loaded."""
    load_visits_into_database(
        options.exports,
        Database.of_session(spark, options.jdbc_url),
        options.table,
        ParquetTable(spark, options.quarantine, LINE_QUARANTINE),
        options.dead_letters,
        options.as_of,
        export_date=options.export_date,
    )


def _stream_exports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append lines with purchases to the visit log as export files arrive."""
    target = ParquetTable(spark, options.visit_log, VISIT_LOG)
    writer = ingest_lines(
        read_export_stream(spark, options.inbox), target, options.progress
    )
    if options.keep_running:
        start(spark, writer).awaitTermination()
    else:
        run_available_now(spark, writer)


def _import_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize the visit table from the typed visits in a data directory."""
    import_history(
        scan_table(spark, options.data, "visits"), _get_visits_table(spark, options)
    )


def _reload_days(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite a date range in the visit table from a single export."""
    reload_days(
        options.exports,
        _get_visits_table(spark, options),
        Period(options.first, options.last),
        options.export_date,
    )


def _load_files(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load each export file atomically; exit non-zero if any file fails."""
    report = load_whole_files(
        options.exports,
        _get_visits_table(spark, options),
        options.dead_letters,
        options.export_date,
    )
    if failed_count := report.filter("status = 'failed'").count():
        print(
            f"{failed_count} file(s) failed and were saved under {options.dead_letters}",
            file=sys.stderr,
        )
    return 1 if failed_count else 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a data directory."""
    discover_queries()[options.name](spark, options.data).write.parquet(options.output)


def _get_database(spark: SparkSession, options: argparse.Namespace) -> Database | None:
    return (
        Database.of_session(spark, options.jdbc_url)
        if options.publish or options.jdbc_url
        else None
    )


def _get_visits_table(spark: SparkSession, options: argparse.Namespace) -> ParquetTable:
    return ParquetTable(spark, options.visits, VISIT_TABLE)


def _get_orders_table(spark: SparkSession, options: argparse.Namespace) -> ParquetTable:
    return ParquetTable(spark, options.orders, KEYED_ORDER_TABLE)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fareloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for option in path_options:
            command_parser.add_argument(
                f"--{option}",
                required=True,
                nargs="+" if option == "exports" else None,
                help=_PATH_OPTION_HELP[option],
            )
        return command_parser

    nightly = add_command("nightly", _run_nightly_load, "reports", "data", "mailings")
    weekly = add_command("weekly", _run_weekly_load, "exports", "visits", "orders")
    merge = add_command("merge", _run_merge, "exports", "visits", "orders")
    snapshot = add_command(
        "snapshot", _run_snapshot, "exports", "visits", "orders", "history"
    )
    append = add_command(
        "append-to-database",
        _append_to_database,
        "exports",
        "quarantine",
        "dead-letters",
    )
    append.add_argument("--table", default="visits", help="default: visits")
    load_files = add_command(
        "load-files", _load_files, "exports", "visits", "dead-letters"
    )
    for subparser in (nightly, weekly, merge, snapshot, append):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    for subparser in (weekly, merge, append, load_files):
        subparser.add_argument(
            "--export-date",
            type=date.fromisoformat,
            help="the day of the one export to read",
        )
    for subparser in (nightly, weekly, merge, append):
        subparser.add_argument(
            "--jdbc-url", help=f"the database to load; default: {SETTINGS_PREFIX}url"
        )
    for subparser in (nightly, weekly, merge):
        subparser.add_argument(
            "--publish",
            action="store_true",
            help="end by replacing the table in the database",
        )
    add_command("import-history", _import_history, "data", "visits")
    reload = add_command("reload-days", _reload_days, "exports", "visits")
    for date_option in ("--first", "--last", "--export-date"):
        reload.add_argument(date_option, type=date.fromisoformat, required=True)
    stream = add_command(
        "stream-exports", _stream_exports, "inbox", "visit-log", "progress"
    )
    stream.add_argument(
        "--keep-running",
        action="store_true",
        help="wait for more files instead of stopping",
    )

    queries = discover_queries()
    query = add_command("query", _run_query, "data", "output")
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:29} {function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )
    return parser
