"""Command-line interface with one subcommand per job and one for the built-in queries."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginwise.errors import InputError
from marginwise.jobs import publish
from marginwise.jobs.dashboard import export_selection, snapshot_dashboard
from marginwise.jobs.incremental import merge_incremental_batch
from marginwise.jobs.ingest import ingest_folder
from marginwise.jobs.price_changes import merge_price_changes
from marginwise.jobs.profile import catalog_database, profile_database
from marginwise.jobs.reload import reload_changed_extracts
from marginwise.jobs.report import answer_business_questions
from marginwise.jobs.retention import apply_retention
from marginwise.jobs.validate import validate_raw_tables
from marginwise.operators.dashboard import Selection
from marginwise.plans.catalog import get_builtin_queries
from marginwise.schemas import RAW_SCHEMAS
from marginwise.session import build_session
from marginwise.sources import files
from marginwise.sources.csv_extract import find_rejected_records
from marginwise.sources.database import Database
from marginwise.streaming import extracts, invoices, sales
from marginwise.streaming.runner import read_raw_table_stream

log = logging.getLogger(__name__)

EXIT_INVALID_INPUT = 1
EXIT_SOME_FILES_FAILED = 3

_PUBLISHERS = {
    "standard": publish.publish_summary,
    "unguarded": publish.publish_unguarded_summary,
    "typed": publish.publish_typed_summary,
}

# Stream name -> (streaming job, raw source tables, sink table).
_STREAMS = {
    "summary": (sales.keep_summary_current, ["store_sales"], sales.live_summary),
    "daily-sales": (
        sales.keep_daily_sales_current,
        ["store_sales"],
        sales.daily_vendor_sales,
    ),
    "invoices": (
        invoices.keep_invoices_current,
        ["vendor_invoice"],
        invoices.current_invoices,
    ),
    "matches": (
        invoices.keep_matches_current,
        ["purchases", "vendor_invoice"],
        invoices.invoice_matches,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, show or write its result, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(
        filename=args.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        result_df = args.run(Database(spark, args.database, args.raw), args)
    except (InputError, FileNotFoundError) as error:
        log.error("%s", error)
        return EXIT_INVALID_INPUT

    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
    if (
        args.command == "ingest"
        and not result_df.filter(col("status") == "failed").isEmpty()
    ):
        return EXIT_SOME_FILES_FAILED
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="marginwise", description="Procurement and sales analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, handler: Callable[[Database, Namespace], DataFrame]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        _add_common_arguments(subparser)
        return subparser

    subparser = add_command(
        "ingest",
        "load CSV extracts into raw tables",
        lambda db, args: ingest_folder(db, args.folder),
    )
    subparser.add_argument("folder", help="the folder of CSV extracts")

    subparser = add_command(
        "reload",
        "load only the extracts that changed",
        lambda db, args: reload_changed_extracts(db, args.folder),
    )
    subparser.add_argument("folder", help="the folder of CSV extracts")

    subparser = add_command(
        "rejects",
        "list the records that keep CSV extracts from loading",
        lambda db, args: find_rejected_records(db.spark, args.folder),
    )
    subparser.add_argument("folder", help="the folder of CSV extracts")

    add_command(
        "profile",
        "list the tables and store previews",
        lambda db, _: profile_database(db),
    )
    add_command(
        "catalog",
        "list every table's columns and gaps",
        lambda db, _: catalog_database(db),
    )
    add_command(
        "validate", "quarantine flawed raw rows", lambda db, _: validate_raw_tables(db)
    )

    subparser = add_command(
        "retain",
        "archive old raw rows",
        lambda db, args: apply_retention(db, args.cutoff),
    )
    subparser.add_argument(
        "cutoff", type=date.fromisoformat, help="the first day that stays live"
    )

    subparser = add_command(
        "publish", "rebuild the summary", lambda db, args: _PUBLISHERS[args.form](db)
    )
    subparser.add_argument("--form", choices=_PUBLISHERS, default="standard")

    subparser = add_command(
        "refresh",
        "ingest if raw tables are missing, then rebuild the summary",
        lambda db, args: publish.refresh_summary(db, args.folder),
    )
    subparser.add_argument("folder", help="the folder of CSV extracts")

    subparser = add_command(
        "merge",
        "merge a delivery of new raw rows into the summary",
        lambda db, args: merge_incremental_batch(db, args.delivery, args.batch),
    )
    subparser.add_argument(
        "delivery", help="a folder with new rows of any of the raw tables"
    )
    subparser.add_argument(
        "--batch", required=True, help="a name under which it is merged only once"
    )

    subparser = add_command(
        "reprice",
        "merge changes to the price list into the summary",
        _run_price_changes,
    )
    subparser.add_argument("changes", help="a Parquet file or folder of changes")
    subparser.add_argument(
        "--batch", required=True, help="a name under which it is merged only once"
    )

    subparser = add_command(
        "export",
        "write the summary as CSV",
        lambda db, args: publish.export_summary(db, args.path),
    )
    subparser.add_argument(
        "path", help="the export's folder; an earlier export there is replaced"
    )

    add_command(
        "report",
        "answer the business questions",
        lambda db, _: answer_business_questions(db),
    )

    for name, help_text, job in (
        (
            "dashboard",
            "store the dashboard's tables for a selection",
            snapshot_dashboard,
        ),
        (
            "audit",
            "store a selection's cards, drill-down and rows as text",
            export_selection,
        ),
    ):
        subparser = add_command(name, help_text, partial(_run_with_selection, job))
        _add_selection_arguments(subparser)
        subparser.add_argument("--drill-into", help="the vendor name to drill into")
        subparser.add_argument(
            "--fallback-csv", help="an export to read if no summary is stored"
        )

    subparser = add_command("sql", "run a statement over the tables", _run_sql)
    subparser.add_argument("statement")
    _add_settings_argument(
        subparser, "the value of the marker :NAME, as JSON or else as text"
    )

    subparser = add_command(
        "stream", "keep a table current from arriving files", _run_stream
    )
    subparser.add_argument("job", choices=_STREAMS)
    subparser.add_argument(
        "source", help="the folder in whose raw tables the files arrive"
    )
    _add_interval_argument(subparser)

    subparser = add_command(
        "stream-extract",
        "load an extract's records as they arrive",
        _run_extract_stream,
    )
    subparser.add_argument("table", choices=RAW_SCHEMAS)
    subparser.add_argument(
        "source", help="the folder of the tables extract_files and extract_records"
    )
    subparser.add_argument("file", help="the extract's name in those tables")
    _add_interval_argument(subparser)

    queries = get_builtin_queries()
    subparser = add_command(
        "query", "run a ready-made query; the database is only read", _run_query
    )
    subparser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    _add_settings_argument(
        subparser, "a parameter of the query, such as vendor=4466 or as_of=2025-06-30"
    )
    _add_selection_arguments(subparser)
    subparser.epilog = "\n".join(
        f"{name:28} {query.__doc__}" for name, query in queries.items()
    )
    return parser


def _add_common_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("database", help="the folder of Parquet tables")
    parser.add_argument("--raw", help="another folder to read the raw tables from")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=25, help="how many rows to show otherwise"
    )
    parser.add_argument("--log-file", help="append the log to this file")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )


def _add_selection_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--vendor", action="append", default=[], help="a vendor name; may repeat"
    )
    parser.add_argument(
        "--brand", action="append", default=[], type=int, help="may repeat"
    )
    parser.add_argument(
        "--min-margin", type=float, default=Selection.min_margin, help="in percent"
    )


def _add_interval_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="keep running, with a batch every '1 minute' or so"
    )


def _add_settings_argument(parser: ArgumentParser, help_text: str) -> None:
    def parse_setting(text: str) -> tuple[str, str]:
        name, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
        return name, value

    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=parse_setting,
        metavar="NAME=VALUE",
        help=help_text,
    )


def _build_selection(args: Namespace) -> Selection:
    return Selection(tuple(args.vendor), tuple(args.brand), args.min_margin)


def _run_with_selection(
    job: Callable[..., DataFrame], database: Database, args: Namespace
) -> DataFrame:
    return job(database, _build_selection(args), args.drill_into, args.fallback_csv)


def _run_price_changes(database: Database, args: Namespace) -> DataFrame:
    if not files.exists(database.spark, args.changes):
        raise FileNotFoundError(f"No such table: {args.changes}")
    changes_df = database.spark.read.parquet(files.escape_glob(args.changes))
    return merge_price_changes(database, changes_df, args.batch)


def _run_sql(database: Database, args: Namespace) -> DataFrame:
    def parse_value(text: str) -> Any:
        try:
            return json.loads(text)
        except ValueError:
            return text

    return database.sql(
        args.statement, {name: parse_value(text) for name, text in args.set}
    )


def _run_stream(database: Database, args: Namespace) -> DataFrame:
    job, source_tables, get_sink_table = _STREAMS[args.job]
    streams = [
        read_raw_table_stream(database.spark, args.source, name)
        for name in source_tables
    ]
    job(database, *streams, interval=args.interval).awaitTermination()
    return get_sink_table(database).read()


def _run_extract_stream(database: Database, args: Namespace) -> DataFrame:
    job = extracts.ingest_delivery(
        database, args.table, args.source, args.file, args.interval
    )
    job.awaitTermination()
    return extracts.ingest_outcomes(database, args.table).groupBy("status").count()


def _run_query(database: Database, args: Namespace) -> DataFrame:
    """Run a built-in query, converting each parameter to its default's type (``str`` if None)."""
    query = get_builtin_queries()[args.name]
    param_types = {
        name: str if parameter.default is None else type(parameter.default)
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty
    }
    parameters = {}
    if param_types.pop("selection", None):
        parameters["selection"] = _build_selection(args)
    elif _build_selection(args) != Selection():
        raise InputError(f"{args.name} takes no --vendor, --brand or --min-margin")
    for name, text in args.set:
        if name not in param_types:
            raise InputError(
                f"{args.name} has no parameter {name}; it has {list(param_types)}"
            )
        convert = (
            param_types[name].fromisoformat
            if issubclass(param_types[name], date)
            else param_types[name]
        )
        try:
            parameters[name] = convert(text)
        except ValueError as error:
            raise InputError(f"Cannot set {name}: {error}") from error
    return query(database.spark, database, **parameters)
