"""Build, refresh, stream and query the revenue table from the command line."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallygrid.errors import BuildMismatchError, PublishError
from tallygrid.jobs import builds
from tallygrid.jobs.backfill import backfill, summarise_backfill
from tallygrid.jobs.export import export_report
from tallygrid.jobs.loads import take_in
from tallygrid.jobs.refresh import IncrementalReport
from tallygrid.jobs.repricing import RepricedReport
from tallygrid.period import JANUARY_2025, Period
from tallygrid.queries import all_queries
from tallygrid.schemas import INGESTIONS_SCHEMA, PERIOD_REQUESTS_SCHEMA, PRODUCTS_SCHEMA
from tallygrid.session import create_session
from tallygrid.sinks import Target
from tallygrid.sinks.catalog import CatalogTable
from tallygrid.sinks.published import PublishedTable
from tallygrid.sources.csv_delivery import PRODUCT_FILES, SALES_FILES
from tallygrid.sources.database import Database
from tallygrid.sources.tables import read_table
from tallygrid.streaming.files import SalesFileLoader
from tallygrid.streaming.runner import read_file_stream
from tallygrid.streaming.sales import LiveReport

_TABLE_HELP = "a Parquet path (with a slash) or a catalog table"


def _resolve_period(args: Namespace) -> Period:
    return args.period or JANUARY_2025


def _read_sources(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, args.products, PRODUCTS_SCHEMA), read_table(
        spark, args.sales, INGESTIONS_SCHEMA
    )


def _resolve_target(spark: SparkSession, args: Namespace) -> Target:
    return (
        CatalogTable(spark, args.view, args.target)
        if args.view
        else PublishedTable(spark, args.target)
    )


def _build_sql(spark: SparkSession, args: Namespace) -> None:
    """Build the revenue table from stored tables with a SQL script."""
    script = args.script.read_text(encoding="utf-8") if args.script else None
    print(
        builds.build_from_tables(
            spark,
            args.products,
            args.sales,
            _resolve_target(spark, args),
            _resolve_period(args),
            script,
        )
    )


def _build_csv(spark: SparkSession, args: Namespace) -> None:
    """Build the revenue table from CSV files."""
    files = args.product_files, args.sales_files
    print(
        builds.build_from_csv(
            spark,
            *files,
            _resolve_target(spark, args),
            _resolve_period(args),
            args.skip_unsound,
        )
    )


def _build_both(spark: SparkSession, args: Namespace) -> None:
    """Build from tables, then from files, and verify that both builds agree."""
    tables = (args.products, args.sales)
    files = (args.product_files, args.sales_files)
    print(
        *builds.build_both_ways(
            spark, tables, files, _resolve_target(spark, args), _resolve_period(args)
        )
    )


def _build_database(spark: SparkSession, args: Namespace) -> None:
    """Build the revenue table inside the database that holds the sources."""
    lines = (
        args.properties.read_text(encoding="utf-8").splitlines()
        if args.properties
        else []
    )
    properties = dict(line.split("=", 1) for line in lines if "=" in line)
    database = Database(
        spark, args.url, properties, args.connections, args.doubles_as_text
    )
    print(
        builds.build_in_database(
            database, args.products, args.sales, args.revenue, _resolve_period(args)
        )
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Build the revenue table for every period in a table of requests."""
    requests = read_table(spark, args.requests, PERIOD_REQUESTS_SCHEMA)
    table = PublishedTable(spark, args.target, partition_by="period_id")
    backfill(*_read_sources(spark, args), requests, table)
    for summary in (
        summarise_backfill(requests, table).orderBy("period_id").toLocalIterator()
    ):
        print(*summary)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply one numbered batch of ingestions, rewriting only the days that it touches."""
    products, ingestions = _read_sources(spark, args)
    print(
        IncrementalReport(products, _resolve_period(args), args.target).apply(
            ingestions, args.batch
        )
    )


def _reprice(spark: SparkSession, args: Namespace) -> None:
    """Publish a report from --sales, or later bring it up to date with a numbered --batch of catalog rows."""
    table = RepricedReport(spark, _resolve_period(args), args.target)
    products = read_table(spark, args.products, PRODUCTS_SCHEMA)
    if args.sales:
        print(table.build(products, read_table(spark, args.sales, INGESTIONS_SCHEMA)))
    else:
        print(table.refresh(products, args.batch))


def _take_in(spark: SparkSession, args: Namespace) -> None:
    """Load exactly the named CSV files into a table per source, and print a receipt for each file."""
    for layout, manifest in (
        (PRODUCT_FILES, args.product_files),
        (SALES_FILES, args.sales_files),
    ):
        table = PublishedTable(spark, f"{args.target}/{layout.source}")
        for load_result in (
            take_in(spark, manifest, layout, table).orderBy("file").toLocalIterator()
        ):
            print(*load_result, sep="\t")


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the report into a new folder, ordered for the dashboard."""
    export_report(*_read_sources(spark, args), _resolve_period(args), args.target)


def _stream_report(spark: SparkSession, args: Namespace) -> None:
    """Keep the revenue table current while Parquet files of ingestions land in the sales folder."""
    job = LiveReport(
        read_table(spark, args.products, PRODUCTS_SCHEMA),
        _resolve_period(args),
        args.target,
    )
    job.start(
        read_file_stream(spark, args.sales, INGESTIONS_SCHEMA), every=args.every
    ).awaitTermination()


def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Load sales CSV files as they land, with a quarantine and a ledger."""
    loader = SalesFileLoader(spark, args.target, args.inbox)
    loader.start(loader.watch(), every=args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a shop's folder, and show or publish its result."""
    result = all_queries()[args.name](
        spark, args.data, **({"period": args.period} if args.period else {})
    )
    if args.target:
        print(PublishedTable(spark, args.target).replace(result))
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    period, tables, files, target, view, interval = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    period.add_argument(
        "--period",
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="days as YYYY-MM-DD, both included",
    )
    tables.add_argument("--products", required=True, help=_TABLE_HELP)
    tables.add_argument("--sales", required=True, help=_TABLE_HELP)
    files.add_argument(
        "--product-files", required=True, nargs="+", help="CSV files or folders"
    )
    files.add_argument(
        "--sales-files", required=True, nargs="+", help="CSV files or folders"
    )
    target.add_argument("--target", required=True, help="the folder to publish in")
    view.add_argument("--view", help="publish under this name in the Spark catalog")
    interval.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )

    parser = ArgumentParser(prog="tallygrid", description=__doc__)
    parser.add_argument("--cores", type=int, help="run locally on this many threads")
    parser.set_defaults(period=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    subparser = add_command("build-sql", _build_sql, tables, target, view, period)
    subparser.add_argument(
        "--script",
        type=Path,
        help="a Spark SQL query to use instead of the bundled one",
    )

    subparser = add_command("build-csv", _build_csv, files, target, view, period)
    subparser.add_argument(
        "--skip-unsound",
        action="store_true",
        help="leave out bad files instead of stopping",
    )

    add_command("build-both", _build_both, tables, files, target, view, period)

    subparser = add_command("build-database", _build_database, period)
    subparser.add_argument("--url", required=True, help="a JDBC URL")
    subparser.add_argument(
        "--doubles-as-text",
        action="store_true",
        help="for a database without NaN and infinity",
    )
    subparser.add_argument(
        "--properties",
        type=Path,
        help="a file of name=value lines, such as user and password",
    )
    subparser.add_argument("--connections", type=int, default=Database.connections)
    for name in ("products", "sales", "revenue"):
        subparser.add_argument(f"--{name}", default=name, help="the table's name")

    subparser = add_command("backfill", _backfill, tables, target)
    subparser.add_argument("--requests", required=True, help=_TABLE_HELP)

    subparser = add_command("refresh", _refresh, tables, target, period)
    subparser.add_argument(
        "--batch", type=int, required=True, help="one more than the batch before"
    )

    subparser = add_command("reprice", _reprice, target, period)
    subparser.add_argument("--products", required=True, help=_TABLE_HELP)
    mode_group = subparser.add_mutually_exclusive_group(required=True)
    mode_group.add_argument("--sales", help=_TABLE_HELP)
    mode_group.add_argument("--batch", type=int, help="greater than the batch before")

    add_command("take-in", _take_in, files, target)
    add_command("export", _export, tables, target, period)
    add_command("stream-report", _stream_report, tables, target, period, interval)

    subparser = add_command("stream-files", _stream_files, target, interval)
    subparser.add_argument(
        "--inbox", required=True, help="the folder in which files land"
    )

    subparser = add_command("query", _query, period)
    subparser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    subparser.add_argument(
        "--data", required=True, help="the folder that holds the shop's tables"
    )
    subparser.add_argument("--target", help="publish the result in this folder")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status. Builds print the number of rows written."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.run is _query
        and args.period
        and "period" not in inspect.signature(all_queries()[args.name]).parameters
    ):
        parser.error(f"{args.name} takes no period")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.period = Period.parse(*args.period) if args.period else None
        args.run(spark or create_session(args.cores), args)
    except (FileNotFoundError, ValueError, PublishError, BuildMismatchError) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0
