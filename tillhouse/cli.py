"""CLI entry point: ``python -m tillhouse <command>``. A scheduler calls ``refresh`` once a day."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillhouse.entities import SHIPMENTS
from tillhouse.plans.approvals import approve_statuses
from tillhouse.plans.cleaning import get_cleaning_backlog
from tillhouse.plans.inventory import table_sizes
from tillhouse.plans.quarantine import replay_dead_letters
from tillhouse.plans.refresh import build_warehouse, compact_warehouse, sync_warehouse
from tillhouse.reports.views import PUBLIC_ROLE, register_tables, register_views
from tillhouse.session import build_session
from tillhouse.sources.bronze import bronze_feeds
from tillhouse.sources.extract import JdbcSource, extract_and_land
from tillhouse.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Any failure exits the process with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.command(build_session(), args)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the transaction tables from the database at spark.tillhouse.source.url to CSV files."""
    for extract in extract_and_land(spark, landing=args.landing):
        print(
            f"{extract.entity.raw_table}: {extract.rows_extracted} rows in {extract.folder}"
        )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the whole warehouse from the landed files, replacing what it held."""
    build_warehouse(Warehouse(spark, args.warehouse), args.landing, args.now)
    _status(spark, args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load newly landed files, and bring clean tables, dimensions and facts up to date."""
    warehouse = Warehouse(spark, args.warehouse)
    source = JdbcSource.from_session(spark) if args.extract else None
    sync_warehouse(warehouse, args.landing, args.now, source, args.catch_up)
    _status(spark, args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the deltas of earlier refreshes into the tables, which makes reading them cheaper."""
    compact_warehouse(Warehouse(spark, args.warehouse))


def _approve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Accept further shipment statuses from now on, and release their rows from quarantine."""
    with Warehouse(spark, args.warehouse).transaction(args.now) as txn:
        approve_statuses(txn, args.statuses)
        released_df = replay_dead_letters(txn, SHIPMENTS, args.now.date())
    print(f"{released_df.count()} rows released")


def _backlog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the bronze rows that wait to be cleaned."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    get_cleaning_backlog(snapshot, bronze_feeds(snapshot)).sort("source_table").show()


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the number of rows in each table."""
    for table_size in table_sizes(Warehouse(spark, args.warehouse).snapshot()):
        print("{layer:<12}{source_table:<18}{row_count:>16,}".format(**table_size))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a statement over the report views, and show its first rows."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    if args.unmasked_tables:
        register_tables(snapshot)
    register_views(snapshot, args.now.date(), args.role)
    spark.sql(args.statement).show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail warehouse on Spark."
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(tzinfo=None),
        help="the load time and business date (default: the present time in UTC)",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=f"the {folder} folder"
            )
        return subparser

    add_command("extract", _extract, "landing")
    add_command("build", _build, "landing", "warehouse")
    add_command("status", _status, "warehouse")
    add_command("backlog", _backlog, "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("approve", _approve, "warehouse").add_argument("statuses", nargs="+")
    refresh_parser = add_command("refresh", _refresh, "landing", "warehouse")
    refresh_parser.add_argument(
        "--extract", action="store_true", help="first extract from the database"
    )
    refresh_parser.add_argument(
        "--catch-up",
        action="store_true",
        help="also apply late payments, returns and versions",
    )
    sql_parser = add_command("sql", _sql, "warehouse")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--role", default=PUBLIC_ROLE, help="the role that views are masked for"
    )
    sql_parser.add_argument(
        "--rows", type=int, default=30, help="how many rows to show"
    )
    sql_parser.add_argument(
        "--unmasked-tables",
        action="store_true",
        help="also make the stored tables available",
    )
    return parser
