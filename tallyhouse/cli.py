"""Command-line interface for predefined queries and scheduled jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.jobs.exports import EXPORTED_REPORTS, export_reports
from tallyhouse.jobs.facts import FactStore
from tallyhouse.jobs.journal import JournalStore
from tallyhouse.jobs.lake import Lake
from tallyhouse.jobs.maintenance import maintain_lake
from tallyhouse.jobs.masters import MasterData, try_load_stock
from tallyhouse.jobs.monthly import MonthlyStore
from tallyhouse.jobs.sync import SalesStores, build_folder_sources
from tallyhouse.operators.sales.bundle import DisplayOptions, ReportBundle
from tallyhouse.operators.sales.display import LAYOUTS
from tallyhouse.operators.sales.filters import SalesFilter
from tallyhouse.operators.sales.periods import PERIOD_MODES
from tallyhouse.plans.catalog import discover_queries, writes_output
from tallyhouse.plans.purchasing.queries import weekly_purchasing_run
from tallyhouse.plans.reports.queries import all_sources
from tallyhouse.session import session_builder
from tallyhouse.sources.exports import export
from tallyhouse.sources.inputs import read_till_table
from tallyhouse.sources.schemas import DATE_COLUMNS, RECEIPT_TABLES
from tallyhouse.sources.workbooks import read_drop_folder
from tallyhouse.streaming.facts import maintain_facts
from tallyhouse.streaming.inbox import read_inbox

Arguments = argparse.Namespace

FOLDER_HELP = {
    "data": "folder of input tables, each named <table>.parquet",
    "lake": "folder of the lake",
    "store": "folder for the tables and reports that the job keeps",
    "masters": "folder of the lookups that the command masters has loaded",
    "inbox": "folder in which new files arrive",
    "to": "folder to write the result into",
}


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query and show or export the result."""
    query = discover_queries()[args.name]
    output_kwargs = {"output_dir": args.store} if writes_output(query) else {}
    result = query(spark, args.data, **output_kwargs)
    if args.to:
        export(result, args.to, args.name, args.format)
    else:
        result.show(truncate=40)


def run_sync(spark: SparkSession, args: Arguments) -> None:
    """Sync the point-of-sale tables to the lake."""
    sources = {name: read_till_table(spark, args.data, name) for name in DATE_COLUMNS}
    Lake(spark, args.lake).sync_all(sources)


def run_sales(spark: SparkSession, args: Arguments) -> None:
    """Sync every source, then update the fact tables, monthly store and combined dataset."""
    sources = build_folder_sources(spark, args.data, args.sources)
    report = SalesStores(spark, args.store).sync(sources, args.date_from, args.date_to)
    if report.failed:
        raise SystemExit(
            "\n".join(f"{name}: {error}" for name, error in report.failed.items())
        )


def run_maintain(spark: SparkSession, args: Arguments) -> None:
    """Rebuild corrupt lake partitions from the point-of-sale tables and compact small files."""
    sources = {name: read_till_table(spark, args.data, name) for name in DATE_COLUMNS}
    maintain_lake(Lake(spark, args.lake), sources)


def run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a date range in the lake from the point-of-sale tables."""
    for name in args.tables:
        source_df = read_till_table(spark, args.data, name)
        Lake(spark, args.lake).backfill(name, source_df, args.date_from, args.date_to)


def run_facts(spark: SparkSession, args: Arguments) -> None:
    """Build the receipt, payment and item fact tables from the lake."""
    FactStore(spark, args.store).build(Lake(spark, args.lake).tills())


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream files arriving in <inbox>/<table> into the lake and update the fact tables."""
    streams = (
        read_inbox(spark, f"{args.inbox}/{name}", name) for name in RECEIPT_TABLES
    )
    targets = Lake(spark, args.lake), FactStore(spark, args.store)
    writer = maintain_facts(*streams, *targets, checkpoint=f"{args.store}/checkpoint")
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def run_masters(spark: SparkSession, args: Arguments) -> None:
    """Load the purchasing settings and the stock list from their workbooks."""
    MasterData(spark, args.store).load(args.settings, args.stock)


def run_purchasing(spark: SparkSession, args: Arguments) -> None:
    """Ingest new order forms from email and write the packs and reports for one or all weeks."""
    weekly_purchasing_run(spark, args.data, args.store, args.week)


def run_journals(spark: SparkSession, args: Arguments) -> None:
    """Import a folder of till journal spreadsheets."""
    if args.masters:
        stock = MasterData(spark, args.masters).stock()
    else:
        stock = try_load_stock(spark, args.data) if args.data else None
    JournalStore(spark, args.store).import_workbooks(
        read_drop_folder(spark, args.inbox), stock
    )


def run_reports(spark: SparkSession, args: Arguments) -> None:
    """Export filtered sales reports from raw till and journal data, the lake or a monthly store."""
    sales_filter, options = (
        cls(**{field.name: getattr(args, field.name) for field in fields(cls)})
        for cls in (SalesFilter, DisplayOptions)
    )
    if args.lake and args.store:
        bundle = MonthlyStore(spark, args.store).reports(
            Lake(spark, args.lake).tills(), sales_filter
        )
    elif args.lake:
        bundle = ReportBundle(
            [Lake(spark, args.lake).tills().within(sales_filter).feed()], sales_filter
        )
    else:
        bundle = all_sources(spark, args.data, sales_filter)
    export_reports(
        bundle, args.to, args.reports, options, args.format, args.percent_text
    )


def _add_folder_arguments(
    parser: argparse.ArgumentParser, *names: str, required: bool = True
) -> None:
    for name in names:
        parser.add_argument(
            f"--{name}", required=required, metavar="FOLDER", help=FOLDER_HELP[name]
        )


def _add_date_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    for flag in ("--date-from", "--date-to"):
        parser.add_argument(
            flag, type=date.fromisoformat, required=required, metavar="YYYY-MM-DD"
        )


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    _add_folder_arguments(
        parser.add_mutually_exclusive_group(required=True),
        "data",
        "lake",
        required=False,
    )
    parser.add_argument(
        "--store", metavar="FOLDER", help="monthly store to serve --lake from"
    )
    _add_date_arguments(parser, required=False)
    for field in fields(SalesFilter):
        if field.default == ():
            arg_type = int if field.name == "weekdays" else str
            parser.add_argument(f"--{field.name}", nargs="+", type=arg_type, default=())
    parser.add_argument(
        "--reports", nargs="+", choices=LAYOUTS, default=EXPORTED_REPORTS
    )
    parser.add_argument(
        "--modes", nargs="+", choices=PERIOD_MODES, default=PERIOD_MODES
    )
    parser.add_argument("--search-text", default="")
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    for flag in ("--totals-only", "--per-day", "--per-outlet", "--percent-text"):
        parser.add_argument(flag, action="store_true")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        _add_folder_arguments(subparser, *folders)
        return subparser

    query = add_command("query", run_query, "data")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--format", choices=("csv", "parquet"), default="parquet")
    _add_folder_arguments(query, "store", "to", required=False)

    add_command("sync", run_sync, "data", "lake")
    sales = add_command("sales", run_sales, "data", "store")
    sales.add_argument("--sources", nargs="+", required=True)
    _add_date_arguments(sales, required=False)

    add_command("maintain", run_maintain, "data", "lake")
    backfill = add_command("backfill", run_backfill, "data", "lake")
    backfill.add_argument(
        "--tables", nargs="+", choices=DATE_COLUMNS, default=RECEIPT_TABLES
    )
    _add_date_arguments(backfill, required=True)

    add_command("facts", run_facts, "lake", "store")
    stream = add_command("stream", run_stream, "inbox", "lake", "store")
    stream.add_argument(
        "--every", help='keep running, with a batch e.g. every "5 minutes"'
    )

    masters = add_command("masters", run_masters, "store")
    for flag in ("--settings", "--stock"):
        masters.add_argument(flag, required=True, metavar="XLSX")
    purchasing = add_command("purchasing", run_purchasing, "data", "store")
    purchasing.add_argument("--week", type=date.fromisoformat, metavar="MONDAY")

    journals = add_command("journals", run_journals, "inbox", "store")
    _add_folder_arguments(
        journals.add_mutually_exclusive_group(), "data", "masters", required=False
    )
    _add_report_options(add_command("reports", run_reports, "to"))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or session_builder(args.local).getOrCreate(),
        args,
    )
