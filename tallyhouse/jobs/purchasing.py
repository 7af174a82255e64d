"""End-to-end weekly and monthly purchasing pipelines that produce supplier orders and reports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.jobs.intake import IntakeLedger
from tallyhouse.jobs.packs import SupplierPacks
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.purchasing import checklist, config, forms, packs, supplies
from tallyhouse.operators.purchasing.dispatch import dispatch_manifest
from tallyhouse.rules import MAIL_RULES, SUPPLIES_TERMS, MailRules, SuppliesTerms
from tallyhouse.sources.exports import export
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import stage

log = logging.getLogger(__name__)

WEEKLY_SCHEMAS = {
    "orders": "supplier string, outlet string, file_path string, ordered_lines bigint, qty double",
    "supplier_demand": """
        supplier string, product string, product_alt string, delivery_date date, qty double,
        outlet_count bigint, is_listed boolean
    """,
    "checklist": """
        supplier string, outlet string, file_path string, sheet_name string, status string,
        name_mismatch boolean, bad_date boolean
    """,
    "unknown_outlet_names": "typed_name string, sheets bigint",
    "dispatch_manifest": """
        supplier string, attachment string, to_list array<string>, cc_list array<string>,
        subject string, body string, is_ready boolean
    """,
}
SUPPLIES_ORDER_SCHEMA = """
    file_path string, outlet string, supplier string, item_pos int, order_month date,
    delivery_date date, full_name string, address string, qty double, amount double
"""


@dataclass(frozen=True)
class WeeklyRun:
    """Reports written by a weekly run, for the weeks it processed."""

    demand: DataFrame
    checklist: DataFrame
    manifest: DataFrame
    missing_workbooks: DataFrame


@dataclass(frozen=True)
class MonthlyRun:
    """Result of a monthly run: the stored supplies orders and the run's reports."""

    orders: DataFrame
    minimum_check: DataFrame
    files_without_outlets: DataFrame


def export_checklist(
    sheets: DataFrame, outlets: DataFrame, settings: DataFrame, root: str
) -> DataFrame:
    """Write the ``checklist`` and ``unknown_outlet_names`` reports, and return the checklist."""
    checklist_df = stage(checklist.build_checklist(sheets, outlets, settings))
    run_concurrently(
        checklist_df.sparkSession,
        lambda: export(
            checklist_df.orderBy(*checklist.CHECKLIST_COLUMNS), root, "checklist"
        ),
        lambda: export(
            checklist.count_unmatched_names(sheets, outlets),
            root,
            "unknown_outlet_names",
        ),
    )
    return checklist_df


def export_manifest(
    sheets: DataFrame, settings: DataFrame, root: str, rules: MailRules = MAIL_RULES
) -> DataFrame:
    """Write the ``dispatch_manifest`` for the packs built from ``sheets``. No email is sent."""
    manifest = dispatch_manifest(sheets, settings, rules=rules)
    return export(manifest, root, "dispatch_manifest", "parquet")


def get_weekly_table(spark: SparkSession, root: str, name: str) -> ParquetTable:
    """Return the named ``WEEKLY_SCHEMAS`` table under ``root``, partitioned by delivery week."""
    schema = f"week_start date, {WEEKLY_SCHEMAS[name]}"
    return ParquetTable(spark, f"{root}/{name}", schema, ("week_start",))


def run_weekly_purchasing(
    messages: DataFrame,
    cells: DataFrame,
    outlets: DataFrame,
    settings: DataFrame,
    root: str,
    rules: MailRules = MAIL_RULES,
    week: date | None = None,
) -> WeeklyRun:
    """Ingest emailed order forms, pack them by supplier and write the downstream reports.

    Outputs under ``root`` are the intake ledger, the selected submissions whose workbook has no
    cells and, partitioned by delivery week, the packs, their summaries and the
    :func:`get_weekly_table` reports. If ``week`` (a Monday) is given, only that week's forms are
    parsed and only its partitions are written.
    """
    if week and week.weekday():
        raise ValueError(f"A week is named by its Monday, but {week} is a {week:%A}")
    spark = messages.sparkSession
    ledger = IntakeLedger(spark, root, rules=rules)
    store = SupplierPacks(spark, root)
    ledger.take_in(messages, outlets)
    submissions = ledger.current()
    missing_df = lookup_join(
        submissions, cells.select("content_id").distinct(), ["content_id"], "left_anti"
    )
    if week:
        cells = cells.filter(F.col("week_start") == week)
    files = stage(packs.get_submitted_files(submissions, cells))
    weeks = {(week,)} if week else store.cells.partitions_of(files)
    submitted_cells = lookup_join(
        cells, files.select("file_path"), ["file_path"], "left_semi"
    )
    sheets = stage(
        forms.with_headings(
            packs.get_submitted_sheets(files, submitted_cells), submitted_cells
        )
    )
    latest_sheets = packs.get_latest_sheets(sheets)

    def write_report(name: str, df: DataFrame) -> DataFrame:
        table = get_weekly_table(spark, root, name)
        table.replace_partitions(df, weeks)
        return table.read(weeks)

    def write_packs() -> None:
        store.cells.replace_partitions(
            packs.get_pack_cells(latest_sheets, cells), weeks
        )
        store.summarise(weeks)

    def write_demand() -> DataFrame:
        lines = stage(packs.get_pack_lines(sheets, cells).filter("qty > 0"))
        write_report(
            "orders",
            packs.compute_order_totals(sheets, lines, [*packs.ORDER_KEY, "file_path"]),
        )
        known_suppliers = config.get_supplier_names(settings)
        return write_report(
            "supplier_demand", packs.supplier_demand(lines, known_suppliers)
        )

    def write_checklist() -> DataFrame:
        write_report(
            "unknown_outlet_names",
            checklist.count_unmatched_names(latest_sheets, outlets, ["week_start"]),
        )
        return write_report(
            "checklist", checklist.build_checklist(latest_sheets, outlets, settings)
        )

    _, *reports = run_concurrently(
        spark,
        write_packs,
        write_demand,
        write_checklist,
        lambda: write_report(
            "dispatch_manifest", dispatch_manifest(latest_sheets, settings, rules=rules)
        ),
        partial(export, missing_df, root, "missing_workbooks"),
    )
    return WeeklyRun(*reports)


def supplies_orders(spark: SparkSession, root: str) -> ParquetTable:
    """Return the supplies orders table under ``root``, partitioned by supplier and month."""
    path = f"{root}/supplies_orders"
    partition_cols = ("supplier", "order_month")
    return ParquetTable(spark, path, SUPPLIES_ORDER_SCHEMA, partition_cols, ("outlet",))


def run_monthly_supplies(
    cells: DataFrame, root: str, terms: Sequence[SuppliesTerms] = SUPPLIES_TERMS
) -> MonthlyRun:
    """Build next month's orders from the supplies workbooks, replacing any stored for that month.

    Orders below a supplier's minimum are reported but still written.
    """
    workbooks = forms.in_folder(cells, "supplies")
    outlets = stage(supplies.extract_district_outlets(workbooks))
    lines = supplies.extract_supplies_lines(workbooks, outlets, terms)
    table = supplies_orders(cells.sparkSession, root)

    def write_orders() -> None:
        months = workbooks.select(supplies.order_month().alias("order_month"))
        table.upsert(
            supplies.schedule_orders(lines, terms), ["order_month"], replaced=months
        )

    _, minimum_check, files_without_outlets = run_concurrently(
        cells.sparkSession,
        write_orders,
        lambda: export(
            supplies.check_minimums(lines, outlets, terms), root, "minimum_check"
        ),
        lambda: export(
            supplies.files_without_outlets(workbooks, outlets),
            root,
            "files_without_outlets",
        ),
    )
    if not files_without_outlets.isEmpty():
        log.warning(
            "Some supplies workbooks list no outlet; see %s/files_without_outlets", root
        )
    return MonthlyRun(table.read(), minimum_check, files_without_outlets)
