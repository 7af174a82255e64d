"""Storage for till journals. Each file is one load, and reloading it replaces only its rows."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_money
from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.operators.journal.rows import rows_from_cells
from tallyhouse.operators.journal.tables import Journal, ParsedJournal, parse_journal
from tallyhouse.operators.keyed import lookup_join, merge_summaries
from tallyhouse.rules import JOURNAL_RULES, JournalRules
from tallyhouse.sources.exports import export
from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workbooks import extract_cells, is_workbook, unreadable_files
from tallyhouse.sources.workspace import stage

log = logging.getLogger(__name__)

LOAD_KEY = ("file_path", "load_date")
_RECEIPT_BASE_SCHEMA = """
    header_row bigint, receipt_no string, store_code string, receipt_date date, receipt_time string
"""
JOURNAL_SCHEMAS = {
    "loads": "journal_rows bigint",
    "receipts": f"""
        {_RECEIPT_BASE_SCHEMA}, terminal string, cashier string, service_charge decimal(18,4),
        total_amount decimal(18,4), tax_amount decimal(18,4), payment_type string,
        payment_amount decimal(18,4), is_wastage boolean
    """,
    "lines": """
        row_no bigint, line_type string, header_row bigint, item_no string, item_name string,
        qty decimal(18,4), tax_amt decimal(18,4), category_code string, take_away_item string,
        disc_amt double, pro_disc_amt double, svc_amt double, sub_total double,
        item_sub_total double
    """,
    "payments": """
        row_no bigint, header_row bigint, receipt_no string, receipt_date date,
        payment_name string, tender_amt decimal(18,4)
    """,
    "wastage": f"{_RECEIPT_BASE_SCHEMA}, amount decimal(18,4)",
}


@dataclass(frozen=True)
class JournalStore:
    """Journal tables stored under ``root``, partitioned by load date."""

    spark: SparkSession
    root: str
    rules: JournalRules = JOURNAL_RULES

    def table(self, name: str) -> ParquetTable:
        """Return the ``loads``, ``receipts``, ``lines``, ``payments`` or ``wastage`` table."""
        schema = f"file_path string, load_date date, {JOURNAL_SCHEMAS[name]}"
        return ParquetTable(
            self.spark, f"{self.root}/{name}", schema, ("load_date",), ("file_path",)
        )

    def read(self) -> Journal:
        """Read the receipts, lines and payments from all loads."""
        return Journal(
            *(self.table(name).read() for name in ("receipts", "lines", "payments"))
        )

    def load(
        self,
        journal_rows: DataFrame,
        stock: DataFrame | None = None,
        files: DataFrame | None = None,
    ) -> ParsedJournal:
        """Parse and store journal files. Without a stock list, lines are left uncategorized.

        Text and amounts in lines and payments are never null: blank cells become "" or 0.
        Pass ``files`` (``file_path`` and ``load_date`` per load) if some loads have no rows.
        """
        if stock is None:
            stock = create_literal_df(
                self.spark, [], "stock_code string, category string, order_type string"
            )
        row_counts = journal_rows.groupBy(*LOAD_KEY).agg(
            F.count("*").alias("journal_rows")
        )
        if files is not None:
            row_counts = merge_summaries(LOAD_KEY, row_counts, files.select(*LOAD_KEY))
        parse = partial(parse_journal, journal_rows, stock, self.rules)
        journal, loads = run_concurrently(self.spark, parse, partial(stage, row_counts))
        dfs_by_table = {
            "receipts": journal.receipts,
            "lines": lookup_join(journal.lines, loads, ["file_path"]),
            "payments": lookup_join(journal.payments, loads, ["file_path"]),
            "wastage": lookup_join(journal.wastage(), loads, ["file_path"]),
        }
        loads_table = self.table("loads")
        previous_loads = lookup_join(
            loads_table.read(), loads.select("file_path"), ["file_path"], "left_semi"
        )
        affected_partitions = loads_table.partitions_of(
            previous_loads.unionByName(loads)
        )

        def upsert_table(name: str, df: DataFrame) -> None:
            self.table(name).upsert(
                df, ["file_path"], replaced=loads, touched=affected_partitions
            )

        run_concurrently(
            self.spark,
            *(partial(upsert_table, *entry) for entry in dfs_by_table.items()),
        )
        # Update the loads table last: a rerun uses it to locate a file's previous rows.
        upsert_table("loads", loads)
        return journal

    def import_workbooks(
        self, files: DataFrame, stock: DataFrame | None = None
    ) -> ParsedJournal:
        """Load spreadsheet files. A readable file replaces its previous rows even if it is empty.

        Unreadable files leave existing rows intact and are listed in the ``unreadable_files`` report.
        """
        cells = stage(extract_cells(files))
        unreadable_count = export(
            unreadable_files(cells), self.root, "unreadable_files"
        ).count()
        if unreadable_count:
            log.warning(
                "%d journal files are unreadable; see %s/unreadable_files",
                unreadable_count,
                self.root,
            )
        readable_files = (
            files.filter(is_workbook())
            .select("file_path", F.col("saved_at").cast("date").alias("load_date"))
            .join(unreadable_files(cells), "file_path", "left_anti")
        )
        return self.load(stage(rows_from_cells(cells)), stock, readable_files)

    def profile(self) -> DataFrame:
        """Return row counts, store count, date range, total amount and payment mix per file."""
        journal = self.read()
        payment_mix = F.transform(
            F.sort_array(F.collect_list(F.struct("payment_type", "count"))),
            lambda entry: F.concat_ws("=", entry["payment_type"], entry["count"]),
        )
        summaries = (
            journal.lines.groupBy("file_path").agg(F.count("*").alias("line_count")),
            journal.payments.groupBy("file_path").agg(
                F.count("*").alias("payment_count")
            ),
            journal.receipts.groupBy("file_path").agg(
                F.count("*").alias("receipts"),
                F.count_distinct("store_code").alias("stores"),
                F.min("receipt_date").alias("first_date"),
                F.max("receipt_date").alias("last_date"),
                sum_money("total_amount").alias("total_amount"),
            ),
            journal.receipts.groupBy("file_path", "payment_type")
            .count()
            .groupBy("file_path")
            .agg(F.array_join(payment_mix, ", ").alias("payment_types")),
        )
        profile_df = self.table("loads").read()
        for summary_df in summaries:
            profile_df = profile_df.join(summary_df, "file_path", "left")
        return (
            profile_df.fillna(0)
            .fillna("")
            .select(
                "file_path",
                "load_date",
                "receipts",
                "line_count",
                "payment_count",
                "stores",
                "first_date",
                "last_date",
                "total_amount",
                "payment_types",
            )
        )
