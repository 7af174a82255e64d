"""Queries that parse journal rows into receipts, lines, payments and store sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.journal import JournalStore
from tallyhouse.jobs.masters import try_load_stock
from tallyhouse.operators.journal import receipts
from tallyhouse.operators.journal.rows import JOURNAL_RECEIPT_KEY, parse_rows
from tallyhouse.operators.sales.tills import Tills
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.workspace import create_temp_dir, stage


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rows(read_table(spark, data_dir, "journal_rows"))


def journal_receipt_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal receipt's number, store, date, time, terminal and cashier."""
    return receipts.extract_receipt_headers(_rows(spark, data_dir))


def journal_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments for all journal receipts."""
    rows = stage(
        _rows(spark, data_dir).filter(receipts.is_header() | receipts.is_payment())
    )
    return receipts.extract_receipt_payments(
        rows, receipts.extract_receipt_headers(rows)
    )


def journal_receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal receipt's service charge, total, tax, last payment and wastage flag."""
    totals = receipts.aggregate_receipt_totals(_rows(spark, data_dir))
    return totals.select(*JOURNAL_RECEIPT_KEY, "receipt_no", *receipts.TOTAL_FIELDS)


def journal_receipt_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal receipt's status: a valid sale, or the reason it is excluded."""
    totals = receipts.aggregate_receipt_totals(_rows(spark, data_dir))
    return totals.select(*JOURNAL_RECEIPT_KEY, "receipt_no", "line_count", "status")


def journal_wastage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal receipts that record wastage."""
    return receipts.build_wastage_log(receipts.build_receipts(_rows(spark, data_dir)))


def journal_current_receipts(
    spark: SparkSession, data_dir: str, newest_only: bool = False
) -> DataFrame:
    """Return the latest version of each valid receipt across complete loads.

    If ``newest_only`` is set, return only the most recent receipts.
    """
    rows = stage(_rows(spark, data_dir))
    classified_receipts = receipts.build_receipts(rows)
    return receipts.get_latest_receipts(
        receipts.kept(classified_receipts), receipts.payment_rows(rows), newest_only
    )


def journal_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the journals' receipts, lines, payments and wastage, and profile each file."""
    store = JournalStore(spark, output_dir or create_temp_dir(spark, "journal"))
    store.load(
        read_table(spark, data_dir, "journal_rows"), try_load_stock(spark, data_dir)
    )
    return store.profile()


def journal_workbook_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the workbooks under ``journal/`` and return every receipt found in them."""
    store = JournalStore(spark, output_dir or create_temp_dir(spark, "journal"))
    files = read_table(spark, data_dir, "workbook_files")
    journal = store.import_workbooks(
        files.filter(F.col("file_path").startswith("journal/"))
    )
    return journal.screened.select(
        *JOURNAL_RECEIPT_KEY,
        "receipt_no",
        "receipt_date",
        "terminal",
        "status",
        "total_amount",
        "line_count",
        "payment_count",
    )
