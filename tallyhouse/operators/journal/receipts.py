"""Receipts built from parsed journal rows: headers, totals, filtering and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import first_match
from tallyhouse.functions.numbers import sum_money, null_to_zero
from tallyhouse.functions.text import null_to_empty
from tallyhouse.operators.journal.rows import JOURNAL_RECEIPT_KEY
from tallyhouse.operators.keyed import lookup_join, force_shuffle_join

TOTAL_FIELDS = (
    "service_charge",
    "total_amount",
    "tax_amount",
    "payment_type",
    "payment_amount",
    "is_wastage",
)


def is_header() -> Column:
    """Return whether a parsed row is one of its receipt's two header rows."""
    return F.col("row_no") - F.col("header_row") <= 1


def is_payment() -> Column:
    """Return whether a parsed row records a payment."""
    return F.col("role") == "payment"


def extract_receipt_headers(rows: DataFrame) -> DataFrame:
    """Extract each receipt's number, store, date, time, terminal and cashier.

    Values come from the first row, falling back to the next row even if it starts another receipt.
    """
    row_no = F.col("row_no")
    header_row = F.col("header_row")
    is_first_row = row_no == header_row
    header_rows = F.when(is_first_row, F.array(row_no, row_no - 1)).otherwise(
        F.array(header_row)
    )

    def first_non_null(col_name: str) -> Column:
        return F.min_by(col_name, F.when(F.isnotnull(col_name), row_no))

    receipt_no = F.max(F.when(is_first_row, F.col("receipt_no")))
    default_time = F.when(
        first_non_null("receipt_date").isNotNull(), "00:00:00"
    ).otherwise("")
    return (
        rows.filter(is_header())
        .withColumn("header_row", F.explode(header_rows))
        .groupBy(*JOURNAL_RECEIPT_KEY)
        .agg(
            receipt_no.alias("receipt_no"),
            F.substring_index(receipt_no, "-", 1).alias("store_code"),
            first_non_null("receipt_date").alias("receipt_date"),
            F.nvl(first_non_null("receipt_time"), default_time).alias("receipt_time"),
            null_to_empty(first_non_null("terminal")).alias("terminal"),
            null_to_empty(first_non_null("cashier")).alias("cashier"),
        )
        .filter(F.isnotnull("receipt_no"))
    )


def aggregate_receipt_totals(rows: DataFrame) -> DataFrame:
    """Compute each receipt's totals, last payment, row counts and ``status``.

    A payment row after the total row overrides the total. The status is ``kept`` or the first
    matching exclusion reason: ``empty``, ``void``, ``terminal`` (a terminal test) or ``staff``
    (a free staff meal). Wastage is not an exclusion reason.
    """
    role = F.col("role")

    def last_value(col_name: str, *roles: str) -> Column:
        return F.max_by(col_name, F.when(role.isin(*roles), F.col("row_no")))

    total = null_to_zero(last_value("role_amount", "total", "payment"))
    line_count = F.count("line_type") + F.count_if(role == "tax")
    status = first_match(
        [
            (line_count == 0, "empty"),
            (F.bool_or("is_void"), "void"),
            (F.bool_or("is_terminal_test"), "terminal"),
            (F.bool_or(F.upper("item_name").contains("STAFF")) & (total == 0), "staff"),
        ],
        "kept",
    )
    return rows.groupBy(*JOURNAL_RECEIPT_KEY).agg(
        F.max("load_date").alias("load_date"),
        F.max("receipt_no").alias("receipt_no"),
        sum_money("role_amount", role == "service").alias("service_charge"),
        total.alias("total_amount"),
        last_value("amount", "total").alias("tax_amount"),
        F.nvl(last_value("payment_name", "payment"), F.lit("UNKNOWN")).alias(
            "payment_type"
        ),
        null_to_zero(last_value("role_amount", "payment")).alias("payment_amount"),
        (F.count_if(role == "wastage") > 0).alias("is_wastage"),
        line_count.alias("line_count"),
        F.count_if(role == "payment").alias("payment_count"),
        status.alias("status"),
    )


def build_receipts(rows: DataFrame) -> DataFrame:
    """Join the headers and totals of all receipts, regardless of status."""
    totals = aggregate_receipt_totals(rows).drop("receipt_no")
    return extract_receipt_headers(rows).join(
        force_shuffle_join(totals), list(JOURNAL_RECEIPT_KEY)
    )


def kept(receipts: DataFrame) -> DataFrame:
    """Return the receipts that count as sales."""
    return receipts.filter(F.col("status") == "kept")


def payment_rows(rows: DataFrame) -> DataFrame:
    """Return the parsed rows that record a payment."""
    return rows.filter(is_payment())


def extract_receipt_payments(rows: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return every payment row with its receipt date, including payments of excluded receipts."""
    dates = force_shuffle_join(receipts.select(*JOURNAL_RECEIPT_KEY, "receipt_date"))
    return lookup_join(
        payment_rows(rows).drop("receipt_date"), dates, JOURNAL_RECEIPT_KEY
    ).select(
        "file_path",
        "row_no",
        "header_row",
        "receipt_no",
        "receipt_date",
        "payment_name",
        F.col("role_amount").alias("tender_amt"),
    )


def build_wastage_log(receipts: DataFrame) -> DataFrame:
    """Return all wastage receipts, including excluded receipts and reprints."""
    return receipts.filter("is_wastage").select(
        *JOURNAL_RECEIPT_KEY,
        "receipt_no",
        "store_code",
        "receipt_date",
        "receipt_time",
        F.col("total_amount").alias("amount"),
    )


def get_latest_receipts(
    receipts: DataFrame, payments: DataFrame, latest_load_only: bool = False
) -> DataFrame:
    """Deduplicate kept receipts across loads, returning the latest with its number of ``copies``.

    Files without payments are incomplete exports and are ignored. With ``latest_load_only``, only
    the complete files with the latest load date are used.
    """
    complete = lookup_join(
        receipts, payments.select("file_path").distinct(), ["file_path"], "left_semi"
    )
    if latest_load_only:
        complete = complete.filter(
            F.col("load_date") == complete.agg(F.max("load_date")).scalar()
        )
    record = F.struct(
        *JOURNAL_RECEIPT_KEY, "load_date", "store_code", "terminal", "total_amount"
    )
    return (
        complete.groupBy("receipt_no", "receipt_date")
        .agg(
            F.max_by(record, F.struct("load_date", *JOURNAL_RECEIPT_KEY)).alias(
                "newest"
            ),
            F.count("*").alias("copies"),
        )
        .select("receipt_no", "receipt_date", "newest.*", "copies")
    )
