"""Split journal files into receipts and parse each row into typed fields.

Letters refer to spreadsheet columns. An item row has its code in A, name in C, quantity in F,
amount in I and tax in J, and a marker in R if it was cancelled. Keywords match as substrings, so an
item called "Cashew" is also classified as a cash payment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import first_match
from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.numbers import MONEY_TYPE, null_to_zero
from tallyhouse.functions.text import (
    contains_any,
    is_full_match,
    null_to_empty,
    trimmed,
)
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.running import with_running_max
from tallyhouse.rules import JOURNAL_RULES, JournalRules
from tallyhouse.sources.workbooks import cell_as_text

# Receipt numbers are not unique, so a receipt is identified by its header row.
JOURNAL_RECEIPT_KEY = ("file_path", "header_row")
RECEIPT_NUMBER_PATTERN = r"\A\d+-[A-Z]\d+"
ITEM_COLUMN_COUNT = 10


def rows_from_cells(cells: DataFrame) -> DataFrame:
    """Group the cells of each workbook's first sheet into journal rows.

    Rows are padded to the sheet's last populated column. The load date is the file's save date.
    """
    populated_cells = (
        cells.filter(F.col("sheet_no") == 1)
        .withColumns(
            {"text": cell_as_text(), "load_date": F.col("saved_at").cast("date")}
        )
        .filter(F.isnotnull("text"))
    )
    widths = populated_cells.groupBy("file_path").agg(F.max("col_no").alias("width"))
    cell = F.struct("text", F.isnotnull("cell_number").alias("is_number"))
    rows = populated_cells.groupBy("file_path", "row_no", "load_date").agg(
        F.map_from_entries(F.collect_list(F.struct("col_no", cell))).alias("by_column")
    )
    col_numbers = F.sequence(F.lit(1), "width")
    cell_map = F.col("by_column")
    return lookup_join(rows, widths, ["file_path"]).select(
        "file_path",
        "row_no",
        "load_date",
        F.transform(col_numbers, lambda n: null_to_empty(cell_map[n]["text"])).alias(
            "cells"
        ),
        F.transform(
            col_numbers, lambda n: cell_map[n]["is_number"].eqNullSafe(True)
        ).alias("is_number"),
    )


def segment_receipts(journal: DataFrame) -> DataFrame:
    """Add the ``header_row`` and ``receipt_no`` of the receipt that each row belongs to.

    A receipt starts at a row whose column A begins with a receipt number and ends before the next
    such row. Rows above a file's first receipt are dropped.
    """
    receipt_no = F.regexp_extract(_cell("A"), RECEIPT_NUMBER_PATTERN, 0)
    header = F.struct(
        F.col("row_no").alias("header_row"), receipt_no.alias("receipt_no")
    )
    forward_filled = with_running_max(
        journal, "owner", F.when(receipt_no != "", header), ["file_path"]
    )
    return forward_filled.filter(F.isnotnull("owner")).select(
        *journal.columns, "owner.*"
    )


def parse_rows(journal: DataFrame, rules: JournalRules = JOURNAL_RULES) -> DataFrame:
    """Parse each journal row that belongs to a receipt into typed fields.

    A row may be an item or discount (``line_type``) and, independently, have one ``role``:
    service, tax, payment, wastage or total, with the corresponding ``role_amount``. The date,
    time, terminal and cashier are extracted from the first two rows of each receipt.
    """
    caption = F.col("caption")
    role = F.col("role")
    line_type = F.col("line_type")
    is_header = F.col("row_no") - F.col("header_row") <= 1
    text_cells = F.filter(
        "cells", lambda cell, i: (cell != "") & ~F.get("is_number", i)
    )
    classified = (
        segment_receipts(journal)
        .withColumn("caption", F.upper(_cell("C")))
        .withColumns(
            {
                "line_type": _classify_line_type(caption),
                "role": _classify_role(caption, rules),
                "amount": _extract_number_or_zero(_cell("I")),
                "heading": F.when(is_header, F.transform(text_cells, trimmed)),
            }
        )
    )
    role_amount = (
        F.when(role == "service", _extract_service_charge())
        .when(role == "payment", _extract_tender_amount())
        .when(role == "total", _extract_number_or_zero(_cell("H")))
    )
    line_fields = {
        "item_no": _cell("A"),
        "item_name": _cell("C"),
        "qty": _extract_number_or_zero(_cell("F")),
        "tax_amt": _extract_number_or_zero(_cell("J")),
    }
    payment_name = trimmed(F.substring_index(_cell("C"), ":", 1))
    return classified.select(
        *JOURNAL_RECEIPT_KEY,
        "row_no",
        "load_date",
        "receipt_no",
        *_extract_header_fields(F.col("heading")),
        line_type,
        *(
            F.when(line_type.isNotNull(), value).alias(name)
            for name, value in line_fields.items()
        ),
        "amount",
        role,
        role_amount.alias("role_amount"),
        F.when(role == "payment", payment_name).alias("payment_name"),
        _is_void().alias("is_void"),
        F.upper(trimmed(_cell("F"))).startswith("TERM T00").alias("is_terminal_test"),
    )


def _column_index(letter: str) -> int:
    return ord(letter) - ord("A")


def _cell(letter: str) -> Column:
    return F.expr(f"coalesce(get(cells, {_column_index(letter)}), '')")


def _try_cast_decimal(text: Column) -> Column:
    # Skip empty cells: they are the majority, and each failed cast throws an exception internally.
    return F.when(text != "", text.try_cast(MONEY_TYPE))


def _extract_number(text: Column) -> Column:
    return F.when(
        text != "", _try_cast_decimal(F.regexp_replace(text, "[^0-9.-]+", ""))
    )


def _extract_number_or_zero(text: Column) -> Column:
    """Parse the digits, dots and minus signs in text such as ``$1,234.50``; return 0 on failure."""
    return null_to_zero(_extract_number(text))


def _first(values: Column) -> Column:
    return F.get(F.array_compact(values), 0)


def _classify_line_type(caption: Column) -> Column:
    marker = _cell("R")
    is_active = (marker == "") | (
        F.get("is_number", _column_index("R")) & (_extract_number_or_zero(marker) == 0)
    )
    is_line = (
        (F.size("cells") >= ITEM_COLUMN_COUNT)
        & is_full_match(_cell("A"), r"\w+")
        & is_active
    )
    return F.when(
        is_line, F.when(caption.contains("$DISC"), "discount").otherwise("item")
    )


def _classify_role(caption: Column, rules: JournalRules) -> Column:
    return first_match(
        [
            (caption.contains("SERVICE CHARGE"), "service"),
            (caption.contains(rules.tax_keyword), "tax"),
            (contains_any(caption, rules.payment_keywords), "payment"),
            (F.upper(_cell("B")).contains("WASTAGE"), "wastage"),
            (F.upper(_cell("G")).contains("RCP. AMOUNT"), "total"),
        ]
    )


def _extract_service_charge() -> Column:
    """Return the amount in column I, or the row's first non-zero number without letters or ``%``.

    The fallback handles tills that print the charge in another column.
    """
    candidates = F.filter("cells", lambda cell: (cell != "") & ~cell.rlike("[A-Za-z%]"))
    fallback = F.get(
        F.filter(
            F.transform(candidates, _extract_number_or_zero), lambda value: value != 0
        ),
        0,
    )
    return F.when(F.col("amount") != 0, F.col("amount")).otherwise(
        null_to_zero(fallback)
    )


def _extract_tender_amount() -> Column:
    """Return the first number from column C onwards.

    A number embedded in text, such as ``VISA: 52.16``, is parsed as unsigned.
    """

    def parse_amount(cell: Column, index: Column) -> Column:
        digits = F.regexp_extract(F.replace(cell, F.lit(",")), "[0-9.]+", 0)
        value = F.when(F.get("is_number", index), _extract_number(cell)).otherwise(
            _try_cast_decimal(digits)
        )
        return F.when((index >= _column_index("C")) & (cell != ""), value)

    return null_to_zero(_first(F.transform("cells", parse_amount)))


def _is_void() -> Column:
    def is_void_marker(cell: Column) -> Column:
        normalized = F.upper(trimmed(cell))
        return (normalized == "VOID") | normalized.contains("TRANVOID")

    # Searching the concatenated row first short-circuits the per-cell check for nearly all rows.
    return F.upper(F.array_join("cells", "")).contains("VOID") & F.exists(
        "cells", is_void_marker
    )


def _extract_header_fields(header_cells: Column) -> list[Column]:
    def parse_date(text: Column) -> Column:
        first_word = F.substring_index(text, " ", 1)
        return parse_iso_date(
            F.regexp_replace(first_word, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")
        )

    header_text = F.array_join(header_cells, " ")
    cashiers = F.filter(header_cells, lambda text: is_full_match(text, r"\d{3,}"))
    return [
        _first(F.transform(header_cells, parse_date)).alias("receipt_date"),
        F.regexp_substr(header_text, F.lit(r"\d{1,2}:\d\d:\d\d")).alias("receipt_time"),
        F.regexp_substr(F.upper(header_text), F.lit(r"T\d{3}")).alias("terminal"),
        F.get(cashiers, 0).alias("cashier"),
    ]
