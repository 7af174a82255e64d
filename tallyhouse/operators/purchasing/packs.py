"""Assign order sheets to packs and summarize their order lines.

A pack is the set of order sheets that one supplier, or one outlet, receives for a delivery week.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import first_match
from tallyhouse.functions.dates import SHORT_WEEKDAYS, week_number
from tallyhouse.functions.text import file_name, file_stem
from tallyhouse.operators.keyed import (
    max_row_per_key,
    lookup_join,
    merge_summaries,
    with_match_flag,
)
from tallyhouse.operators.purchasing import checks, forms
from tallyhouse.operators.purchasing.forms import SHEET_KEY, SHEET_METADATA_COLUMNS
from tallyhouse.operators.purchasing.outlets import is_listed, match_cascade
from tallyhouse.sources.workspace import stage

ORDER_KEY = ("week_start", "supplier", "outlet")
OUTLET_PACK_KEY = ("week_start", "outlet_code")
PRODUCT_KEY = ("product", "product_alt")
DAY_QUANTITY_COLUMNS = tuple(f"qty_{day.lower()}" for day in SHORT_WEEKDAYS)


def get_latest_sheets(sheets: DataFrame, keys: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Return the last saved sheet per key, breaking ties by greatest path, then sheet number."""
    return max_row_per_key(sheets, keys, ["saved_at", "file_path", "sheet_no"])


def with_pack_name(sheets: DataFrame, kind: str = "Week") -> DataFrame:
    """Add a ``pack_name`` built from the supplier and ISO week, e.g. ``Acme_Week_3``."""
    pack_name = F.concat("supplier", F.lit(f"_{kind}_"), week_number("week_start"))
    return sheets.withColumn("pack_name", pack_name)


def get_weekly_sheets(cells: DataFrame) -> DataFrame:
    """Return the latest weekly sheet containing an order per outlet, supplier and week."""
    order_sheets = forms.find_weekday_orders(forms.in_folder(cells, "weekly"))
    return with_pack_name(
        get_latest_sheets(forms.with_supplier_and_outlet(order_sheets))
    )


def get_weekly_forms(cells: DataFrame) -> DataFrame:
    """Return the sheets from :func:`get_weekly_sheets` with their heading fields."""
    return forms.with_headings(
        get_weekly_sheets(cells), forms.in_folder(cells, "weekly")
    )


def get_late_sheets(cells: DataFrame) -> DataFrame:
    """Return the latest sheet submitted after the cut-off per outlet, supplier and week."""
    late_sheets = forms.find_late_orders(forms.in_folder(cells, "late"))
    return with_pack_name(
        get_latest_sheets(forms.with_supplier_and_outlet(late_sheets))
    )


def get_amendment_sheets(cells: DataFrame) -> DataFrame:
    """Return every amendment sheet highlighted in yellow, with its file stem as ``entry_name``."""
    highlighted = forms.find_sheets_with_amendment_fill(
        forms.in_folder(cells, "amendment")
    )
    amendments = highlighted.withColumn("entry_name", file_stem(file_name("file_path")))
    return with_pack_name(forms.with_supplier_and_outlet(amendments), "Amendment")


def validate_sheets(
    cells: DataFrame, outlets: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Validate the outlet name, delivery day and address of weekly sheets with a dated order.

    An invalid date sets ``is_rejected``. An address mismatch only sets ``address_error``.
    """
    weekly_cells = forms.in_folder(cells, "weekly")
    sheets = forms.with_headings(forms.find_dated_orders(weekly_cells), weekly_cells)
    checked = checks.check_addresses(
        checks.check_delivery_days(match_cascade(sheets, outlets), schedules), outlets
    )
    return forms.with_supplier_and_outlet(checked).withColumns(
        {
            "is_rejected": F.col("day_status").isin(*checks.BAD_DATE_STATUSES),
            "address_error": is_listed() & (F.col("address_status") == "mismatch"),
        }
    )


def get_submitted_files(attachments: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each outlet's latest workbook per delivery week among selected email attachments."""
    files = cells.groupBy("content_id", "week_start").agg(
        F.max("file_path").alias("file_path")
    )
    submissions = attachments.select(
        "content_id", F.col("outlet_code").alias("outlet"), "received", "message_id"
    )
    latest = max_row_per_key(
        lookup_join(submissions, files, ["content_id"], "inner"),
        ["week_start", "outlet"],
        ["received", "message_id", "file_path"],
    )
    return latest.select("week_start", "outlet", "file_path")


def get_submitted_sheets(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the submitted sheets containing an order, attributed to the sending outlet."""
    order_sheets = forms.with_supplier_and_outlet(
        forms.find_weekday_orders(cells)
    ).drop("outlet")
    return with_pack_name(
        lookup_join(files, order_sheets, ["week_start", "file_path"], "inner")
    )


def get_pack_cells(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Return all cells of the given sheets, unchanged, joined to each sheet's pack columns."""
    return lookup_join(cells, sheets.drop(*SHEET_METADATA_COLUMNS), SHEET_KEY, "inner")


def get_pack_lines(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the order lines of the given sheets, with each sheet's supplier and outlet."""
    lines = forms.extract_order_lines(
        lookup_join(cells, sheets.select(*SHEET_KEY), SHEET_KEY, "left_semi")
    )
    return lookup_join(lines, sheets.drop(*SHEET_METADATA_COLUMNS), SHEET_KEY, "inner")


def compute_order_totals(
    sheets: DataFrame, lines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate lines with a positive quantity into ``ordered_lines`` and ``qty`` per key.

    Both are 0 for keys in ``sheets`` that have no such lines.
    """
    totals = (
        lines.filter(F.col("qty") > 0)
        .groupBy(*keys)
        .agg(F.count("*").alias("ordered_lines"), F.sum("qty").alias("qty"))
    )
    return merge_summaries(keys, sheets.select(*keys), totals)


def diff_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of orders, reporting the old and new ``file_path`` and ``qty``."""
    old, new = (
        orders.selectExpr(
            *ORDER_KEY, f"file_path AS {prefix}_file", f"qty AS {prefix}_qty"
        )
        for prefix, orders in (("old", before), ("new", after))
    )
    change_kinds = [
        (F.isnull("old_file"), "added"),
        (F.isnull("new_file"), "removed"),
        (F.col("old_file") != F.col("new_file"), "replaced"),
    ]
    joined = old.join(new, list(ORDER_KEY), "full").fillna(0, ["old_qty", "new_qty"])
    return joined.withColumn("change_kind", first_match(change_kinds, "same"))


def build_picking_summary(lines: DataFrame) -> DataFrame:
    """Pivot quantities by outlet and weekday for each supplier and product, with a TOTAL row.

    Expects pack lines with their sheet's ``typed_name``. Outlets that order none of a product
    are excluded; days missing from a form are null.
    """
    product_key = ["week_start", "supplier", *PRODUCT_KEY]
    outlet_key = [*product_key, "outlet", "full_name"]
    weekday = F.weekday("delivery_date")
    qty = F.col("qty")
    is_total = F.grouping("outlet") == 1
    return (
        lines.withColumn("full_name", F.nvl("typed_name", "outlet"))
        .groupingSets([outlet_key, product_key], *outlet_key)
        .agg(
            is_total.alias("is_total"),
            (is_total | F.bool_or(qty != 0)).alias("is_shown"),
            *(
                F.sum(F.when(weekday == i, qty)).alias(col_name)
                for i, col_name in enumerate(DAY_QUANTITY_COLUMNS)
            ),
        )
        .filter("is_shown")
        .fillna("TOTAL", ["outlet"])
        .select(*product_key, "outlet", "is_total", "full_name", *DAY_QUANTITY_COLUMNS)
    )


def supplier_demand(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate demand per supplier, product and delivery date, flagging listed suppliers."""
    join_key = F.lower("supplier")
    demand = (
        lines.filter(F.col("qty") > 0)
        .groupBy("week_start", "supplier", *PRODUCT_KEY, "delivery_date")
        .agg(
            F.sum("qty").alias("qty"), F.count_distinct("outlet").alias("outlet_count")
        )
    )
    flagged = with_match_flag(
        demand.withColumn("name", join_key),
        suppliers.withColumn("name", join_key),
        ["name"],
        "is_listed",
    )
    return flagged.select(*demand.columns, "is_listed")


def diff_amendments(
    pack_sheets: DataFrame, amendments: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return the quantity changes between each order's pack sheet and its latest amendment."""
    new = get_latest_sheets(amendments).select(
        *ORDER_KEY, *SHEET_KEY, F.lit(True).alias("is_new")
    )
    old = pack_sheets.select(*ORDER_KEY, *SHEET_KEY, F.lit(False).alias("is_new"))
    sheets = stage(old.join(new, list(ORDER_KEY), "left_semi").unionByName(new))
    line_key = [*ORDER_KEY, *PRODUCT_KEY, "delivery_date"]
    is_new = F.col("is_new")
    qty = F.col("qty")
    quantities = get_pack_lines(sheets, cells).select(
        *line_key,
        F.when(~is_new, qty).alias("old_qty"),
        F.when(is_new, qty).alias("new_qty"),
    )
    old_qty = F.col("old_qty")
    new_qty = F.col("new_qty")
    change_kind = first_match(
        [(old_qty == 0, "added"), (new_qty == 0, "removed")], "changed"
    )
    return (
        merge_summaries(line_key, quantities)
        .filter(old_qty != new_qty)
        .withColumn("change_kind", change_kind)
    )
