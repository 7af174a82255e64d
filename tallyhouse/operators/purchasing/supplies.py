"""Parse, validate and schedule orders from the monthly supplies workbooks.

The ``Data`` sheet lists a district's outlets. Each outlet has a sheet with quantities in column L,
in one row range per supplier. Each supplier has a sheet with prices in the same order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import first_match
from tallyhouse.functions.dates import SHORT_WEEKDAYS, serial_weekday
from tallyhouse.functions.numbers import null_to_zero, plain_decimal
from tallyhouse.functions.text import trimmed
from tallyhouse.operators.keyed import max_row_per_key, lookup_join, force_shuffle_join
from tallyhouse.rules import SUPPLIES_TERMS, SuppliesTerms

FILE_OUTLET_KEY = ("file_path", "outlet")
SUPPLIES_LINE_KEY = (*FILE_OUTLET_KEY, "supplier", "item_pos")

DATA_SHEET = "Data"
DATA_COLUMNS = {
    "brand": 2,
    "place": 3,
    "outlet": 4,
    "full_name": 5,
    "address": 6,
    "day_names": 7,
}
QUANTITY_COLUMN = 12
PRICE_COLUMN, FIRST_PRICE_ROW = 4, 12


def extract_district_outlets(cells: DataFrame) -> DataFrame:
    """Extract each workbook's outlets and ``outlet_days``, keeping the last row per outlet."""

    def pivot_column(col_no: int, value_col: str) -> Column:
        return F.max(F.when(F.col("col_no") == col_no, F.col(value_col)))

    rows = (
        cells.filter((F.col("sheet_name") == DATA_SHEET) & (F.col("row_no") >= 2))
        .groupBy("file_path", "saved_at", "row_no")
        .agg(
            *(
                pivot_column(col_no, "cell_text").alias(name)
                for name, col_no in DATA_COLUMNS.items()
            ),
            pivot_column(DATA_COLUMNS["day_names"], "cell_number").alias("day_serial"),
        )
        .filter(
            (F.col("brand") != "") & (F.col("place") != "") & (F.col("outlet") != "")
        )
    )
    weekday_names = F.lit(",".join(SHORT_WEEKDAYS).lower())
    parsed_days = F.transform(
        F.split("day_names", "/"),
        lambda name: F.find_in_set(
            F.lower(F.substring(trimmed(name), 1, 3)), weekday_names
        )
        - 1,
    )
    days = F.nvl(
        F.array_remove(parsed_days, -1), F.array(serial_weekday(F.col("day_serial")))
    )
    outlets = rows.withColumn("outlet_days", days).drop(
        "place", "day_names", "day_serial"
    )
    return max_row_per_key(outlets, FILE_OUTLET_KEY, ["row_no"]).drop("row_no")


def files_without_outlets(cells: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return the workbooks whose ``Data`` sheet is missing or lists no outlets."""
    return (
        cells.select("file_path")
        .distinct()
        .subtract(outlets.select("file_path").distinct())
    )


def extract_supplies_lines(
    cells: DataFrame,
    outlets: DataFrame,
    terms: Sequence[SuppliesTerms] = SUPPLIES_TERMS,
) -> DataFrame:
    """Extract each outlet's non-zero quantities and left join prices by item position."""
    row_no = F.col("row_no")
    value = F.nvl("cell_number", plain_decimal("cell_text"))
    row_ranges = [
        (row_no.between(term.first_row, term.last_row), term) for term in terms
    ]
    first_row = first_match((in_range, term.first_row) for in_range, term in row_ranges)
    quantities = (
        cells.filter((F.col("col_no") == QUANTITY_COLUMN) & (value != 0))
        .select(
            "file_path",
            F.col("sheet_name").alias("outlet"),
            first_match(
                (in_range, term.supplier) for in_range, term in row_ranges
            ).alias("supplier"),
            (row_no - first_row + 1).alias("item_pos"),
            value.alias("qty"),
            F.isnotnull("cell_number").alias("is_number"),
        )
        .filter(F.isnotnull("supplier"))
    )
    prices = (
        cells.filter(F.col("sheet_name").isin(*(term.supplier for term in terms)))
        .filter((F.col("col_no") == PRICE_COLUMN) & (row_no >= FIRST_PRICE_ROW))
        .select(
            "file_path",
            F.col("sheet_name").alias("supplier"),
            (row_no - FIRST_PRICE_ROW + 1).alias("item_pos"),
            value.alias("price"),
        )
    )
    lines = quantities.join(force_shuffle_join(outlets), list(FILE_OUTLET_KEY))
    return lookup_join(
        lines, prices, ["file_path", "supplier", "item_pos"]
    ).withColumns(
        {
            "item_pos": F.col("item_pos").cast("int"),
            "amount": null_to_zero(F.col("qty") * F.col("price")),
        }
    )


def check_minimums(
    lines: DataFrame,
    outlets: DataFrame,
    terms: Sequence[SuppliesTerms] = SUPPLIES_TERMS,
) -> DataFrame:
    """Check each outlet's order against each supplier's minimum.

    ``status`` is ``below``, ``met`` or ``no_order``. Only quantities entered as numbers count as
    cartons. The minimum is inclusive.
    """
    order_key = [*FILE_OUTLET_KEY, "supplier"]
    totals = lines.groupBy(*order_key).agg(
        F.round(F.sum("amount"), 6).alias("amount"),
        F.sum(F.when(F.col("is_number"), F.col("qty"))).alias("cartons"),
    )

    def build_terms_struct(term: SuppliesTerms) -> Column:
        brand_minimums = (
            (F.col("brand") == brand, minimum)
            for brand, minimum in term.brand_minimums.items()
        )
        return F.struct(
            F.lit(term.supplier).alias("supplier"),
            first_match(brand_minimums, term.minimum).cast("int").alias("minimum"),
            F.lit(term.measure == "cartons").alias("counts_cartons"),
            F.lit(term.must_order).alias("must_order"),
        )

    measure = F.when(F.col("counts_cartons"), F.col("cartons")).otherwise(
        F.col("amount")
    )
    is_below = (measure < F.col("minimum")) & ((measure > 0) | F.col("must_order"))
    status = first_match([(is_below, "below"), (measure > 0, "met")], "no_order")
    return (
        outlets.select(
            *FILE_OUTLET_KEY,
            "brand",
            F.inline(F.array(*map(build_terms_struct, terms))),
        )
        .join(totals, order_key, "left")
        .fillna(0.0, ["amount", "cartons"])
        .select(
            *order_key, "brand", "amount", "cartons", "minimum", status.alias("status")
        )
    )


def order_month() -> Column:
    """Return the first day of the order month, which is the month after the workbook was saved."""
    return F.add_months(F.trunc(F.col("saved_at").cast("date"), "month"), 1)


def schedule_orders(
    lines: DataFrame, terms: Sequence[SuppliesTerms] = SUPPLIES_TERMS
) -> DataFrame:
    """Assign each line its order month and the first allowed delivery date in that month."""
    month = order_month()
    supplier_days = (
        (F.col("supplier") == term.supplier, F.lit(list(term.delivery_days)))
        for term in terms
        if term.delivery_days is not None
    )
    allowed_days = first_match(supplier_days, F.col("outlet_days"))
    offset_days = F.array_min(
        F.transform(allowed_days, lambda day: F.pmod(day - F.weekday(month), F.lit(7)))
    )
    return lines.select(
        *SUPPLIES_LINE_KEY,
        month.alias("order_month"),
        F.date_add(month, offset_days).alias("delivery_date"),
        "full_name",
        "address",
        "qty",
        "amount",
    )
