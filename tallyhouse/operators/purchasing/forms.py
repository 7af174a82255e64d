"""Parse order forms from the cell table.

Each file belongs to an outlet and each sheet to a supplier. Cell F5 holds the outlet name, F6 its
address and F8 the delivery date. Below these are weekly blocks, each with dates in columns F to L
followed by product rows with names in B and C, the unit in E and quantities under the dates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import first_match
from tallyhouse.functions.dates import (
    SHORT_WEEKDAYS,
    parse_day_month,
    parse_day_month_year,
    parse_iso_date,
    serial_date,
    null_if_outside_week,
)
from tallyhouse.functions.numbers import (
    UNSIGNED_DECIMAL_PATTERN,
    null_to_zero,
    plain_decimal,
)
from tallyhouse.functions.text import (
    contains_any,
    file_name,
    is_blank,
    is_full_match,
    null_to_empty,
    trimmed,
)
from tallyhouse.operators.keyed import (
    max_row_per_key,
    min_row_per_key,
    lookup_join,
    force_shuffle_join,
)
from tallyhouse.operators.running import with_running_sum
from tallyhouse.sources.workbooks import is_workbook, unreadable_files
from tallyhouse.sources.workspace import stage

SHEET_KEY = ("file_path", "sheet_name")
SHEET_METADATA_COLUMNS = ("folder", "week_start", "saved_at", "sheet_no")
ORDER_FOLDERS = ("weekly", "late", "amendment")
# A new workbook's default sheet and a pack's summary sheet must not be parsed as orders.
NON_ORDER_SHEETS = ("Sheet", "Summary")

PRODUCT_COLUMN = 2
OTHER_NAME_COLUMN = 3
UNIT_COLUMN = 5
DAY_COLUMNS = range(6, 13)
HEADING_COLUMN = 6
NAME_ROW = 5
ADDRESS_ROW = 6
DATE_ROW = 8

# Scan limits per form layout: the last possible date row, and the rows to scan below the dates.
WEEKDAY_FORM_SCAN_ROWS = 29
DATED_FORM_LAST_DATE_ROW = 150
DATED_FORM_DEPTH = 99
LATE_FORM_LAST_DATE_ROW = 30
HIGHLIGHT_SCAN_ROWS = 49

# Fill colours: the yellow that marks an amended sheet, and the shades that mark a changed quantity.
AMENDMENT_FILLS = ("FFFFFF00", "FFFF00")
HIGHLIGHT_FILLS = (
    "FFFF00",
    "FF00FF00",
    "FFD966",
    "FFF200",
    "FFEB9C",
    "FFE066",
    "FFD700",
    "FFE135",
    "FFD800",
    "FFE100",
)


def with_path_metadata(df: DataFrame) -> DataFrame:
    """Add ``folder`` and ``week_start`` from a ``file_path`` like ``weekly/2025-01-13/a.xlsx``.

    ``week_start`` is null unless the path has these three parts and the date is a Monday.
    """
    parts = F.split("file_path", "/")
    path_date = parse_iso_date(F.get(parts, 1))
    week_start = F.when((F.size(parts) == 3) & (F.weekday(path_date) == 0), path_date)
    return df.withColumns({"folder": parts[0], "week_start": week_start})


def to_form_cells(workbook_cells: DataFrame) -> DataFrame:
    """Add path metadata to extracted cells, excluding cells from :func:`skipped_files`."""
    is_valid = F.isnotnull("week_start") & F.isnull("error")
    return with_path_metadata(workbook_cells).filter(is_valid).drop("error")


def skipped_files(files: DataFrame, workbook_cells: DataFrame) -> DataFrame:
    """Return the skipped files with the first applicable ``status`` and any ``error``.

    A file is ``ignored`` if it lacks a workbook file name, ``misfiled`` if its path has no valid
    week, or ``unreadable`` if extraction failed.
    """
    skip_reasons = [
        (~is_workbook(), "ignored"),
        (F.isnull("week_start"), "misfiled"),
        (F.isnotnull("error"), "unreadable"),
    ]
    return (
        with_path_metadata(files.select("file_path"))
        .join(unreadable_files(workbook_cells), "file_path", "left")
        .select("file_path", first_match(skip_reasons).alias("status"), "error")
        .filter(F.isnotnull("status"))
    )


def in_folder(cells: DataFrame, folder: str) -> DataFrame:
    """Filter cells to the files in the given drop folder."""
    return cells.filter(F.col("folder") == folder)


def filter_order_form_cells(cells: DataFrame) -> DataFrame:
    """Filter cells to visible sheets, excluding the monthly supplies workbooks."""
    return cells.filter(F.col("is_visible") & (F.col("folder") != "supplies"))


def list_sheets(cells: DataFrame) -> DataFrame:
    """Return one row per sheet with its key and metadata."""
    return cells.select(*SHEET_KEY, *SHEET_METADATA_COLUMNS).distinct()


def with_supplier_and_outlet(sheets: DataFrame) -> DataFrame:
    """Derive ``supplier`` from the sheet name and ``outlet`` from the file name prefix."""
    basename = file_name("file_path")
    outlet = F.when(
        basename.contains("_"), F.substring_index(basename, "_", 1)
    ).otherwise(F.substring_index(basename, ".", 1))
    return sheets.withColumns(
        {"supplier": trimmed("sheet_name"), "outlet": trimmed(outlet)}
    )


def with_headings(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the form's heading fields: ``typed_name``, ``form_address`` and ``order_date``.

    ``typed_date`` holds the date cell's raw value as a string, even if it could not be parsed.
    """

    def pivot_row(row_no: int, value: Column) -> Column:
        return F.max(F.when(F.col("row_no") == row_no, value))

    text = F.col("cell_text")
    timestamp = F.col("cell_time")
    number = F.col("cell_number")
    parsed_date = F.coalesce(
        timestamp.cast("date"),
        serial_date(number),
        parse_iso_date(trimmed(text)),
        parse_day_month_year(trimmed(text)),
    )
    raw_value = F.coalesce(text, timestamp.cast("string"), number.cast("string"))
    headings = (
        cells.filter(F.col("col_no") == HEADING_COLUMN)
        .filter(F.col("row_no").isin(NAME_ROW, ADDRESS_ROW, DATE_ROW))
        .groupBy(*SHEET_KEY)
        .agg(
            pivot_row(NAME_ROW, text).alias("typed_name"),
            pivot_row(ADDRESS_ROW, text).alias("form_address"),
            pivot_row(DATE_ROW, raw_value).alias("typed_date"),
            pivot_row(DATE_ROW, parsed_date).alias("order_date"),
        )
    )
    return sheets.join(headings, list(SHEET_KEY), "left")


def extract_form_headings(cells: DataFrame) -> DataFrame:
    """Return every visible order form sheet with its heading fields."""
    form_cells = filter_order_form_cells(cells)
    return with_headings(form_cells.select(*SHEET_KEY).distinct(), form_cells)


def _in_day_column() -> Column:
    return F.col("col_no").between(DAY_COLUMNS[0], DAY_COLUMNS[-1])


def _date_in_week(times: bool = True, serials: bool = True) -> Column:
    """Parse the cell as a date, returning null if it falls outside the file's week.

    Text like ``8-Jan`` is always parsed, regardless of ``times`` and ``serials``.
    """
    week_start = F.col("week_start")
    text = F.col("cell_text")
    candidates = [
        F.when(text.contains("-"), parse_day_month(trimmed(text), week_start))
    ]
    if times:
        candidates.append(F.col("cell_time").cast("date"))
    if serials:
        candidates.append(serial_date(F.col("cell_number")))
    return null_if_outside_week(F.coalesce(*candidates), week_start)


def find_weekday_orders(cells: DataFrame) -> DataFrame:
    """Return the sheets with an order for their week under a weekday header row.

    The header must contain Monday and at least two other days, with dates in the next row. The
    scan down the in-week columns stops at a later date, which starts the next week's block.
    """
    day_cells = filter_order_form_cells(cells).filter(_in_day_column())
    row_no = F.col("row_no")
    date_row = F.col("date_row")
    is_quantity = F.col("cell_number") > 0
    is_later_date = F.col("cell_time").cast("date") > F.date_add("week_start", 6)
    candidates = day_cells.filter(is_quantity | is_later_date).select(
        *SHEET_KEY, "row_no", "col_no", F.isnotnull("cell_number").alias("is_quantity")
    )
    # Bin the range join by row number to avoid pairing each cell with every date row of a long sheet.
    scan_rows = WEEKDAY_FORM_SCAN_ROWS
    bins = F.sequence(
        F.floor((date_row + 1) / scan_rows), F.floor((date_row + scan_rows) / scan_rows)
    )
    return (
        force_shuffle_join(
            _find_date_rows(day_cells).withColumn("band", F.explode(bins))
        )
        .join(
            candidates.withColumn("band", F.floor(row_no / scan_rows)),
            [*SHEET_KEY, "band"],
        )
        .filter((row_no - date_row).between(1, scan_rows))
        .filter(F.getbit("date_columns", "col_no") == 1)
        .groupBy(*SHEET_KEY, *SHEET_METADATA_COLUMNS, "date_row")
        .agg(
            F.min_by("is_quantity", row_no * DAY_COLUMNS.stop + F.col("col_no")).alias(
                "ordered"
            )
        )
        .filter("ordered")
        .transform(list_sheets)
    )


def _find_date_rows(day_cells: DataFrame) -> DataFrame:
    """Find the rows below weekday headers, with a ``date_columns`` bitmask of in-week dates."""
    row_no = F.col("row_no")
    is_day_name = F.col("day_number") > 0
    is_date = F.col("is_date")
    day_number = F.find_in_set(trimmed("cell_text"), F.lit(",".join(SHORT_WEEKDAYS)))
    # Group day names with the row below them so a single aggregation covers both rows.
    return (
        day_cells.withColumns(
            {"day_number": day_number, "is_date": _date_in_week().isNotNull()}
        )
        .filter(is_day_name | is_date)
        .withColumn("date_row", F.when(is_day_name, row_no + 1).otherwise(row_no))
        .groupBy(*SHEET_KEY, *SHEET_METADATA_COLUMNS, "date_row")
        .agg(
            F.bit_count(_bitmask_agg("day_number", is_day_name)).alias("distinct_days"),
            F.bool_or(F.col("day_number") == 1).alias("has_monday"),
            _bitmask_agg("col_no", is_date).alias("date_columns"),
        )
        .filter(
            F.col("has_monday")
            & (F.col("distinct_days") >= 3)
            & F.isnotnull("date_columns")
        )
    )


def _bitmask_agg(col_name: str, condition: Column) -> Column:
    """Aggregate small integers from the rows matching ``condition`` into a bitmask."""
    return F.bit_or(F.when(condition, F.expr(f"shiftleft(1, int({col_name}))")))


def find_dated_orders(cells: DataFrame) -> DataFrame:
    """Return the sheets with a quantity under an in-week date.

    ``header_row`` is the row of the first such date. Total rows are excluded. The layout's fixed
    row limit bounds the size of the arrays collected per sheet.
    """
    row_no = F.col("row_no")
    scan_rows = DATED_FORM_DEPTH
    is_date = (
        _in_day_column()
        & (row_no <= DATED_FORM_LAST_DATE_ROW)
        & _date_in_week().isNotNull()
    )
    is_quantity = _in_day_column() & (F.col("cell_number") > 0)
    is_total = (F.col("col_no") == UNIT_COLUMN) & contains_any(
        F.lower("cell_text"), ("total", "no. of cartons")
    )
    position = F.struct("row_no", "col_no")

    def has_quantity_below(date_cell: Column) -> Column:
        return F.exists(
            "quantities",
            lambda cell: (cell["col_no"] == date_cell["col_no"])
            & (cell["row_no"] - date_cell["row_no"]).between(1, scan_rows)
            & ~F.array_contains("total_rows", cell["row_no"]),
        )

    header_row = F.array_min(F.filter("dates", has_quantity_below))["row_no"]
    return (
        filter_order_form_cells(cells)
        .filter(row_no <= DATED_FORM_LAST_DATE_ROW + scan_rows)
        .filter(is_quantity | is_total | is_date)
        .groupBy(*SHEET_KEY, *SHEET_METADATA_COLUMNS)
        .agg(
            F.collect_list(F.when(is_date, position)).alias("dates"),
            F.collect_list(F.when(is_quantity, position)).alias("quantities"),
            F.collect_list(F.when(is_total, row_no)).alias("total_rows"),
        )
        .select(*SHEET_KEY, *SHEET_METADATA_COLUMNS, header_row.alias("header_row"))
        .filter(F.isnotnull("header_row"))
    )


def find_late_orders(cells: DataFrame) -> DataFrame:
    """Return the sheets with a row of text dates near the top that overlaps the file's week.

    Hidden sheets are included.
    """
    is_text_date = is_full_match(trimmed("cell_text"), r"\d{1,2}-[A-Za-z]{3,}")
    return (
        cells.filter(F.col("row_no") <= LATE_FORM_LAST_DATE_ROW)
        .groupBy(*SHEET_KEY, *SHEET_METADATA_COLUMNS, "row_no")
        .agg(
            (F.bool_or(is_text_date) & (F.count(_date_in_week(times=False)) > 0)).alias(
                "dated"
            )
        )
        .filter("dated")
        .transform(list_sheets)
    )


def has_amendment_fill() -> Column:
    """Return whether a cell has the plain yellow fill that marks an amendment."""
    return F.upper("fill_rgb").isin(*AMENDMENT_FILLS)


def find_sheets_with_amendment_fill(cells: DataFrame) -> DataFrame:
    """Return the visible sheets containing plain yellow cells, counted in ``yellow_cells``."""
    return (
        cells.filter(F.col("is_visible") & has_amendment_fill())
        .groupBy(*SHEET_KEY, *SHEET_METADATA_COLUMNS)
        .agg(F.count("*").alias("yellow_cells"))
    )


def extract_order_lines(cells: DataFrame) -> DataFrame:
    """Unpivot the order grids to one line per sheet, product and delivery date.

    A block starts at a "Description" row with in-week dates and continues while column B has a
    label. Duplicate products keep their last row. Numeric cells are truncated, and unparseable
    quantities default to 0.
    """
    run_key = [*SHEET_KEY, "run"]
    label = F.lower("product")
    # Gaps and islands: row number minus a running count is constant until a gap or a formula row.
    non_formula_flag = (~trimmed("product").startswith("=")).cast("long")
    counted = with_running_sum(
        stage(_pivot_labeled_rows(cells)), "counted", non_formula_flag, SHEET_KEY
    )
    rows = counted.withColumn("run", F.col("row_no") - F.col("counted"))
    header_candidates = rows.filter(
        label.contains("description") & F.array_max("days").isNotNull()
    )
    headers = min_row_per_key(
        header_candidates.select(*run_key, F.col("row_no").alias("header_row"), "days"),
        run_key,
        ["header_row"],
    )
    products = (
        lookup_join(rows.drop("days"), headers, run_key, "inner")
        .filter((F.col("row_no") > F.col("header_row")) & ~label.contains("sub-total"))
        .select(
            *SHEET_KEY,
            "product",
            "product_alt",
            "week_start",
            "row_no",
            "days",
            "quantities",
        )
    )
    return (
        max_row_per_key(products, [*SHEET_KEY, "product", "product_alt"], ["row_no"])
        .select("*", F.explode(F.array_distinct("days")).alias("delivery_date"))
        .filter(F.isnotnull("delivery_date"))
        .select(
            *SHEET_KEY,
            "product",
            "product_alt",
            "delivery_date",
            "week_start",
            null_to_zero(
                F.expr("quantities[array_position(days, delivery_date) - 1]")
            ).alias("qty"),
        )
    )


def _pivot_column(col_no: int, value_col: str) -> Column:
    return F.expr(f"max(if(col_no = {col_no}, {value_col}, NULL))")


def _pivot_labeled_rows(cells: DataFrame) -> DataFrame:
    """Pivot the rows with text in column B, parsing day columns as both dates and quantities."""
    number = F.col("cell_number")
    quantity = F.nvl(number - number % 1, plain_decimal("cell_text"))
    return (
        filter_order_form_cells(cells)
        .filter(~F.col("sheet_name").isin(*NON_ORDER_SHEETS))
        .filter(F.col("col_no").isin(PRODUCT_COLUMN, OTHER_NAME_COLUMN, *DAY_COLUMNS))
        .withColumns({"day": _date_in_week(serials=False), "qty": quantity})
        .groupBy(*SHEET_KEY, "week_start", "row_no")
        .agg(
            _pivot_column(PRODUCT_COLUMN, "cell_text").alias("product"),
            null_to_empty(_pivot_column(OTHER_NAME_COLUMN, "cell_text")).alias(
                "product_alt"
            ),
            F.array(*(_pivot_column(col_no, "day") for col_no in DAY_COLUMNS)).alias(
                "days"
            ),
            F.array(*(_pivot_column(col_no, "qty") for col_no in DAY_COLUMNS)).alias(
                "quantities"
            ),
        )
        .filter(~is_blank("product"))
    )


def find_highlighted_cells(cells: DataFrame) -> DataFrame:
    """Return non-zero quantities with a highlight fill on product rows below the date header."""
    text = F.col("cell_text")
    fill = F.upper("fill_rgb")
    red, green, blue = (
        F.conv(F.substring(fill, pos, 2), 16, 10).try_cast("int") for pos in (3, 5, 7)
    )
    is_highlighted = fill.isin(*HIGHLIGHT_FILLS) | (
        is_full_match(fill, "FF[0-9A-F]{6}")
        & (red > 200)
        & (green > 200)
        & (blue < 100)
    )
    parsed_qty = F.when(
        is_full_match(text, UNSIGNED_DECIMAL_PATTERN), text.try_cast("double")
    )
    cells_in_range = cells.filter(
        F.col("row_no") <= DATED_FORM_LAST_DATE_ROW + HIGHLIGHT_SCAN_ROWS
    )
    highlighted = (
        cells_in_range.filter(_in_day_column() & is_highlighted)
        .withColumn("qty", F.nvl("cell_number", parsed_qty))
        .filter(F.col("qty") != 0)
    )
    products = (
        cells_in_range.filter(F.col("col_no").isin(PRODUCT_COLUMN, UNIT_COLUMN))
        .groupBy(*SHEET_KEY, "row_no")
        .agg(
            _pivot_column(PRODUCT_COLUMN, "cell_text").alias("product"),
            _pivot_column(UNIT_COLUMN, "cell_text").alias("unit"),
        )
        .filter(~is_blank("unit"))
    )
    return (
        highlighted.join(force_shuffle_join(products), [*SHEET_KEY, "row_no"])
        .join(
            find_dated_orders(cells).select(*SHEET_KEY, "header_row"), list(SHEET_KEY)
        )
        .filter((F.col("row_no") - F.col("header_row")).between(1, HIGHLIGHT_SCAN_ROWS))
        .select(*SHEET_KEY, "row_no", "col_no", "product", "qty", "fill_rgb")
    )
