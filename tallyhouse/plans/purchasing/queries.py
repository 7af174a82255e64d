"""Queries that validate order forms and build order packs and supplier orders."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import first_match
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.jobs import purchasing
from tallyhouse.jobs.packs import (
    AmendmentPacks,
    OutletPacks,
    SupplierPacks,
    read_order_files,
)
from tallyhouse.operators.keyed import union_by_name, with_match_flag
from tallyhouse.operators.purchasing import (
    checklist,
    checks,
    config,
    dispatch,
    forms,
    outlets,
    packs,
    supplies,
)
from tallyhouse.operators.purchasing.forms import SHEET_KEY
from tallyhouse.operators.purchasing.packs import ORDER_KEY
from tallyhouse.operators.sales.periods import get_date_presets
from tallyhouse.sources.exports import export
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.workbooks import (
    extract_cells,
    read_drop_folder,
    unreadable_files,
)
from tallyhouse.sources.workspace import create_temp_dir, stage

log = logging.getLogger(__name__)

# Default checklist searches.
SAVED_SEARCHES = (
    {"keyword": "foods-FROZEN", "scope": "supplier"},
    {"keyword": "1-2", "scope": "outlet"},
    {"keyword": "Mismatch"},
    {"keyword": "mi"},
    {"keyword": "missing", "supplier": "Orvessa Foods"},
    {"keyword": "分店", "outlet": "DB10"},
)


def _read_workbook_files(
    spark: SparkSession, data_dir: str, drop_folder: str | None
) -> DataFrame:
    if drop_folder:
        return read_drop_folder(spark, drop_folder)
    return read_table(spark, data_dir, "workbook_files")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "form_cells")


def _read_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outlets")


def _read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "supplier_config")


def _read_typed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return forms.extract_form_headings(_cells(spark, data_dir)).select(
        *SHEET_KEY, "typed_name"
    )


def workbook_cell_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Extract typed cells from the files in ``workbook_files``, or in ``drop_folder`` if given.

    An unreadable workbook yields one row with ``is_error`` set, and its error is written to the
    ``unreadable_files`` report.
    """
    files = _read_workbook_files(spark, data_dir, drop_folder)
    root = output_dir or create_temp_dir(spark, "workbooks")
    cells = export(extract_cells(files), root, "workbook_cells", "parquet")
    export(unreadable_files(cells), root, "unreadable_files")
    return cells.withColumn("is_error", F.isnotnull("error")).drop(
        "saved_at", "content_id", "error"
    )


def workbook_order_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Extract order lines from the raw order form workbooks in the drop folder.

    The ``skipped_files`` report lists the files in the order folders that could not be processed.
    """
    files = _read_workbook_files(spark, data_dir, drop_folder)
    order_forms = files.filter(
        F.substring_index("file_path", "/", 1).isin(*forms.ORDER_FOLDERS)
    )
    cells, _ = read_order_files(
        order_forms, output_dir or create_temp_dir(spark, "workbooks")
    )
    return forms.extract_order_lines(cells)


def workbook_supplier_packs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Build supplier packs from the weekly workbooks and return each file's processing status."""
    store = SupplierPacks(spark, output_dir or create_temp_dir(spark, "packs"))
    return store.pack_workbooks(_read_workbook_files(spark, data_dir, drop_folder))


def purchasing_config_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned outlets, contacts, schedules, templates and required outlets in one table."""
    dimensions = config.PurchasingConfig.load(
        _read_outlets(spark, data_dir), _read_settings(spark, data_dir)
    )
    log.info(
        "The settings list %d outlets and %d suppliers", *dimensions.counts().first()
    )
    return dimensions.listing()


def order_form_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order form's quantity per product and delivery date."""
    return forms.extract_order_lines(_cells(spark, data_dir))


def weekday_order_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each form has an order for its week, based on weekday header rows."""
    cells = forms.filter_order_form_cells(_cells(spark, data_dir))
    sheets = forms.with_supplier_and_outlet(forms.list_sheets(cells))
    flagged = with_match_flag(
        sheets, forms.find_weekday_orders(cells), SHEET_KEY, "has_order"
    )
    return flagged.select(*SHEET_KEY, "folder", "week_start", "outlet", "has_order")


def dated_order_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each form has an order for its week, based on date cells only."""
    cells = forms.filter_order_form_cells(_cells(spark, data_dir))
    headers = forms.find_dated_orders(cells).select(*SHEET_KEY, "header_row")
    return (
        forms.list_sheets(cells)
        .join(headers, list(SHEET_KEY), "left")
        .select(
            *SHEET_KEY,
            "folder",
            "week_start",
            "header_row",
            F.isnotnull("header_row").alias("has_order"),
        )
    )


def highlighted_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantities that outlets highlighted as changed on their amendments."""
    return forms.find_highlighted_cells(
        forms.in_folder(_cells(spark, data_dir), "amendment")
    )


def outlet_match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each form to an outlet by exact code or name."""
    return outlets.match_exact(
        _read_typed_names(spark, data_dir), _read_outlets(spark, data_dir)
    )


def outlet_match_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each form to an outlet by substring or any shared word."""
    return outlets.match_loose(
        stage(_read_typed_names(spark, data_dir)), _read_outlets(spark, data_dir)
    )


def outlet_match_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each form to an outlet using five strategies, keeping the highest-priority match."""
    return outlets.match_cascade(
        stage(_read_typed_names(spark, data_dir)), _read_outlets(spark, data_dir)
    )


def outlet_match_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each form to an outlet using the first matching name rule."""
    return outlets.match_pattern(
        stage(_read_typed_names(spark, data_dir)), _read_outlets(spark, data_dir)
    )


def _match_forms_to_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    headings = stage(forms.extract_form_headings(_cells(spark, data_dir)))
    return outlets.match_cascade(headings, _read_outlets(spark, data_dir))


def delivery_day_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each form's delivery date against the supplier's schedule for the outlet."""
    schedules = config.get_delivery_schedules(_read_settings(spark, data_dir))
    return checks.check_delivery_days(
        _match_forms_to_outlets(spark, data_dir), schedules
    ).select(
        *SHEET_KEY,
        "outlet_code",
        "order_date",
        "allowed_days",
        F.col("day_status").alias("status"),
    )


def form_address_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate form addresses against the outlet list, for forms matched to a listed outlet."""
    matched_forms = _match_forms_to_outlets(spark, data_dir).filter(outlets.is_listed())
    return checks.check_addresses(matched_forms, _read_outlets(spark, data_dir)).select(
        *SHEET_KEY,
        "outlet_code",
        "form_address",
        "listed_address",
        F.col("address_status").alias("status"),
    )


def supplier_order_packs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build order packs per supplier and week, and list the stored sheets."""
    store = SupplierPacks(spark, output_dir or create_temp_dir(spark, "packs"))
    store.pack_weekly(_cells(spark, data_dir))
    return store.list_outlets()


def late_order_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the weekly order packs, upsert late orders, and return each stored sheet's origin."""
    store = SupplierPacks(spark, output_dir or create_temp_dir(spark, "packs"))
    cells = _cells(spark, data_dir)
    on_time_orders = store.pack_weekly(cells)
    store.append_late(cells)
    origin = first_match(
        [(F.col("folder") != "late", "weekly"), (F.col("was_packed"), "replaced")],
        "added",
    )
    return with_match_flag(
        store.sheets(), on_time_orders, ORDER_KEY, "was_packed"
    ).select(*ORDER_KEY, origin.alias("origin"), "file_path", "cell_count")


def supplier_week_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the weekly order packs, then store and return each supplier's picking summary."""
    store = SupplierPacks(spark, output_dir or create_temp_dir(spark, "packs"))
    store.pack_weekly(_cells(spark, data_dir))
    store.summarise()
    return store.summaries.read()


def outlet_order_packs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the weekly orders, build packs per outlet and week, and summarise each pack."""
    store = OutletPacks(spark, output_dir or create_temp_dir(spark, "packs"))
    schedules = config.get_delivery_schedules(_read_settings(spark, data_dir))
    return store.pack(
        _cells(spark, data_dir), _read_outlets(spark, data_dir), schedules
    )


def amendment_packs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build packs of yellow-highlighted amendments per supplier and week, and list their sheets."""
    store = AmendmentPacks(spark, output_dir or create_temp_dir(spark, "packs"))
    store.pack(_cells(spark, data_dir))
    return store.entries()


def amended_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantities that each amendment adds, removes or changes in the weekly order."""
    cells = _cells(spark, data_dir).filter(F.col("folder").isin("weekly", "amendment"))
    return packs.diff_amendments(
        packs.get_weekly_sheets(cells), packs.get_amendment_sheets(cells), cells
    )


def order_checklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and return the outlets present in or missing from each supplier's weekly pack."""
    return purchasing.export_checklist(
        stage(packs.get_weekly_forms(_cells(spark, data_dir))),
        _read_outlets(spark, data_dir),
        _read_settings(spark, data_dir),
        output_dir or create_temp_dir(spark, "checklist"),
    )


def checklist_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[Mapping[str, str]] = SAVED_SEARCHES,
) -> DataFrame:
    """Return the checklist rows matching each search's keyword, scope, supplier and outlet."""
    sheets = packs.get_weekly_forms(_cells(spark, data_dir))
    settings = _read_settings(spark, data_dir)
    entries = stage(
        checklist.build_checklist(sheets, _read_outlets(spark, data_dir), settings)
    )
    results = (
        checklist.search_checklist(entries, **search).withColumn(
            "search_no", F.lit(search_no)
        )
        for search_no, search in enumerate(searches, 1)
    )
    return union_by_name(results).select(
        "search_no", *ORDER_KEY, *SHEET_KEY, "status", "remark"
    )


def unknown_outlet_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched outlet names entered on pack sheets, to help maintain the outlet list."""
    return checklist.count_unmatched_names(
        packs.get_weekly_forms(_cells(spark, data_dir)), _read_outlets(spark, data_dir)
    )


def supplier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the required outlets that ordered and list the missing ones, per supplier and week."""
    sheets = packs.get_weekly_forms(_cells(spark, data_dir))
    settings = _read_settings(spark, data_dir)
    entries = checklist.build_checklist(
        sheets, _read_outlets(spark, data_dir), settings
    )
    return checklist.compute_coverage(entries, settings)


def supplier_file_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match configured suppliers to weekly packs by name, and include unmatched packs."""
    sheets = stage(packs.get_weekly_sheets(_cells(spark, data_dir)))
    return dispatch.match_packs(
        sheets, config.get_supplier_names(_read_settings(spark, data_dir))
    )


def supplier_dispatch_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and return each supplier's weekly order email without sending it."""
    sheets = stage(packs.get_weekly_sheets(_cells(spark, data_dir)))
    root = output_dir or create_temp_dir(spark, "dispatch")
    return purchasing.export_manifest(sheets, _read_settings(spark, data_dir), root)


def _run_weekly_pipeline(
    messages: DataFrame, data_dir: str, root: str, week: date | None = None
) -> purchasing.WeeklyRun:
    spark = messages.sparkSession
    tables = (
        _cells(spark, data_dir),
        _read_outlets(spark, data_dir),
        _read_settings(spark, data_dir),
    )
    return purchasing.run_weekly_purchasing(messages, *tables, root, week=week)


def weekly_purchasing_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week: date | None = None,
) -> DataFrame:
    """Run the pipeline from email intake for one or all weeks, and return demand per supplier."""
    root = output_dir or create_temp_dir(spark, "purchasing")
    return _run_weekly_pipeline(
        read_table(spark, data_dir, "mail_messages"), data_dir, root, week
    ).demand


def purchasing_week_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: date = date(2024, 12, 26),
    first_run: datetime = datetime(2024, 12, 22),
) -> DataFrame:
    """Refresh the week after ``run_day`` with new emails and report which orders changed.

    If the orders table does not exist, all weeks are first backfilled from the emails received
    before ``first_run``.
    """
    root = output_dir or create_temp_dir(spark, "purchasing")
    messages = read_table(spark, data_dir, "mail_messages")
    orders = purchasing.get_weekly_table(spark, root, "orders")
    if not orders.exists():
        _run_weekly_pipeline(
            messages.filter(F.col("received") < timestamp_ntz_literal(first_run)),
            data_dir,
            root,
        )
    previous_orders, (week, _) = (
        stage(orders.read()),
        get_date_presets(run_day)["next_week"],
    )
    _run_weekly_pipeline(messages, data_dir, root, week)
    change_kind = F.when(F.col("week_start") == week, F.col("change_kind")).otherwise(
        "untouched"
    )
    return packs.diff_orders(previous_orders, orders.read()).select(
        "week_start",
        "supplier",
        F.col("outlet").alias("outlet_code"),
        change_kind.alias("change_kind"),
        "old_file",
        "new_file",
        "old_qty",
        "new_qty",
    )


def supplies_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract priced order lines from the monthly supplies workbooks."""
    cells = forms.in_folder(_cells(spark, data_dir), "supplies")
    lines = supplies.extract_supplies_lines(
        cells, supplies.extract_district_outlets(cells)
    )
    return lines.select(*supplies.SUPPLIES_LINE_KEY, "brand", "qty", "price", "amount")


def supplies_minimum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each outlet's monthly supplies order meets each supplier's minimum."""
    cells = forms.in_folder(_cells(spark, data_dir), "supplies")
    outlets_df = supplies.extract_district_outlets(cells)
    return supplies.check_minimums(
        supplies.extract_supplies_lines(cells, outlets_df), outlets_df
    )


def monthly_supplies_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return next month's supplies orders, each with its first delivery day."""
    root = output_dir or create_temp_dir(spark, "supplies")
    return purchasing.run_monthly_supplies(_cells(spark, data_dir), root).orders
