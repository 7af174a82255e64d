"""Storage for packs: order sheet cells grouped by supplier or outlet.

Packs are partitioned by week and sorted by supplier or outlet within each partition. Partitioning
by supplier or outlet would create more and more small files as the chain grows.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import SHORT_WEEKDAYS
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.operators.keyed import union_by_name, with_match_flag
from tallyhouse.operators.purchasing import forms, packs
from tallyhouse.operators.purchasing.forms import SHEET_KEY, SHEET_METADATA_COLUMNS
from tallyhouse.operators.purchasing.packs import (
    DAY_QUANTITY_COLUMNS,
    ORDER_KEY,
    OUTLET_PACK_KEY,
)
from tallyhouse.sources.exports import export
from tallyhouse.sources.schemas import FORM_CELLS_SCHEMA
from tallyhouse.sources.tables import ParquetTable, Partition
from tallyhouse.sources.workbooks import extract_cells
from tallyhouse.sources.workspace import stage

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = f"""
    week_start date, supplier string, product string, product_alt string, outlet string,
    is_total boolean, full_name string, {", ".join(f"{day} double" for day in DAY_QUANTITY_COLUMNS)}
"""


def read_order_files(files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Parse spreadsheets and return their form cells, plus the skipped files with a reason each.

    Skipped files are also written to the ``skipped_files`` report, as any of them may be an order.
    """
    cells = stage(extract_cells(files))
    skipped_files = stage(forms.skipped_files(files, cells))
    if skipped_count := export(skipped_files, root, "skipped_files").count():
        log.warning("%d files were skipped; see %s/skipped_files", skipped_count, root)
    return forms.to_form_cells(cells), skipped_files


def _cell_count() -> Column:
    return F.count("*").alias("cell_count")


@dataclass(frozen=True)
class _BasePacks:
    spark: SparkSession
    root: str

    def _table(self, name: str, schema: str, sort_cols: Sequence[str]) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.root}/{name}", schema, ("week_start",), tuple(sort_cols)
        )


class SupplierPacks(_BasePacks):
    """Stores one pack per supplier and week under ``root``, with one sheet per outlet."""

    @property
    def cells(self) -> ParquetTable:
        """The table of supplier pack cells."""
        schema = (
            f"{FORM_CELLS_SCHEMA}, supplier string, outlet string, pack_name string"
        )
        return self._table("supplier_packs", schema, ["supplier", "outlet"])

    @property
    def summaries(self) -> ParquetTable:
        """The table of picking summaries."""
        return self._table(
            "supplier_summaries", SUMMARY_SCHEMA, ["supplier", "product"]
        )

    def put(self, sheets: DataFrame, cells: DataFrame) -> None:
        """Upsert sheets by order key, leaving other outlets' sheets unchanged."""
        self.cells.upsert(
            packs.get_pack_cells(sheets, cells), ORDER_KEY, replaced=sheets
        )

    def pack_weekly(self, cells: DataFrame) -> DataFrame:
        """Pack the orders in the weekly folder and return the selected sheets."""
        sheets = stage(packs.get_weekly_sheets(cells))
        self.put(sheets, forms.in_folder(cells, "weekly"))
        return sheets

    def pack_workbooks(self, files: DataFrame) -> DataFrame:
        """Pack the spreadsheets under ``weekly/`` and return a status report covering every file.

        Each ``packed`` sheet has one row with its order totals. A file with no packed sheet has a
        single row whose ``status`` is the reason it was skipped, ``superseded`` if another file
        replaced its orders, or ``no_order``.
        """
        weekly_files = files.filter(F.col("file_path").startswith("weekly/"))
        cells, skipped_files = read_order_files(weekly_files, self.root)
        orders = stage(forms.with_supplier_and_outlet(forms.find_weekday_orders(cells)))
        sheets = stage(packs.with_pack_name(packs.get_latest_sheets(orders)))
        self.put(sheets, cells)
        totals = packs.compute_order_totals(
            sheets, packs.get_pack_lines(sheets, cells), SHEET_KEY
        )
        packed_df = self.list_outlets().join(totals, list(SHEET_KEY))

        unmatched_files = weekly_files.select("file_path").join(
            sheets, "file_path", "left_anti"
        )
        fallback_status = F.when(F.col("has_order"), "superseded").otherwise("no_order")
        excluded_df = (
            with_match_flag(unmatched_files, orders, ["file_path"], "has_order")
            .join(skipped_files, "file_path", "left")
            .select("file_path", F.nvl("status", fallback_status).alias("status"))
        )
        return union_by_name(
            [packed_df.withColumn("status", F.lit("packed")), excluded_df]
        ).select(
            *SHEET_KEY,
            "status",
            *ORDER_KEY,
            "pack_name",
            "cell_count",
            "ordered_lines",
            "qty",
        )

    def append_late(self, cells: DataFrame) -> None:
        """Upsert the orders in the late folder into the packs."""
        self.put(stage(packs.get_late_sheets(cells)), forms.in_folder(cells, "late"))

    def pack_of(self, week: date, supplier: str) -> DataFrame:
        """Read one pack's cells. Data skipping avoids scanning most of the week's partition."""
        return self.cells.read([(week,)]).filter(F.col("supplier") == supplier)

    def sheets(self, weeks: Collection[Partition] | None = None) -> DataFrame:
        """Return one row per stored sheet, with its ``cell_count``."""
        group_cols = (
            *ORDER_KEY,
            "pack_name",
            *SHEET_KEY,
            *(name for name in SHEET_METADATA_COLUMNS if name not in ORDER_KEY),
        )
        return self.cells.read(weeks).groupBy(*group_cols).agg(_cell_count())

    def list_outlets(self) -> DataFrame:
        """Write the ``supplier_outlets`` report, listing each pack's outlets and their sheets."""
        report_df = self.sheets().select(
            *ORDER_KEY, "pack_name", *SHEET_KEY, "cell_count"
        )
        return export(report_df, self.root, "supplier_outlets", "parquet")

    def summarise(self, weeks: Collection[Partition] | None = None) -> None:
        """Rebuild the picking summaries from the stored packs for ``weeks`` (default: all)."""
        cells = self.cells.read(weeks)
        sheets = stage(forms.with_headings(self.sheets(weeks), cells))
        summary = packs.build_picking_summary(packs.get_pack_lines(sheets, cells))
        existing = self.summaries.partitions()
        self.summaries.replace_partitions(
            summary, existing if weeks is None else existing & set(weeks)
        )


class OutletPacks(_BasePacks):
    """Stores one pack per outlet and week under ``root``, with one validated sheet per supplier."""

    @property
    def cells(self) -> ParquetTable:
        """The table of outlet pack cells."""
        schema = f"{FORM_CELLS_SCHEMA}, outlet_code string, supplier string"
        return self._table("outlet_packs", schema, ["outlet_code", "supplier"])

    def pack(
        self, cells: DataFrame, outlets: DataFrame, schedules: DataFrame
    ) -> DataFrame:
        """Replace the packs of the outlets in the weekly folder, and return a summary of each.

        Validation errors are written to the ``rejected_sheets`` and ``address_mismatches`` reports.
        """
        sheets = stage(packs.validate_sheets(cells, outlets, schedules))
        rejected_df = sheets.filter("is_rejected")
        packed_df = packs.get_latest_sheets(
            sheets.filter("NOT is_rejected"), [*OUTLET_PACK_KEY, "supplier"]
        )
        pack_cells = packs.get_pack_cells(packed_df, forms.in_folder(cells, "weekly"))
        key_cols = (*OUTLET_PACK_KEY, *SHEET_KEY)
        invalid_dates = rejected_df.select(
            *key_cols,
            "day_status",
            "typed_date",
            "order_date",
            _day_names().alias("allowed_days"),
        )
        address_mismatches = sheets.filter("address_error").select(
            *key_cols, "form_address", "listed_address"
        )
        run_concurrently(
            self.spark,
            lambda: self.cells.upsert(pack_cells, OUTLET_PACK_KEY, replaced=sheets),
            lambda: export(invalid_dates, self.root, "rejected_sheets"),
            lambda: export(address_mismatches, self.root, "address_mismatches"),
        )
        error_counts = (
            rejected_df.unionByName(packed_df)
            .groupBy(*OUTLET_PACK_KEY)
            .agg(
                F.count_if("is_rejected").alias("rejected_sheets"),
                F.count_if(F.col("address_error") & ~F.col("is_rejected")).alias(
                    "address_errors"
                ),
            )
        )
        return error_counts.join(self.contents(), list(OUTLET_PACK_KEY), "left").select(
            *OUTLET_PACK_KEY,
            F.nvl("suppliers", F.array()).alias("suppliers"),
            "rejected_sheets",
            "address_errors",
            null_to_zero("cell_count").alias("cell_count"),
        )

    def contents(self) -> DataFrame:
        """Return each stored pack's sorted ``suppliers`` and its ``cell_count``."""
        suppliers = F.sort_array(F.collect_set("supplier")).alias("suppliers")
        return self.cells.read().groupBy(*OUTLET_PACK_KEY).agg(suppliers, _cell_count())


def _day_names() -> Column:
    names = F.transform(
        "allowed_days", lambda day: F.get(F.lit(list(SHORT_WEEKDAYS)), day)
    )
    return F.array_join(names, ", ")


class AmendmentPacks(_BasePacks):
    """Stores one amendment pack per supplier and week under ``root``, with one entry per file."""

    @property
    def cells(self) -> ParquetTable:
        """The table of amendment pack cells, including their fill colours."""
        schema = (
            f"{FORM_CELLS_SCHEMA}, supplier string, pack_name string, entry_name string"
        )
        return self._table("amendment_packs", schema, ["supplier", "entry_name"])

    def pack(self, cells: DataFrame) -> None:
        """Upsert the amendment folder's yellow-highlighted sheets by week and file path."""
        amendments = forms.in_folder(cells, "amendment")
        pack_cells = packs.get_pack_cells(packs.get_amendment_sheets(cells), amendments)
        self.cells.upsert(pack_cells, ["week_start", "file_path"], replaced=amendments)

    def entries(self) -> DataFrame:
        """Return one row per stored sheet, with its ``yellow_cells`` and ``cell_count``."""
        group_cols = (*SHEET_KEY, "week_start", "supplier", "pack_name", "entry_name")
        yellow_cells = F.count_if(forms.has_amendment_fill()).alias("yellow_cells")
        return self.cells.read().groupBy(*group_cols).agg(yellow_cells, _cell_count())
