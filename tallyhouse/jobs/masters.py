"""Manually maintained master data used for lookups: purchasing settings and the stock list."""

import logging
from dataclasses import dataclass, fields
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.operators.journal.stock import (
    sheet_from_cells,
    stock_master,
    stock_rows,
)
from tallyhouse.operators.purchasing.config import (
    PurchasingConfig,
    outlets_from_cells,
    settings_from_cells,
)
from tallyhouse.sources.exports import export
from tallyhouse.sources.inputs import has_table, create_literal_df, read_table
from tallyhouse.sources.schemas import STOCK_SHEET_SCHEMA
from tallyhouse.sources.workbooks import (
    extract_cells,
    is_workbook,
    read_workbook,
    unreadable_files,
)
from tallyhouse.sources.workspace import exists, literal_path, stage

log = logging.getLogger(__name__)

DIMENSIONS = tuple(field.name for field in fields(PurchasingConfig))


class UnreadableWorkbookError(ValueError):
    """Raised when an input workbook is missing or corrupt."""


def try_load_stock(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Load the stock lookup table, or warn and return None if it is missing or corrupt."""
    if not has_table(spark, data_dir, "stock_sheet"):
        log.warning("There is no stock list, so lines get no categories")
        return None
    try:
        return stage(stock_master(read_table(spark, data_dir, "stock_sheet")))
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        log.warning("The stock list cannot be read, so lines get no categories")
        return None


@dataclass(frozen=True)
class MasterData:
    """Lookup tables loaded from workbooks and stored under ``root``."""

    spark: SparkSession
    root: str

    def load(self, settings_path: str, stock_path: str) -> None:
        """Overwrite all lookup tables. A missing sheet produces an empty table.

        An unreadable settings workbook raises :class:`UnreadableWorkbookError` before anything is
        written. An unreadable stock workbook only logs a warning and leaves lines uncategorised.
        """
        cells, stock = run_concurrently(
            self.spark,
            partial(self._cells, settings_path),
            partial(self._stock, stock_path),
        )
        settings = settings_from_cells(cells)
        config = PurchasingConfig.load(outlets_from_cells(cells), settings)
        tables = {name: getattr(config, name) for name in DIMENSIONS}
        tables |= {"settings": settings, "stock": stock}
        write_tasks = (
            partial(export, tables[name], self.root, name, "parquet") for name in tables
        )
        run_concurrently(self.spark, *write_tasks)

    def config(self) -> PurchasingConfig:
        """Read the five purchasing dimensions, including the ``outlets`` purchasing jobs use."""
        return PurchasingConfig(*map(self._read, DIMENSIONS))

    def settings(self) -> DataFrame:
        """Read the settings workbook rows in the format the purchasing jobs expect."""
        return self._read("settings")

    def stock(self) -> DataFrame:
        """Read the stock lookup table for the journal jobs, with each code's ``row_no``."""
        return self._read("stock")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(literal_path(f"{self.root}/{name}"))

    def _cells(self, path: str) -> DataFrame:
        if not exists(self.spark, path):
            raise UnreadableWorkbookError(f"{path} does not exist")
        workbook_df = read_workbook(self.spark, path)
        if workbook_df.filter(is_workbook()).isEmpty():
            raise UnreadableWorkbookError(f"{path} is not named like an .xlsx workbook")
        cells = stage(extract_cells(workbook_df))
        if failure := unreadable_files(cells).first():
            raise UnreadableWorkbookError(f"{path} cannot be read: {failure.error}")
        return cells

    def _stock(self, path: str) -> DataFrame:
        try:
            return stock_rows(stage(sheet_from_cells(self._cells(path))))
        except UnreadableWorkbookError as error:
            log.warning("Lines will get no categories, because %s", error)
            return stock_rows(create_literal_df(self.spark, [], STOCK_SHEET_SCHEMA))
