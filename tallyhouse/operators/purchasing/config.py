"""Build dimension tables from the manually maintained purchasing settings.

A missing sheet yields an empty dimension.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import (
    normalize_lower,
    trim_to_null,
    null_to_empty,
    normalize_upper,
)
from tallyhouse.operators.keyed import max_row_per_key, union_by_name
from tallyhouse.sources.drift import conform
from tallyhouse.sources.schemas import OUTLETS_SCHEMA
from tallyhouse.sources.workbooks import cell_as_text

ALL_OUTLETS = "ALL"
SCHEDULE_SHEET = "Delivery Schedule"
SETTING_COLUMNS = ("col_a", "col_b", "col_c")
OUTLET_SHEET = "Outlets"
OUTLET_COLUMNS = (
    "outlet_code",
    "full_name",
    "email",
    "address",
    "delivery_day",
    "brand",
)
# Maximum number of rows in an Excel worksheet.
MAX_SHEET_ROWS = 2**20


def get_outlets_with_code(outlets: DataFrame) -> DataFrame:
    """Return the raw outlet rows that have a code, adding a trimmed, upper-cased ``code``."""
    return outlets.withColumn("code", normalize_upper("outlet_code")).filter(
        F.isnotnull("code")
    )


def clean_outlets(outlets: DataFrame) -> DataFrame:
    """Normalize the outlet rows. Rows with duplicate codes are retained."""
    text_cols = (
        "full_name",
        "name_in_email",
        "address",
        "delivery_day",
        "name_pattern",
        "store_code",
    )
    return get_outlets_with_code(outlets).select(
        "row_id",
        F.col("code").alias("outlet_code"),
        F.nvl(trim_to_null("brand"), F.lit("Dine-In")).alias("brand"),
        normalize_lower("email").alias("email"),
        *(trim_to_null(name).alias(name) for name in text_cols),
        "aliases",
    )


def get_supplier_contacts(settings: DataFrame) -> DataFrame:
    """Return suppliers' TO and CC addresses, lower-cased (``email``) and as entered (``address``)."""
    return _get_sheet_rows(settings, "Suppliers").select(
        "row_id",
        F.col("col_a").alias("supplier"),
        F.nvl(F.upper("col_b"), F.lit("TO")).alias("kind"),
        F.lower("col_c").alias("email"),
        F.col("col_c").alias("address"),
    )


def get_supplier_names(settings: DataFrame) -> DataFrame:
    """Return the distinct configured supplier names, preserving case."""
    return get_supplier_contacts(settings).select("supplier").distinct()


def get_delivery_schedules(settings: DataFrame) -> DataFrame:
    """Return each supplier's delivery days for a specific outlet or for ``ALL`` outlets."""
    return _get_sheet_rows(settings, SCHEDULE_SHEET).select(
        "row_id",
        F.upper("col_a").alias("supplier_key"),
        F.nvl(F.upper("col_b"), F.lit(ALL_OUTLETS)).alias("outlet_code"),
        F.col("col_c").alias("delivery_days"),
    )


def get_mail_templates(settings: DataFrame) -> DataFrame:
    """Return the latest subject and body for each template name."""
    return max_row_per_key(
        _get_sheet_rows(settings, "Email Templates"), ["col_a"], ["row_id"]
    ).select(
        "row_id",
        F.col("col_a").alias("template"),
        F.col("col_b").alias("subject"),
        F.col("col_c").alias("body"),
    )


def get_required_outlets(settings: DataFrame) -> DataFrame:
    """Return the outlets required to order from each supplier, using the supplier's latest row."""
    latest = max_row_per_key(
        _get_sheet_rows(settings, "Supplier Requirements").withColumn(
            "supplier_key", F.upper("col_a")
        ),
        ["supplier_key"],
        ["row_id"],
    )
    return (
        latest.select(
            "row_id",
            "supplier_key",
            F.explode(F.split("col_b", "[,，\n]")).alias("code"),
        )
        .select("row_id", "supplier_key", normalize_upper("code").alias("outlet_code"))
        .dropna()
        .distinct()
    )


def _get_sheet_rows(settings: DataFrame, sheet_name: str) -> DataFrame:
    trimmed_cols = (trim_to_null(column).alias(column) for column in SETTING_COLUMNS)
    sheet_rows = settings.filter(trim_to_null("sheet_name") == sheet_name).select(
        "row_id", *trimmed_cols
    )
    return sheet_rows.filter(F.isnotnull("col_a"))


def settings_from_cells(cells: DataFrame) -> DataFrame:
    """Pivot a settings workbook's extracted cells into rows, skipping each sheet's header."""
    return _rows_from_cells(
        cells.filter(trim_to_null("sheet_name") != OUTLET_SHEET), SETTING_COLUMNS
    )


def outlets_from_cells(cells: DataFrame) -> DataFrame:
    """Extract the outlet list from a settings workbook, filling missing columns with null."""
    outlets = _rows_from_cells(
        cells.filter(trim_to_null("sheet_name") == OUTLET_SHEET), OUTLET_COLUMNS
    )
    return conform(outlets, OUTLETS_SCHEMA)


def sheet_row_number() -> Column:
    """Derive the sheet row number from the ``row_id`` of a row read from a workbook."""
    return (F.col("row_id") - 1) % MAX_SHEET_ROWS + 1


def _rows_from_cells(cells: DataFrame, column_names: Sequence[str]) -> DataFrame:
    row_id = F.col("sheet_no").cast("long") * MAX_SHEET_ROWS + F.col("row_no")
    pivot_cols = (
        F.max(F.when(F.col("col_no") == col_no, cell_as_text())).alias(name)
        for col_no, name in enumerate(column_names, 1)
    )
    data_cells = cells.filter(F.col("row_no") > 1)
    return data_cells.groupBy(row_id.alias("row_id"), "sheet_name").agg(*pivot_cols)


def with_schedule_csv(spark: SparkSession, settings: DataFrame, path: str) -> DataFrame:
    """Replace the delivery schedule in ``settings`` with one read from a CSV file.

    The file has a header and columns for supplier, outlet code and delivery days. Later rows take
    precedence.
    """
    raw_schedule = spark.read.csv(
        path,
        "col_a string, col_b string, col_c string",
        header=True,
        multiLine=True,
        escape='"',
    )
    schedule = raw_schedule.withColumns(
        {
            "row_id": F.monotonically_increasing_id() + 1,
            "sheet_name": F.lit(SCHEDULE_SHEET),
        }
    )
    return settings.filter(trim_to_null("sheet_name") != SCHEDULE_SHEET).unionByName(
        schedule
    )


@dataclass(frozen=True)
class PurchasingConfig:
    """The five purchasing dimension tables."""

    outlets: DataFrame
    contacts: DataFrame
    schedules: DataFrame
    templates: DataFrame
    required: DataFrame

    @classmethod
    def load(cls, outlets: DataFrame, settings: DataFrame) -> "PurchasingConfig":
        """Derive the dimensions from the outlet list and the rows of the settings workbook."""
        return cls(
            clean_outlets(outlets),
            get_supplier_contacts(settings),
            get_delivery_schedules(settings),
            get_mail_templates(settings),
            get_required_outlets(settings),
        )

    def counts(self) -> DataFrame:
        """Return a single row with the distinct counts of ``outlets`` and ``suppliers``."""
        names = self.outlets.select("outlet_code").unionByName(
            self.contacts.select("supplier"), allowMissingColumns=True
        )
        return names.agg(
            F.count_distinct("outlet_code").alias("outlets"),
            F.count_distinct("supplier").alias("suppliers"),
        )

    def listing(self) -> DataFrame:
        """Union all dimensions into a table of ``name``, ``detail`` and ``setting`` for review."""
        dimensions = {
            "outlet": (self.outlets, "outlet_code", "brand", "email"),
            "contact": (self.contacts, "supplier", "kind", "email"),
            "schedule": (
                self.schedules,
                "supplier_key",
                "outlet_code",
                "delivery_days",
            ),
            "template": (self.templates, "template", "subject", "body"),
            "required": (self.required, "supplier_key", "outlet_code", F.lit("")),
        }
        return union_by_name(
            df.select(
                F.lit(dimension).alias("dimension"),
                "row_id",
                null_to_empty(detail).alias("detail"),
                F.col(name).alias("name"),
                null_to_empty(setting).alias("setting"),
            )
            for dimension, (df, name, detail, setting) in dimensions.items()
        )
