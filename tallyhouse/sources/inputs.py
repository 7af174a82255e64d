"""Input tables: Parquet tables in a data directory, and small configuration tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import tune_session_for_scan
from tallyhouse.sources.schemas import DATE_COLUMNS, INPUT_SCHEMAS, RECEIPT_TABLES
from tallyhouse.sources.workspace import list_entry_names


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return any(list_entry_names(spark, table_path(data_dir, name)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Missing columns are read as null."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return tune_session_for_scan(df) if name in RECEIPT_TABLES else df


def read_till_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a POS table for lake ingestion, validating that its files have the date column."""
    require_date_column(spark.read.parquet(table_path(data_dir, name)), name)
    return read_table(spark, data_dir, name)


def require_date_column(df: DataFrame, name: str) -> None:
    """Raise ``ValueError`` if a POS table lacks its date column, as every date would be null."""
    if DATE_COLUMNS[name] not in (column.lower() for column in df.columns):
        raise ValueError(f"Table {name} lacks its date column {DATE_COLUMNS[name]}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literals, without needing a Python worker."""
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(values.cast(f"array<struct<{schema}>>"))
    )
