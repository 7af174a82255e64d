"""Data lake load, sync and repair operations, with row counts for each."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.keyed import merge_summaries, union_by_name
from tallyhouse.operators.sales.filters import SalesFilter
from tallyhouse.operators.sales.periods import OUTLET_KEY, PERIOD_KEY
from tallyhouse.operators.sales.tills import Tills
from tallyhouse.sources.inputs import read_table, read_till_table
from tallyhouse.sources.schemas import DATE_COLUMNS, RECEIPT_TABLES
from tallyhouse.sources.workspace import create_temp_dir, stage

REPORT_REQUEST = SalesFilter(
    date(2024, 12, 9), date(2025, 1, 26), weekdays=(1, 2, 3, 4, 5, 6)
)


def count_rows(
    tables: Mapping[str, DataFrame], keys: Sequence[str], count_col: str
) -> DataFrame:
    """Count the rows of several tables as ``count_col``, grouped by ``table_name`` and ``keys``."""
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), *keys) for name, df in tables.items()
    )
    return (
        union_by_name(tagged_dfs)
        .groupBy("table_name", *keys)
        .agg(F.count("*").alias(count_col))
    )


def filter_uploaded_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows of a till table that were uploaded before ``cutoff``.

    Tables without upload timestamps, such as the item master, are returned unchanged.
    """
    if "uploaded_at" not in df.columns:
        return df
    return df.filter(_is_uploaded_before(cutoff))


def _is_uploaded_before(cutoff: datetime) -> Column:
    return F.col("uploaded_at") < timestamp_ntz_literal(cutoff)


def _read_tills_as_of(spark: SparkSession, data_dir: str, cutoff: datetime) -> Tills:
    return Tills.from_raw(
        lambda name: filter_uploaded_before(read_table(spark, data_dir, name), cutoff)
    )
