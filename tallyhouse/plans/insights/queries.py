"""Forecasts, item entity resolution and category predictions based on sales lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyhouse.operators.insights import categories, forecast, identity
from tallyhouse.operators.sales.cleaning import STORE_DAY_KEY
from tallyhouse.operators.sales.tills import Tills
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.workspace import create_temp_dir, stage


def item_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item numbers and names that refer to the same product, and total their sales."""
    return identity.resolve_item_identities(Tills.in_folder(spark, data_dir).live_lines)


def store_sales_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 1, 25)
) -> DataFrame:
    """Return forecast and actual receipt counts per store for the week beginning on ``start``."""
    receipts = Tills.in_folder(spark, data_dir).live_values()
    daily_counts = receipts.groupBy(*STORE_DAY_KEY).agg(F.count("*").alias("receipts"))
    return forecast.backtest_week(stage(daily_counts), start)


def item_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold item's predicted category and its item master category, if any."""
    lines, items = (
        read_table(spark, data_dir, name) for name in ("pos_lines", "item_master")
    )
    return categories.predict_categories(categories.get_sold_items(lines, items))
