"""Queries that derive receipts and warehouse net sales from raw till rows."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.facts import FactStore
from tallyhouse.operators.sales import cleaning, lookups, warehouse
from tallyhouse.operators.sales.cleaning import RECEIPT_KEY
from tallyhouse.operators.sales.tills import Tills
from tallyhouse.sources.workspace import create_temp_dir


def live_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed, deduplicated sales lines, excluding cancelled receipts."""
    lines = Tills.in_folder(spark, data_dir).live_lines
    return lines.select(*RECEIPT_KEY, *lines.drop(*RECEIPT_KEY, "uploaded_at").columns)


def item_level_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare remaining sales per store and day under item- and receipt-level cancellation."""
    tills = Tills.in_folder(spark, data_dir)
    return cleaning.compare_cancellation_policies(tills.lines, tills.cancellations)


def receipt_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and warehouse net sales for each non-cancelled receipt."""
    return Tills.in_folder(spark, data_dir).receipt_facts


def payment_cash_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each receipt's warehouse net sales to payment types, with cash as the residual."""
    tills = Tills.in_folder(spark, data_dir)
    return warehouse.build_payment_facts(tills.receipt_facts, tills.tenders)


def item_net_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each receipt's warehouse net sales to its items."""
    return warehouse.build_item_facts(Tills.in_folder(spark, data_dir).live_lines)


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts and warehouse net sales per store and day."""
    return warehouse.daily_store(receipt_net_sales(spark, data_dir))


def daily_payment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse sales per source, day and payment type."""
    return warehouse.daily_payment(payment_cash_residual(spark, data_dir))


def daily_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity and warehouse net sales per source, day and item."""
    return warehouse.daily_item(item_net_allocation(spark, data_dir))


def daily_facts_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three fact tables, register their SQL views, and return daily totals per store."""
    store = FactStore(spark, output_dir or create_temp_dir(spark, "facts"))
    store.build(Tills.in_folder(spark, data_dir))
    facts = store.read()
    facts.register_views()
    return facts.summary()


def item_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest category and the reporting category for each item in the item master."""
    return lookups.build_category_lookup(Tills.in_folder(spark, data_dir).items)


def payment_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment names entered at the tills, with their standard family and volume."""
    return lookups.payment_families(Tills.in_folder(spark, data_dir).tenders)
