"""Clean point-of-sale (POS) rows, key them by receipt and remove cancelled sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_of
from tallyhouse.functions.numbers import sum_money
from tallyhouse.functions.text import trimmed
from tallyhouse.operators.keyed import (
    move_columns_to_front,
    lookup_join,
    splits_any_join,
    range_partitioned_anti_join,
    with_match_flag,
)

# Receipt numbers are reused across sources, stores and days, so the key needs all four columns.
RECEIPT_KEY = ("source_database", "store_name", "sales_no", "business_date")
RECEIPT_ITEM_KEY = (*RECEIPT_KEY, "item_name")
STORE_DAY_KEY = ("source_database", "store_name", "business_date")
# The receipt key in the sort order of tables partitioned by source and day.
DAY_SORT_COLUMNS = ("source_database", "business_date", "store_name", "sales_no")
# POS columns ordered for shuffle compression: receipt-level columns first, then sparse columns,
# then item-level columns.
TILL_COLUMN_ORDER = (
    "c_date",
    "store_name",
    "uploaded_at",
    "source_database",
    "sales_no",
    "take_away_item",
    "business_date",
    "lake_date",
    "item_no",
    "disc_name",
    "disc_amt",
    "pro_disc_amt",
    "svc_amt",
    "item_sub_total",
    "tax_amt",
    "sub_total",
    "item_name",
    "qty",
    "order_datetime",
)


def trim_text(df: DataFrame) -> DataFrame:
    """Trim every string column, preserving case and empty strings."""
    columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.nvl(_text_if_unpadded(name), trimmed(name)) for name in columns}
    )


def _text_if_unpadded(name: str) -> Column:
    """Return the string if both ends are visible ASCII, else null; much cheaper than trimming."""
    last_byte = f"substring(binary({name}), -1)"
    is_unpadded = f"{name} >= '!' AND {name} < '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return F.expr(f"if({is_unpadded}, {name}, NULL)")


def with_business_date(df: DataFrame) -> DataFrame:
    """Add ``business_date``, the date the receipt closed, to complete the receipt key."""
    return df.withColumn("business_date", F.col("c_date").cast("date"))


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any receipt key column."""
    return df.filter(all_of(F.isnotnull(name) for name in RECEIPT_KEY))


def lookup_by_receipt(
    df: DataFrame, receipts: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a table with one row per receipt, like :func:`~tallyhouse.operators.keyed.lookup_join`.

    If the session can split any skewed join, rows already partitioned by receipt are not
    reshuffled.
    """
    if not splits_any_join(df.sparkSession):
        return lookup_join(df, receipts, RECEIPT_KEY, how)
    # Spark only splits a skewed receipt if the lookup side reads directly from a shuffle. A
    # computed key forces that shuffle, even if the table was just aggregated by receipt.
    reshuffled = receipts.withColumn("sales_no", F.concat("sales_no", F.lit("")))
    return df.join(reshuffled, list(RECEIPT_KEY), how)


def drop_cancelled_receipts(lines: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Remove every receipt that has a cancellation, regardless of which item was cancelled."""
    return lookup_by_receipt(
        lines, cancellations.select(*RECEIPT_KEY).distinct(), "left_anti"
    )


def deduplicate_live_lines(lines: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Like :func:`drop_cancelled_receipts`, but also deduplicate the already trimmed lines.

    One shuffle by receipt serves the join, the deduplication and all later per-receipt steps. Both
    join sides read directly from their shuffles, so when
    :func:`~tallyhouse.operators.keyed.splits_any_join` is true, Spark splits a skewed receipt
    across tasks and adds downstream shuffles only in that case. Each task holds only its own
    cancelled receipt keys in memory.
    """
    cancelled = cancellations.select(*RECEIPT_KEY).hint("shuffle_hash")
    # Without a computed column, Spark would join first and reorder the columns after the shuffle.
    day = F.col("business_date").cast("date")
    reordered = move_columns_to_front(lines, TILL_COLUMN_ORDER).withColumn(
        "business_date", day
    )
    live_lines = reordered.join(cancelled, list(RECEIPT_KEY), "left_anti")
    return live_lines.select(*RECEIPT_KEY, *lines.drop(*RECEIPT_KEY).columns).distinct()


def drop_cancelled_receipts_by_day(
    lines: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Like :func:`drop_cancelled_receipts`, but range-partition the result.

    Each partition holds complete receipts from only a few days.
    """
    return range_partitioned_anti_join(
        lines, drop_null_keys(cancellations), DAY_SORT_COLUMNS
    )


def uncancelled(receipts: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Like :func:`drop_cancelled_receipts`, for input just aggregated to one row per receipt.

    The aggregation removes any key skew, so the join can reuse its shuffle.
    """
    cancelled = cancellations.select(*RECEIPT_KEY).distinct()
    return receipts.join(cancelled, list(RECEIPT_KEY), "left_anti")


def drop_cancelled_items(lines: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Remove only the lines of cancelled items, regardless of the cancelled quantity."""
    cancelled = cancellations.select(*RECEIPT_ITEM_KEY).distinct()
    return lookup_join(lines, cancelled, RECEIPT_ITEM_KEY, "left_anti")


def compare_cancellation_policies(
    lines: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Compare line counts and sales per store and day after item- or receipt-level cancellation."""
    items = lines.groupBy(*RECEIPT_ITEM_KEY).agg(
        F.count("*").alias("lines"), sum_money("sub_total").alias("sales")
    )
    flagged = with_match_flag(items, cancellations, RECEIPT_ITEM_KEY, "item_cancelled")
    flagged = with_match_flag(flagged, cancellations, RECEIPT_KEY, "receipt_cancelled")
    policies = {
        "all": F.lit(True),
        "item_policy": ~F.col("item_cancelled"),
        "receipt_policy": ~F.col("receipt_cancelled"),
    }
    counts = (
        F.sum(F.when(cond, F.col("lines")).otherwise(0)).alias(f"{policy}_lines")
        for policy, cond in policies.items()
    )
    sales = (
        sum_money("sales", cond).alias(f"{policy}_sales")
        for policy, cond in policies.items()
    )
    return flagged.groupBy(*STORE_DAY_KEY).agg(*counts, *sales)
