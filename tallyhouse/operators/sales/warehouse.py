"""Receipt, payment and item fact tables using the warehouse definition of net sales.

Warehouse net sales are ``sub_total - pro_disc_amt + svc_amt - tax``. Named discounts are not
subtracted, which is the main reason these figures differ from report net sales.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    MONEY_TYPE,
    safe_divide,
    sum_money,
    null_to_zero,
)
from tallyhouse.operators.keyed import force_shuffle_join, window_by_keys
from tallyhouse.operators.sales.cleaning import (
    RECEIPT_ITEM_KEY,
    RECEIPT_KEY,
    STORE_DAY_KEY,
    drop_null_keys,
)
from tallyhouse.operators.sales.lookups import CASH, payment_name
from tallyhouse.rules import SALES_RULES, SalesRules


def _is_takeaway() -> Column:
    return F.col("take_away_item").eqNullSafe("Y")


def _deducts_all_tax(rules: SalesRules) -> Column:
    return F.col("source_database").isin(*rules.warehouse_all_tax_sources)


def _line_tax(rules: SalesRules) -> Column:
    return null_to_zero(
        F.when(_deducts_all_tax(rules) | _is_takeaway(), F.col("tax_amt"))
    )


def _line_before_tax() -> Column:
    return (
        null_to_zero("sub_total")
        - null_to_zero("pro_disc_amt")
        + null_to_zero("svc_amt")
    )


def warehouse_line_net(rules: SalesRules = SALES_RULES) -> Column:
    """Return a line's contribution to its receipt's warehouse net sales."""
    return _line_before_tax() - _line_tax(rules)


def receipt_facts(lines: DataFrame, rules: SalesRules = SALES_RULES) -> DataFrame:
    """Aggregate totals and net sales per receipt. Null keys are grouped like any other value."""
    deducts_all_tax = _deducts_all_tax(rules)
    totals = lines.groupBy(*RECEIPT_KEY).agg(
        sum_money("sub_total").alias("sub_total"),
        sum_money(F.nvl("item_sub_total", "sub_total")).alias("item_sub_total"),
        sum_money("pro_disc_amt").alias("pro_disc_amt"),
        sum_money("svc_amt").alias("svc_amt"),
        sum_money("qty").alias("qty"),
        sum_money("tax_amt").alias("tax_all"),
        sum_money("tax_amt", _is_takeaway()).alias("tax_takeaway"),
        F.max(_is_takeaway()).alias("any_takeaway"),
    )
    tax_deducted = F.when(deducts_all_tax, F.col("tax_all")).otherwise(
        F.col("tax_takeaway")
    )
    return totals.select(
        "*",
        F.when(deducts_all_tax, "all_tax").otherwise("takeaway_tax").alias("net_rule"),
        tax_deducted.alias("tax_deducted"),
        (_line_before_tax() - tax_deducted).cast(MONEY_TYPE).alias("net_sales"),
    )


def build_payment_facts(receipts: DataFrame, tenders: DataFrame) -> DataFrame:
    """Allocate receipt net sales to payment types: non-cash at face value, cash as the residual.

    Tills record the cash tendered, including change, so the recorded cash amount is ignored.
    Every receipt gets a cash row, even if the amount is 0. Tenders are pre-aggregated by payment
    name, which bounds each receipt's collected array by the number of payment types.
    """
    non_cash = (
        tenders.withColumn("payment_name", F.upper(payment_name()))
        .filter(F.col("payment_name") != CASH)
        .groupBy(*RECEIPT_KEY, "payment_name")
        .agg(sum_money("tender_amt").alias("allocated_amt"))
        .groupBy(*RECEIPT_KEY)
        .agg(
            F.collect_list(F.struct("payment_name", "allocated_amt")).alias("payments"),
            F.sum("allocated_amt").alias("paid"),
        )
    )
    residual = F.greatest(F.col("net_sales") - null_to_zero("paid"), F.lit(0)).cast(
        MONEY_TYPE
    )
    cash = F.struct(F.lit(CASH).alias("payment_name"), residual.alias("allocated_amt"))
    return receipts.join(
        force_shuffle_join(non_cash), list(RECEIPT_KEY), "left"
    ).select(
        *RECEIPT_KEY,
        F.inline(F.concat(F.nvl("payments", F.array()), F.array(cash))),
        F.col("net_sales").alias("receipt_net"),
    )


def build_item_facts(
    lines: DataFrame, rules: SalesRules = SALES_RULES, keep_unkeyed: bool = False
) -> DataFrame:
    """Allocate each receipt's net sales to its items in proportion to their subtotals.

    Where only takeaway tax is deducted, it is allocated only to takeaway items. Each window
    partition has one row per distinct item on a receipt, so its size is bounded by the menu size
    rather than the line count. Receipts with a null in any key column are dropped unless
    ``keep_unkeyed`` is set.
    """
    items = (
        (lines if keep_unkeyed else drop_null_keys(lines))
        .groupBy(*RECEIPT_ITEM_KEY)
        .agg(
            sum_money("qty").alias("qty"),
            sum_money("disc_amt").alias("disc_amt"),
            F.max("disc_name").alias("disc_name"),
            F.max("order_datetime").alias("order_datetime"),
            F.max(_is_takeaway()).alias("is_takeaway"),
            sum_money(F.nvl("item_sub_total", "sub_total")).alias("weight"),
            sum_money(_line_before_tax()).alias("before_tax"),
            sum_money(_line_tax(rules)).alias("tax"),
        )
    )
    window = window_by_keys(*RECEIPT_KEY)
    weight = F.col("weight")
    taxed_weight = F.when(
        _deducts_all_tax(rules) | F.col("is_takeaway"), weight
    ).otherwise(0)
    receipt_weight = F.sum(weight).over(window)
    share = safe_divide(weight, receipt_weight)
    tax_share = safe_divide(taxed_weight, F.sum(taxed_weight).over(window))
    item_net = share * F.sum("before_tax").over(window) - tax_share * F.sum("tax").over(
        window
    )
    return items.withColumns(
        {
            "item_sub_total": F.when(receipt_weight != 0, weight)
            .otherwise(0)
            .cast(MONEY_TYPE),
            "item_share": share,
            "item_net": F.when(receipt_weight != 0, item_net).otherwise(0.0),
        }
    ).drop("weight", "before_tax", "tax")


def daily_store(receipts: DataFrame) -> DataFrame:
    """Aggregate receipt facts into receipt counts and net sales per store and day."""
    return receipts.groupBy(*STORE_DAY_KEY).agg(
        F.count("*").alias("receipts"), sum_money("net_sales").alias("net_sales")
    )


def daily_payment(payments: DataFrame) -> DataFrame:
    """Aggregate payment facts into sales per source, day and payment type."""
    return payments.groupBy("source_database", "business_date", "payment_name").agg(
        sum_money("allocated_amt").alias("allocated_amt")
    )


def daily_item(items: DataFrame) -> DataFrame:
    """Aggregate item facts into quantity and net sales per source, day and item."""
    return items.groupBy("source_database", "business_date", "item_name").agg(
        sum_money("qty").alias("qty"), F.sum("item_net").alias("item_net")
    )
