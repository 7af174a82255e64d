"""Report-ready sales lines.

Report net sales are ``sub_total - disc_amt - pro_disc_amt + svc_amt - tax``.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TYPE, sum_money, null_to_zero
from tallyhouse.functions.text import null_to_empty
from tallyhouse.operators.keyed import lookup_join, force_shuffle_join
from tallyhouse.operators.sales.cleaning import (
    RECEIPT_KEY,
    drop_null_keys,
    lookup_by_receipt,
)
from tallyhouse.operators.sales.lookups import ITEM_KEY, build_category_lookup
from tallyhouse.rules import SALES_RULES, SalesRules

DETAIL_COLUMNS = (
    *RECEIPT_KEY,
    "item_name",
    "category_code",
    "payment_methods",
    "qty",
    "sub_total",
    "disc_name",
    "disc_amt",
    "discount",
    "tax_amt",
    "net_sales",
)
TENDER_COLUMNS = (*RECEIPT_KEY, "payment_name", "tender_amt")


def report_lines(lines: DataFrame, rules: SalesRules = SALES_RULES) -> DataFrame:
    """Drop lines with null keys, add discount and net sales, and fill nulls with 0 or ``""``."""
    is_taxed = ~F.col("source_database").isin(*rules.report_takeaway_tax_sources) | (
        F.col("take_away_item").isin("Y", "y")
    )
    discount = null_to_zero("disc_amt") + null_to_zero("pro_disc_amt")
    tax = null_to_zero(F.when(is_taxed, F.col("tax_amt")))
    return drop_null_keys(lines).withColumns(
        {
            **{name: null_to_empty(name) for name in ("item_name", "disc_name")},
            **{
                name: null_to_zero(name)
                for name in ("qty", "sub_total", "disc_amt", "tax_amt")
            },
            "discount": discount.cast(MONEY_TYPE),
            "net_sales": (
                null_to_zero("sub_total") - discount + null_to_zero("svc_amt") - tax
            ).cast(MONEY_TYPE),
        }
    )


def with_category(
    lines: DataFrame, items: DataFrame, strategy: Literal["report", "latest"] = "report"
) -> DataFrame:
    """Add each line's ``category_code`` from the item master; empty for unmatched items."""
    categories = build_category_lookup(items).select(
        *ITEM_KEY, F.col(f"{strategy}_category").alias("category_code")
    )
    return lookup_join(lines, categories, ITEM_KEY).fillna("", ["category_code"])


def with_payment_methods(lines: DataFrame, tenders: DataFrame) -> DataFrame:
    """Add the receipt's distinct payment names as a sorted, comma-separated string."""
    names = F.array_join(F.sort_array(F.collect_set("payment_name")), ", ")
    methods = tenders.groupBy(*RECEIPT_KEY).agg(names.alias("payment_methods"))
    return lookup_by_receipt(lines, force_shuffle_join(methods)).fillna(
        "", ["payment_methods"]
    )


def semi_join_receipts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Keep the rows of ``left`` (e.g. tenders) whose receipt key is in ``right`` (e.g. lines)."""
    receipts = force_shuffle_join(right.select(*RECEIPT_KEY).distinct())
    return lookup_by_receipt(left, receipts, "left_semi")


def compute_receipt_totals(lines: DataFrame) -> DataFrame:
    """Sum net sales and tax per receipt. Report lines filtered out upstream are not counted."""
    return lines.groupBy(*RECEIPT_KEY).agg(
        sum_money("net_sales").alias("receipt_net"),
        sum_money("tax_amt").alias("receipt_tax"),
    )


def round_detail(detail: DataFrame) -> DataFrame:
    """Round the detail's amounts half-even to 1 decimal place for display and export."""
    return detail.withColumns(
        {
            name: F.bround(name, 1).cast(MONEY_TYPE)
            for name in ("sub_total", "discount", "net_sales")
        }
    )
