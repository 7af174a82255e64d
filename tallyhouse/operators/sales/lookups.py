"""Item category and payment name lookups derived from the point-of-sale tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import first_match
from tallyhouse.functions.numbers import sum_money
from tallyhouse.functions.text import contains_any, null_to_empty
from tallyhouse.rules import SALES_RULES, SalesRules

ITEM_KEY = ("source_database", "item_name")
CASH = "CASH"


def latest_category() -> Column:
    """Aggregate item versions to the latest non-null category.

    Undated versions rank last, and ties resolve to the greatest category code.
    """
    version = F.when(F.isnotnull("category_code"), F.struct("m_date", "category_code"))
    return F.max(version)["category_code"]


def build_category_lookup(items: DataFrame) -> DataFrame:
    """Return one row per item with its latest category and the maximum one, which reports use."""
    return (
        items.filter(F.isnotnull("item_name"))
        .groupBy(*ITEM_KEY)
        .agg(
            F.count("*").alias("versions"),
            latest_category().alias("latest_category"),
            null_to_empty(F.max("category_code")).alias("report_category"),
        )
    )


def payment_name() -> Column:
    """Return a cleaned tender's payment name, or ``UNKNOWN`` if it is null or empty."""
    name = F.col("payment_name")
    return F.when(name != "", name).otherwise("UNKNOWN")


def payment_family(name: Column, rules: SalesRules = SALES_RULES) -> Column:
    """Map an uppercase payment name to its standard family, falling back to the name itself."""
    cases = (
        (contains_any(name, keywords), family)
        for family, keywords in rules.payment_families
    )
    return first_match(cases, name)


def payment_families(tenders: DataFrame, rules: SalesRules = SALES_RULES) -> DataFrame:
    """Count and sum tenders by source and uppercase payment name, and add the payment family."""
    return (
        tenders.groupBy(
            "source_database", F.upper(payment_name()).alias("payment_name")
        )
        .agg(
            F.count("*").alias("tender_count"),
            sum_money("tender_amt").alias("tender_amt"),
        )
        .withColumn("family", payment_family(F.col("payment_name"), rules))
        .select(
            "source_database", "payment_name", "family", "tender_count", "tender_amt"
        )
    )
