"""Report filters for lines and tenders, and the facet options available for each filter."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_of, explode_matches, explode_cases
from tallyhouse.functions.dates import in_date_range, month_key, week_key
from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.keyed import lookup_join, force_shuffle_join
from tallyhouse.operators.sales.cleaning import RECEIPT_KEY
from tallyhouse.operators.sales.detail import semi_join_receipts
from tallyhouse.operators.sales.lookups import ITEM_KEY
from tallyhouse.operators.sales.periods import get_date_presets


@dataclass(frozen=True)
class SalesFilter:
    """Filter criteria for sales. Conditions are combined with AND; an empty one matches all rows.

    Dates are inclusive, months look like ``2024-12``, ISO weeks like ``2025-W01``, and weekdays
    start at Monday = 0. Categories, products, discounts and payments are case-insensitive.
    """

    date_from: date | None = None
    date_to: date | None = None
    sources: Sequence[str] = ()
    outlets: Sequence[str] = ()
    months: Sequence[str] = ()
    weeks: Sequence[str] = ()
    weekdays: Sequence[int] = ()
    categories: Sequence[str] = ()
    products: Sequence[str] = ()
    discounts: Sequence[str] = ()
    payments: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.date_from and self.date_to and self.date_from > self.date_to:
            raise ValueError(
                f"date_from {self.date_from} is after date_to {self.date_to}"
            )

    def during(self, preset: str, as_of: date) -> "SalesFilter":
        """Return a copy with a preset date range, such as ``last_month``, relative to ``as_of``."""
        date_from, date_to = get_date_presets(as_of)[preset]
        return replace(self, date_from=date_from, date_to=date_to)

    @property
    def day_count(self) -> int | None:
        """The number of days in the inclusive date range, or None if it is open-ended."""
        if self.date_from is None or self.date_to is None:
            return None
        return (self.date_to - self.date_from).days + 1

    @property
    def promotion_grouping(self) -> str:
        """The promotion grouping: ``discount`` if discounts but no products are set, else ``item``."""
        return "discount" if self.discounts and not self.products else "item"

    def on_partitions(self) -> Column:
        """Return the source and date range predicate, used for partition pruning."""
        date_predicate = in_date_range(
            F.col("business_date"), self.date_from, self.date_to
        )
        return date_predicate & _matches_selection(
            F.col("source_database"), self.sources
        )

    def on_receipts(self) -> Column:
        """Return the predicate on the receipt key, which applies to both lines and tenders."""
        return (
            self.on_partitions()
            & _matches_selection(F.col("store_name"), self.outlets)
            & _matches_selection(month_key("business_date"), self.months)
            & _matches_selection(week_key("business_date"), self.weeks)
            & _matches_selection(F.weekday("business_date"), self.weekdays)
        )

    def on_lines(self) -> Column:
        """Return the row-level predicate for sales lines."""
        return (
            self.on_receipts()
            & _matches_selection_ignore_case("category_code", self.categories)
            & _matches_selection_ignore_case("item_name", self.products)
            & _matches_selection_ignore_case("disc_name", self.discounts)
        )

    def on_tenders(self) -> Column:
        """Return the row-level predicate for tenders."""
        return self.on_receipts() & _matches_selection_ignore_case(
            "payment_name", self.payments
        )


def _matches_selection(value: Column, selected: Sequence) -> Column:
    return value.isin(*selected) if selected else F.lit(True)


def _matches_selection_ignore_case(column: str, selected: Sequence[str]) -> Column:
    return _matches_selection(
        F.lower(column), [name and name.lower() for name in selected]
    )


def filter_sales(
    lines: DataFrame, tenders: DataFrame, sales_filter: SalesFilter
) -> tuple[DataFrame, DataFrame]:
    """Return the lines that match the filter and the matching tenders of their receipts.

    A payment filter keeps only the matching tenders and the receipts that have at least one.
    """
    lines = lines.filter(sales_filter.on_lines())
    tenders = tenders.filter(sales_filter.on_tenders())
    if sales_filter.payments:
        lines = semi_join_receipts(lines, tenders)
    return lines, semi_join_receipts(tenders, lines)


def summarize_filtered_receipts(
    lines: DataFrame, tenders: DataFrame, filters: Mapping[str, SalesFilter]
) -> DataFrame:
    """Aggregate matching lines and tenders per named filter and receipt, in a single pass."""
    key = ["filter_name", *RECEIPT_KEY]
    line_filters = explode_matches(
        {name: spec.on_lines() for name, spec in filters.items()}
    )
    tender_filters = explode_matches(
        {name: spec.on_tenders() for name, spec in filters.items()}
    )
    line_totals = (
        lines.withColumn("filter_name", line_filters)
        .groupBy(*key)
        .agg(
            F.count("*").alias("line_count"),
            sum_money("net_sales").alias("net_total"),
            sum_money("tax_amt").alias("tax_total"),
        )
    )
    tender_totals = (
        tenders.withColumn("filter_name", tender_filters)
        .groupBy(*key)
        .agg(
            F.count("*").alias("tender_count"),
            sum_money("tender_amt").alias("tender_amt"),
        )
    )
    payment_filter_names = [name for name, spec in filters.items() if spec.payments]
    return (
        line_totals.join(force_shuffle_join(tender_totals), key, "left")
        .filter(
            F.isnotnull("tender_count")
            | ~F.col("filter_name").isin(*payment_filter_names)
        )
        .fillna(0, ["tender_count", "tender_amt"])
    )


def get_facet_options(
    lines: DataFrame, tenders: DataFrame, items: DataFrame, sales_filter: SalesFilter
) -> DataFrame:
    """Return the available values for each of the seven facets, given the filters on the others.

    Options are returned as stored, so matching is case-sensitive here, and an item counts under
    every category in its history. Weekdays are not a facet and are ignored.
    """
    categories = items.groupBy(*ITEM_KEY).agg(
        F.collect_set("category_code").alias("categories")
    )
    payments = (
        tenders.filter(sales_filter.on_partitions())
        .groupBy(*RECEIPT_KEY)
        .agg(F.collect_set("payment_name").alias("payments"))
    )
    enriched = lookup_join(
        lines.filter(sales_filter.on_partitions()), categories, ITEM_KEY
    )
    enriched = lookup_join(enriched, force_shuffle_join(payments), RECEIPT_KEY)
    facets = {
        "outlet": (F.array("store_name"), sales_filter.outlets),
        "month": (F.array(month_key("business_date")), sales_filter.months),
        "week": (F.array(week_key("business_date")), sales_filter.weeks),
        "product": (F.array("item_name"), sales_filter.products),
        "discount": (F.array("disc_name"), sales_filter.discounts),
        "category": (F.col("categories"), sales_filter.categories),
        "payment": (F.col("payments"), sales_filter.payments),
    }
    match_flags = {
        f"passes_{facet}": F.arrays_overlap(values, F.lit(list(selected)))
        for facet, (values, selected) in facets.items()
        if selected
    }
    facet_options = []
    for facet, (values, _) in facets.items():
        matches_others = all_of(
            F.col(name) for name in match_flags if name != f"passes_{facet}"
        )
        facet_options.append((facet, F.when(matches_others, values)))
    return (
        enriched.withColumns(match_flags)
        .select(explode_cases(["facet", "values"], facet_options))
        .select("facet", F.explode("values").alias("facet_value"))
        .filter(F.col("facet_value") != "")
        .distinct()
    )
