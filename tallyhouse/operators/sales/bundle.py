"""Build all sales reports for one filter from any combination of feeds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.operators.keyed import union_by_name
from tallyhouse.operators.sales import display
from tallyhouse.operators.sales.detail import (
    DETAIL_COLUMNS,
    TENDER_COLUMNS,
    round_detail,
)
from tallyhouse.operators.sales.discounts import discount_report
from tallyhouse.operators.sales.filters import SalesFilter, filter_sales
from tallyhouse.operators.sales.payments import payment_report
from tallyhouse.operators.sales.periods import PERIOD_MODES
from tallyhouse.operators.sales.products import product_report, promotion_report
from tallyhouse.rules import SALES_RULES, SalesRules
from tallyhouse.session import releasing_shuffles
from tallyhouse.sources.workspace import stage


@dataclass(frozen=True)
class SalesFeed:
    """Sales detail and tenders from one source, such as point-of-sale tables or journals."""

    detail: DataFrame
    tenders: DataFrame


@dataclass(frozen=True)
class DisplayOptions:
    """Display options for period reports. Averages apply to payments, discounts and products."""

    modes: Sequence[str] = PERIOD_MODES
    totals_only: bool = False
    per_day: bool = False
    per_outlet: bool = False
    search_text: str = ""


class ReportBundle:
    """The detail, payment, discount, product and promotion reports for one sales filter.

    The filtered rows are materialized once; each report is a lazy plan over the staged data.
    """

    def __init__(
        self,
        feeds: Sequence[SalesFeed],
        sales_filter: SalesFilter = SalesFilter(),
        rules: SalesRules = SALES_RULES,
    ) -> None:
        lines = union_by_name(feed.detail.select(*DETAIL_COLUMNS) for feed in feeds)
        tenders = union_by_name(feed.tenders.select(*TENDER_COLUMNS) for feed in feeds)
        self.selection, self.rules = sales_filter, rules
        with releasing_shuffles(lines.sparkSession):
            self.tenders = stage(tenders.filter(sales_filter.on_tenders()))
            self.lines = stage(filter_sales(lines, self.tenders, sales_filter)[0])

    def report(
        self, name: str, options: DisplayOptions = DisplayOptions()
    ) -> DataFrame:
        """Build the ``detail``, ``payment``, ``discount``, ``product`` or ``promotion`` report."""
        if name not in display.LAYOUTS:
            raise ValueError(
                f"Unknown report {name!r}; choose from {', '.join(display.LAYOUTS)}"
            )
        layout = display.LAYOUTS[name]
        df = self._build(name, options.modes)
        if options.totals_only and name != "detail":
            df = display.totals_only(df)
        if options.per_day and layout.averaged:
            df = display.per_day(df, layout, self.lines, self.selection.day_count)
        if options.per_outlet and layout.averaged:
            df = display.per_outlet(df, layout, self.lines)
        return display.search(df, layout, options.search_text)

    def overview(self, options: DisplayOptions = DisplayOptions()) -> DataFrame:
        """Union all reports into one DataFrame, projected to their shared columns."""
        return union_by_name(
            display.in_shared_columns(self.report(name, options), name)
            for name in display.LAYOUTS
        )

    def _build(self, name: str, modes: Sequence[str]) -> DataFrame:
        if name == "payment":
            return payment_report(self.lines, self.tenders, modes)
        if name == "discount":
            return discount_report(self.lines, modes, self.rules)
        if name == "product":
            return product_report(self.lines, self.tenders, modes, self.rules)
        if name == "promotion":
            return promotion_report(
                self.lines, [self.selection.promotion_grouping], modes
            )
        return round_detail(self.lines)
