"""Views of the point-of-sale (POS) tables at each stage, from raw rows to the sales detail."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.conditions import any_of
from tallyhouse.operators.keyed import splits_any_join
from tallyhouse.operators.sales import cleaning, detail, warehouse
from tallyhouse.operators.sales.bundle import SalesFeed
from tallyhouse.operators.sales.filters import SalesFilter
from tallyhouse.rules import SALES_RULES, SalesRules
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.schemas import RECEIPT_TABLES


@dataclass(frozen=True)
class Tills:
    """Lazy views over the trimmed, keyed tables that ``read`` returns by name.

    Tables are read and joins are planned only when a view needs them. A storage backend that can
    list its sources and days without scanning the data exposes them through ``listed_days``. If
    ``may_repeat`` is set, the views drop exact duplicates.
    """

    read: Callable[[str], DataFrame]
    rules: SalesRules = SALES_RULES
    listed_days: Callable[[], Collection[tuple[str, date | None]]] | None = None
    may_repeat: bool = False

    @classmethod
    def from_raw(
        cls, read: Callable[[str], DataFrame], rules: SalesRules = SALES_RULES
    ) -> "Tills":
        """Create views over raw POS tables, which may have untrimmed strings and duplicate rows."""

        def read_trimmed(name: str) -> DataFrame:
            df = cleaning.trim_text(read(name))
            return cleaning.with_business_date(df) if name in RECEIPT_TABLES else df

        return cls(read_trimmed, rules, may_repeat=True)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, rules: SalesRules = SALES_RULES
    ) -> "Tills":
        """Create views over the raw tables in ``data_dir``."""
        return cls.from_raw(partial(read_table, spark, data_dir), rules)

    def within(self, *filters: SalesFilter) -> "Tills":
        """Return views with each scan limited to the sources, stores and days any filter matches."""
        is_selected = any_of(sales_filter.on_receipts() for sales_filter in filters)
        return self.narrowed(lambda df: df.filter(is_selected))

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Tills":
        """Return views that apply a receipt key filter to lines, tenders and cancellations."""

        def read_filtered(name: str) -> DataFrame:
            df = self.read(name)
            return filter_fn(df) if name in RECEIPT_TABLES else df

        return Tills(read_filtered, self.rules, may_repeat=self.may_repeat)

    def table(self, name: str) -> DataFrame:
        """Read a table without exact duplicates. Both versions of an edited row are kept."""
        return self.read(name).distinct() if self.may_repeat else self.read(name)

    def feed(self) -> SalesFeed:
        """Return the detail and tenders as input for reports."""
        return SalesFeed(self.detail, self.tenders)

    @cached_property
    def lines(self) -> DataFrame:
        """Cleaned sales lines, including cancelled ones."""
        return self.table("pos_lines")

    @cached_property
    def tenders(self) -> DataFrame:
        """Cleaned tenders, including those with no matching receipt."""
        return self.table("pos_tenders")

    @cached_property
    def cancellations(self) -> DataFrame:
        """Cleaned cancellations."""
        return self.table("pos_cancellations")

    @cached_property
    def items(self) -> DataFrame:
        """The cleaned item master, including all versions of each item."""
        return self.table("item_master")

    @cached_property
    def live_lines(self) -> DataFrame:
        """Cleaned sales lines, excluding cancelled receipts."""
        if self._cleans_by_receipt:
            return cleaning.deduplicate_live_lines(
                *map(self.read, ("pos_lines", "pos_cancellations"))
            )
        return cleaning.drop_cancelled_receipts(self.lines, self.cancellations)

    @cached_property
    def live_lines_by_day(self) -> DataFrame:
        """Non-cancelled lines, shuffled once for both per-receipt steps and writes by day."""
        lines = cleaning.drop_cancelled_receipts_by_day(
            *map(self.read, ("pos_lines", "pos_cancellations"))
        )
        return lines.distinct() if self.may_repeat else lines

    @cached_property
    def tenders_by_receipt(self) -> DataFrame:
        """Cleaned tenders, partitioned so that per-receipt steps and joins reuse one shuffle."""
        tenders = self.read("pos_tenders").repartition(*cleaning.RECEIPT_KEY)
        return tenders.distinct() if self.may_repeat else tenders

    def live_values(self, *columns: str) -> DataFrame:
        """Return distinct ``columns`` values per non-cancelled receipt, pruning other columns."""
        values = self.lines.select(*cleaning.RECEIPT_KEY, *columns).distinct()
        drop_cancelled = (
            cleaning.drop_cancelled_receipts if columns else cleaning.uncancelled
        )
        return drop_cancelled(values, self.cancellations)

    @cached_property
    def receipt_facts(self) -> DataFrame:
        """Warehouse totals for each non-cancelled receipt."""
        if self._cleans_by_receipt:
            return warehouse.receipt_facts(self.live_lines, self.rules)
        receipts = warehouse.receipt_facts(self.lines, self.rules)
        return cleaning.uncancelled(receipts, self.cancellations)

    @cached_property
    def live_receipts(self) -> DataFrame:
        """Keys of the receipts included in reports: not cancelled and with no null key column."""
        return cleaning.drop_null_keys(self.live_values())

    @cached_property
    def report_lines(self) -> DataFrame:
        """Non-cancelled lines with their report net sales."""
        return detail.report_lines(self.live_lines, self.rules)

    @cached_property
    def categorised_lines(self) -> DataFrame:
        """Report lines with their category."""
        return detail.report_lines(
            detail.with_category(self.live_lines, self.items), self.rules
        )

    @cached_property
    def detail(self) -> DataFrame:
        """The full sales detail: report lines with category and payment methods."""
        lines = detail.with_payment_methods(self.categorised_lines, self.tenders)
        return lines.select(*detail.DETAIL_COLUMNS)

    @cached_property
    def _cleans_by_receipt(self) -> bool:
        """Whether deduplication already needs a shuffle and shuffling by receipt is skew-safe."""
        return self.may_repeat and splits_any_join(self.lines.sparkSession)
