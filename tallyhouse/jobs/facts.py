"""Warehouse fact tables for receipts, payments and items, partitioned by source and date."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_money
from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.operators.keyed import filter_by_keys, merge_summaries, union_by_name
from tallyhouse.operators.sales import warehouse
from tallyhouse.operators.sales.cleaning import STORE_DAY_KEY, drop_null_keys
from tallyhouse.operators.sales.tills import Tills
from tallyhouse.sources.tables import ParquetTable, Partition
from tallyhouse.sources.workspace import passing_stage

_RECEIPT_KEY_SCHEMA = (
    "source_database string, store_name string, sales_no string, business_date date"
)
FACT_SCHEMAS = {
    "receipts": f"""
        {_RECEIPT_KEY_SCHEMA}, sub_total decimal(18,4), item_sub_total decimal(18,4),
        pro_disc_amt decimal(18,4), svc_amt decimal(18,4), qty decimal(18,4), tax_all decimal(18,4),
        tax_takeaway decimal(18,4), any_takeaway boolean, net_rule string,
        tax_deducted decimal(18,4), net_sales decimal(18,4)
    """,
    "payments": f"""
        {_RECEIPT_KEY_SCHEMA}, payment_name string, allocated_amt decimal(18,4),
        receipt_net decimal(18,4)
    """,
    "items": f"""
        {_RECEIPT_KEY_SCHEMA}, item_name string, qty decimal(18,4), disc_amt decimal(18,4),
        disc_name string, order_datetime timestamp_ntz, is_takeaway boolean,
        item_sub_total decimal(18,4), item_share double, item_net double
    """,
}


@dataclass(frozen=True)
class Facts:
    """The three fact tables, with their file listings fixed at read time."""

    receipts: DataFrame
    payments: DataFrame
    items: DataFrame

    def register_views(self) -> None:
        """Register ``daily_store``, ``daily_payment`` and ``daily_item`` as temporary views."""
        warehouse.daily_store(self.receipts).createOrReplaceTempView("daily_store")
        warehouse.daily_payment(self.payments).createOrReplaceTempView("daily_payment")
        warehouse.daily_item(self.items).createOrReplaceTempView("daily_item")

    def summary(self) -> DataFrame:
        """Return the row counts and totals of all three tables per store and day."""
        payments = self.payments.groupBy(*STORE_DAY_KEY).agg(
            F.count("*").alias("payment_rows"),
            sum_money("allocated_amt").alias("allocated_amt"),
        )
        items = self.items.groupBy(*STORE_DAY_KEY).agg(
            F.count("*").alias("item_rows"), F.sum("item_net").alias("item_net")
        )
        return merge_summaries(
            STORE_DAY_KEY, warehouse.daily_store(self.receipts), payments, items
        )


@dataclass(frozen=True)
class FactStore:
    """Fact tables stored under ``root``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> ParquetTable:
        """Return the ``receipts``, ``payments`` or ``items`` table."""
        partition_cols = ("source_database", "business_date")
        return ParquetTable(
            self.spark,
            f"{self.root}/{name}",
            FACT_SCHEMAS[name],
            partition_cols,
            ("store_name",),
        )

    def read(self) -> Facts:
        """Read all fact tables."""
        return Facts(
            *run_concurrently(
                self.spark, *(self.table(name).read for name in FACT_SCHEMAS)
            )
        )

    def build(self, tills: Tills) -> None:
        """Overwrite all fact tables with facts built from ``tills``."""
        self._write(tills, ParquetTable.overwrite)

    def rebuild_days(self, tills: Tills, partitions: Collection[Partition]) -> None:
        """Rebuild the given daily partitions. ``tills`` must contain only these days."""
        self._write(
            tills, partial(ParquetTable.replace_partitions, partitions=partitions)
        )

    def rebuild_store_days(
        self, tills: Tills, store_days: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Upsert facts for ``store_days`` within ``partitions``, leaving other stores unchanged."""
        upsert = partial(
            ParquetTable.upsert,
            keys=STORE_DAY_KEY,
            replaced=store_days,
            touched=partitions,
        )
        with passing_stage(self.spark) as stage:
            filtered_tills = tills.narrowed(
                lambda df: stage(filter_by_keys(df, store_days, STORE_DAY_KEY))
            )
            self._write(filtered_tills, upsert)

    def _write(self, tills: Tills, write_fn: Callable[..., None]) -> None:
        """Build and write the fact tables.

        Receipts and items are already partitioned by day, so only payments need repartitioning.
        """
        with passing_stage(self.spark) as stage:
            receipts, items = _build_receipt_and_item_facts(tills, stage)
            facts = {
                "receipts": receipts,
                "payments": warehouse.build_payment_facts(
                    receipts, tills.tenders_by_receipt
                ),
                "items": items,
            }
            writes = (
                partial(write_fn, self.table(name), df, gathered=name != "payments")
                for name, df in facts.items()
            )
            run_concurrently(self.spark, *writes)


def _build_receipt_and_item_facts(
    tills: Tills, stage: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Build receipt and item facts, staging the receipts because payment facts reuse them.

    Lines that may contain duplicates are shuffled with all columns, so both fact types are staged
    in one query to reuse that shuffle. A filter on either would be pushed down to the scan and
    prevent reuse. With deduplicated lines, each fact type shuffles only the columns it needs.
    """
    lines = tills.live_lines_by_day
    receipts = warehouse.receipt_facts(lines, tills.rules)
    if not tills.may_repeat:
        return stage(receipts), warehouse.build_item_facts(lines, tills.rules)
    items = warehouse.build_item_facts(lines, tills.rules, keep_unkeyed=True)
    is_item = F.col("is_item")
    combined_df = stage(
        union_by_name([receipts, items.withColumn("is_item", F.lit(True))])
    )
    return (
        combined_df.filter(is_item.isNull()).select(*receipts.columns),
        drop_null_keys(combined_df.filter(is_item)).select(*items.columns),
    )
