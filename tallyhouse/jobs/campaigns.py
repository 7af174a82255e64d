"""Storage for saved campaigns."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.operators.sales.campaigns import (
    FILTER_FIELDS,
    apply_changes,
    parse_changes,
    with_base_filter,
)
from tallyhouse.operators.sales.filters import SalesFilter
from tallyhouse.sources.schemas import CAMPAIGN_LOG_SCHEMA
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import stage

CAMPAIGN_SCHEMA = """
    campaign_id string, name string, date_from date, date_to date, weekdays array<int>,
    outlets array<string>, brands array<string>, categories array<string>, products array<string>,
    discounts array<string>, promotion_types array<string>, created_at timestamp_ntz,
    last_change_id bigint, bucket int
"""


@dataclass(frozen=True)
class CampaignStore:
    """Campaigns under ``root``, hash-partitioned by id so a batch rewrites only affected buckets.

    The number of buckets must not change for the lifetime of the store.
    """

    spark: SparkSession
    root: str
    buckets: int = 8

    def campaigns(self) -> DataFrame:
        """Return the current campaigns."""
        return self._campaigns.read().drop("bucket")

    def rejected(self) -> DataFrame:
        """Return the rejected changes, each with its ``rejection`` reason."""
        return self._rejected.read()

    def selection(
        self, campaign_id: str, base: SalesFilter = SalesFilter()
    ) -> SalesFilter:
        """Build a report filter from a campaign, falling back to ``base`` for unset fields."""
        campaign_df = self.campaigns().filter(F.col("campaign_id") == campaign_id)
        campaign = with_base_filter(campaign_df, base).first()
        if campaign is None:
            raise KeyError(f"No campaign is saved as {campaign_id!r}")
        return replace(
            base,
            date_from=campaign.date_from,
            date_to=campaign.date_to,
            sources=tuple(campaign.brands),
            **{name: tuple(campaign[name]) for name in FILTER_FIELDS},
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Apply the next change log batch. Reapplying the most recent batch is a no-op."""
        changes_df = stage(parse_changes(batch_df))
        is_valid = F.isnull("rejection")
        run_concurrently(
            self.spark,
            lambda: self._rejected.append_new(
                changes_df.filter(~is_valid), ["change_id"]
            ),
            lambda: self._merge(changes_df.filter(is_valid)),
        )

    def apply_log(self, log_df: DataFrame, num_batches: int = 1) -> None:
        """Apply a full change log in order, batched into equal-width ``change_id`` ranges."""
        min_id, max_id = log_df.agg(F.min("change_id"), F.max("change_id")).first()
        if min_id is None:
            return
        stride = (max_id - min_id) // num_batches + 1
        for start in range(min_id, max_id + 1, stride):
            self.apply(
                log_df.filter(
                    F.col("change_id").between(start, min(start + stride - 1, max_id))
                )
            )

    def _merge(self, changes_df: DataFrame) -> None:
        bucket = F.pmod(F.hash("campaign_id"), F.lit(self.buckets))
        affected_partitions = self._campaigns.partitions_of(
            changes_df.withColumn("bucket", bucket)
        )
        merged_df = apply_changes(changes_df, self._campaigns.read(affected_partitions))
        self._campaigns.replace_partitions(
            merged_df.withColumn("bucket", bucket), affected_partitions
        )

    @property
    def _campaigns(self) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.root}/campaigns", CAMPAIGN_SCHEMA, ("bucket",)
        )

    @property
    def _rejected(self) -> ParquetTable:
        schema = f"{CAMPAIGN_LOG_SCHEMA}, rejection string"
        return ParquetTable(
            self.spark, f"{self.root}/rejected_changes", schema, ("rejection",)
        )
