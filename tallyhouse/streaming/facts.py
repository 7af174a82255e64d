"""Incrementally update the daily fact tables from line, tender and cancellation streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.jobs.facts import FactStore
from tallyhouse.jobs.lake import Lake
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.operators.sales.cleaning import (
    STORE_DAY_KEY,
    trim_text,
    with_business_date,
)
from tallyhouse.rules import SALES_RULES, SalesRules
from tallyhouse.sources.schemas import RECEIPT_TABLES
from tallyhouse.sources.workspace import passing_stage


def maintain_facts(
    lines_df: DataFrame,
    tenders_df: DataFrame,
    cancellations_df: DataFrame,
    lake: Lake,
    facts: FactStore,
    checkpoint: str,
    rules: SalesRules = SALES_RULES,
) -> DataStreamWriter:
    """Merge the three streams into the lake and rebuild facts for each micro-batch's store-days.

    A cancellation retracts a receipt no matter how late it arrives, so days are recomputed rather
    than appended to. The streams run as one query so that the fact tables have a single writer.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with passing_stage(lake.spark) as stage:
            staged_df = stage(batch_df)
            # The tables share the receipt key, so a single scan finds all affected store-days.
            dated_df = with_business_date(trim_text(staged_df))
            store_days_df = stage(dated_df.select(*STORE_DAY_KEY).distinct())
            partitions = facts.table("receipts").partitions_of(store_days_df)
            if partitions:
                source_table = F.col("table_name")
                lake.merge_all(
                    {
                        name: staged_df.filter(source_table == name)
                        for name in RECEIPT_TABLES
                    }
                )
                facts.rebuild_store_days(
                    lake.tills(partitions, rules), store_days_df, partitions
                )

    changes_df = union_by_name(
        stream_df.withColumn("table_name", F.lit(name))
        for name, stream_df in zip(
            RECEIPT_TABLES, (lines_df, tenders_df, cancellations_df)
        )
    )
    return changes_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )
