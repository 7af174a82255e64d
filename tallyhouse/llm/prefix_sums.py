"""Compute prefix sums over groups of any size, without sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.llm.staging import materialize


def with_prefix_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``sums``, sorted by ``order``, grouped by ``within``.

    Rows are range-partitioned into roughly equal sizes regardless of group skew, then materialized
    so that every consumer sees the same boundaries. A window runs over each group's rows within a
    partition, and the totals of earlier partitions are joined in from one aggregate row per group
    and partition. Null keys form their own group.
    """
    partitioned = df.repartitionByRange(*within, *order)
    block_key = F.struct(F.spark_partition_id().alias("range"), *within)
    blocks = materialize(partitioned.withColumn("_block", block_key))

    def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))

    group_window = Window.partitionBy(*(f"_block.{name}" for name in within)).orderBy(
        "_block.range"
    )
    block_window = Window.partitionBy("_block").orderBy(*order)
    carry = F.struct(*(sum_preceding(name, group_window).alias(name) for name in sums))
    block_offsets = (
        blocks.groupBy("_block")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select("_block", carry.alias("_carry"))
    )
    return (
        blocks.withColumns(
            {name: sum_preceding(value, block_window) for name, value in sums.items()}
        )
        .join(block_offsets, "_block")
        .withColumns({name: F.col(name) + F.col("_carry")[name] for name in sums})
        .drop("_block", "_carry")
    )
