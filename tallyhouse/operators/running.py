"""Running aggregates over arbitrarily large partitions.

A window over a whole file or sheet would sort it in a single task. Instead, each window covers one
block of row numbers and is combined with the aggregate of the preceding blocks, which is computed
from one summary row per block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import null_to_zero

BLOCK_ROWS = 16_384


def with_running_max(
    df: DataFrame, output_col: str, value: Column, partition_by: Sequence[str]
) -> DataFrame:
    """Add the running maximum of non-null ``value`` per partition, ordered by ``row_no``."""
    return _with_running_aggregate(
        df, output_col, value, partition_by, F.max, F.greatest
    )


def with_running_sum(
    df: DataFrame, output_col: str, value: Column, partition_by: Sequence[str]
) -> DataFrame:
    """Add the running sum of ``value`` per partition, ordered by ``row_no``."""
    return _with_running_aggregate(
        df,
        output_col,
        value,
        partition_by,
        F.sum,
        lambda a, b: null_to_zero(a) + null_to_zero(b),
    )


def _with_running_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    partition_by: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[str, str], Column],
) -> DataFrame:
    block_key = [*partition_by, "_block"]
    blocked = df.withColumns(
        {"_block": F.expr(f"row_no div {BLOCK_ROWS}"), output_col: value}
    )
    start = Window.unboundedPreceding
    preceding_blocks_window = (
        Window.partitionBy(*partition_by).orderBy("_block").rowsBetween(start, -1)
    )
    block_window = (
        Window.partitionBy(*block_key).orderBy("row_no").rowsBetween(start, 0)
    )
    prefix_aggregates = (
        blocked.groupBy(*block_key)
        .agg(aggregate(output_col).alias(output_col))
        .select(
            *block_key,
            aggregate(output_col).over(preceding_blocks_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        blocked.withColumn(output_col, aggregate(output_col).over(block_window))
        .join(prefix_aggregates, block_key, "left")
        .withColumn(output_col, combine(output_col, "_carried"))
        .drop("_block", "_carried")
    )
