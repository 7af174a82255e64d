"""Joins and per-key deduplication that stay parallel on skewed data."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force the next join to be a sort-merge join. Use when both sides grow with the data.

    By default, Spark estimates each side from its file size, and sales rows and spreadsheet cells
    compress so well that millions of them can fall below the broadcast threshold.
    """
    return df.hint("merge")


def move_columns_to_front(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` to the front, ignoring any that are missing.

    Shuffles compress whole rows, so values that repeat together compress better when adjacent.
    """
    leading_cols = [name for name in columns if name in df.columns]
    return df.select(*leading_cols, *df.drop(*leading_cols).columns)


def splits_any_join(spark: SparkSession) -> bool:
    """Return whether AQE optimizes skewed joins even when that introduces an extra shuffle."""
    config_keys = ("enabled", "skewJoin.enabled", "forceOptimizeSkewedJoin")
    return all(
        spark.conf.get(f"spark.sql.adaptive.{name}").lower() == "true"
        for name in config_keys
    )


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` to a lookup ``table`` with few rows per key.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffles
    and no downstream operator relies on their partitioning. A table aggregated on the join keys
    breaks the first condition, and a later aggregation on them breaks the second. Adding the
    keys' hash as an extra join key restores both.

    Spark may broadcast a ``table`` below the broadcast threshold. Inner joins always shuffle, as
    Spark could otherwise broadcast ``df`` instead. Null keys never match.
    """
    left_types, right_types = (
        [dict(side.dtypes)[key] for key in keys] for side in (df, table)
    )
    if left_types != right_types:
        raise TypeError(
            f"The keys {list(keys)} are {left_types} in the rows but {right_types} in the table"
        )
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, table))
    if how == "inner":
        right = force_shuffle_join(right)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` with a null-safe ``left_semi`` or ``left_anti`` join against ``other``."""
    key = F.struct(*keys).alias("_key")
    return lookup_join(df.select("*", key), other.select(key), ["_key"], how).drop(
        "_key"
    )


def range_partitioned_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the null-safe anti join of ``df`` with ``other``, range-partitioned by ``keys``.

    Unlike a regular join, this keeps adjacent keys in one partition, so neither grouping by the
    keys nor a write partitioned by the first key needs another shuffle. Skewed keys are not split.
    """
    markers = other.select(*keys, F.lit(True).alias("_is_matched"))
    is_matched = F.max("_is_matched").over(Window.partitionBy(*keys))
    combined = (
        union_by_name([df, markers])
        .repartitionByRange(*keys)
        .withColumn("_is_matched", is_matched)
    )
    return combined.filter(F.isnull("_is_matched")).drop("_is_matched")


def with_match_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's keys exist in ``other``."""
    distinct_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, distinct_keys, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def window_by_keys(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys``. Callers must pre-aggregate to bound rows per key.

    Spark sorts by an eight-byte prefix of the first key and compares whole rows on ties. Leading
    with the keys' hash avoids those ties, which a source or a file path would cause on every row.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def nested_window(*levels: Sequence[str]) -> WindowSpec:
    """Return a window like :func:`window_by_keys` over all levels' keys, sorted hierarchically.

    Each level's hash occupies its own bits of the sort prefix. Ties stay rare, but rows that share
    their outer keys end up adjacent, so they compress well in the next shuffle.
    """
    bits = 63 // len(levels)
    hashes = (F.shiftrightunsigned(F.xxhash64(*keys), 64 - bits) for keys in levels)
    prefix = reduce(
        lambda acc, level_hash: F.shiftleft(acc, bits).bitwiseOR(level_hash), hashes
    )
    return Window.partitionBy(prefix, *(key for keys in levels for key in keys))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by``. Nulls rank lowest.

    Unlike a ranking window, this keeps only one row per key and task before the shuffle.
    """
    return _select_one_per_key(df, keys, order_by, F.max_by)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` for each key; see :func:`max_row_per_key`."""
    return _select_one_per_key(df, keys, order_by, F.min_by)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Merge the measures of several summaries by key, using 0 where a summary lacks the key.

    This is a null-safe full outer join, implemented as a single aggregation.
    """
    combined = union_by_name(summaries)
    measures = [
        F.nvl(F.sum(field.name), F.lit(0)).cast(field.dataType).alias(field.name)
        for field in combined.schema
        if field.name not in keys
    ]
    return combined.groupBy(*keys).agg(*measures)


def cross_join_weeks(df: DataFrame, weeks_df: DataFrame, week_col: str) -> DataFrame:
    """Cross join ``df`` with the distinct values of ``week_col`` in ``weeks_df``.

    The weeks are collected into a single array, which grows by at most 53 entries per year.
    """
    weeks = weeks_df.agg(F.collect_set(week_col)).scalar()
    return df.withColumn(week_col, weeks).withColumn(week_col, F.explode(week_col))
