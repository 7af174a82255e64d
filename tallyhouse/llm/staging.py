"""Staging tables for multi-step jobs in which each step may shuffle as much data as the corpus."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.sources.workspace import stage

STAGING_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize(
    df: DataFrame, write_fn: Callable[[DataFrame], DataFrame] = stage
) -> DataFrame:
    """Write a DataFrame to the cluster's shared storage and return the stored copy.

    The upstream shuffle files are never needed again, even after an executor is lost, so Spark
    cleans them up immediately instead of waiting for garbage collection.
    """
    conf = df.sparkSession.conf
    previous_conf = {key: conf.get(key) for key in STAGING_WRITE_CONF}
    try:
        for key, value in STAGING_WRITE_CONF.items():
            conf.set(key, value)
        return write_fn(df)
    finally:
        for key, value in previous_conf.items():
            conf.set(key, value)
