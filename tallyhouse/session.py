"""SparkSession configuration and tuning for the jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# POS rows are about 20x larger in memory than in Parquet.
FILE_BYTES_PER_PARTITION = 4 << 20

FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark's default partition sizes (64 MB shuffle, 128 MB scan) mean millions of POS rows per task.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
    # By default, a skewed join key (e.g. a best-selling item) stays in one task up to 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_JOIN_CONF: "true",
    # The two-level hash map only helps at low cardinality; we have about one group per receipt.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Capturing the Python call site of every Column triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(
    local_cores: int | None = None, local_memory: str = "4g"
) -> SparkSession.Builder:
    """Return a session builder for local mode if ``local_cores`` is set, else for the cluster.

    These settings do not affect results, so an existing session can be used instead.
    """
    builder = SparkSession.builder.appName("tallyhouse").config(map=SPARK_SETTINGS)
    if local_cores is None:
        return builder
    return builder.master(f"local[{local_cores}]").config(
        map={
            "spark.driver.memory": local_memory,
            "spark.sql.shuffle.partitions": local_cores,
            # On local disk, listing from the driver is faster than launching a task per directory.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": 4096,
        }
    )


def tune_session_for_scan(df: DataFrame) -> DataFrame:
    """Tune the session for a POS table scan and return ``df``. Results are unaffected.

    Scales the initial shuffle partition count to the input size; AQE coalesces small partitions.
    Unless already configured, also limits partition sizes to avoid spills and forces skew join
    optimization, so that receipt-level steps can share one shuffle.
    """
    conf = df.sparkSession.conf
    for key, value in {FORCE_SKEW_JOIN_CONF: True, **PARTITION_SIZE_SETTINGS}.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    file_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    target_partitions = max(shuffle_partitions, file_bytes // FILE_BYTES_PER_PARTITION)
    if target_partitions > get_initial_partitions(df.sparkSession):
        conf.set(INITIAL_PARTITIONS_CONF, target_partitions)
    return df


def get_initial_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(INITIAL_PARTITIONS_CONF, None) or shuffle_partitions)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, instead of waiting for GC."""
    was_enabled = spark.conf.get(SHUFFLE_CLEANUP_CONF).lower() == "true"
    if not was_enabled:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, False)
