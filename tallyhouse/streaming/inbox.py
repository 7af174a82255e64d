"""Streaming readers for input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.schemas import INPUT_SCHEMAS


def read_inbox(
    spark: SparkSession, directory: str, name: str, **options: object
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema.

    ``options`` are passed to the file source, e.g. ``maxBytesPerTrigger`` to cap micro-batch size.
    """
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .options(**options)
        .parquet(directory)
    )
