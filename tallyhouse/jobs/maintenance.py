"""Lake maintenance: quarantine corrupt files and compact small files.

Day partitions are always overwritten in full, and their new rows are written to a backup table
first. If a run fails during the overwrite, the next run restores the partitions from that backup.
"""

import logging
import uuid
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import any_of
from tallyhouse.jobs.lake import LAKE_DAY, Lake, lake_rows
from tallyhouse.operators.keyed import lookup_join, union_by_name
from tallyhouse.sources.tables import ParquetTable, Partition
from tallyhouse.sources.workspace import copy_file, stage

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000
_SKIP_CORRUPT_OPTIONS = {
    "ignoreCorruptFiles": True,
    "parquet.page.verify-checksum.enabled": True,
}


def maintain_lake(
    lake: Lake, sources: Mapping[str, DataFrame], rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Repair and compact each table in ``sources``, and return a maintenance report.

    Corrupt files are copied to ``quarantine`` and their partitions are reloaded from the source.
    Other partitions are compacted only if they have more files than their row count requires. The
    report has one row per table and day partition, with ``files_before`` and ``files_quarantined``.
    """
    return union_by_name(
        _maintain_table(lake, name, source_df, rows_per_file).withColumn(
            "table_name", F.lit(name)
        )
        for name, source_df in sources.items()
    )


def inspect_files(table: ParquetTable) -> DataFrame:
    """List a table's files with their row count (``rows``) and an ``is_damaged`` flag.

    A file is valid if its decoded row count matches its footer. Empty files are never written.
    """
    df = table.read(**_SKIP_CORRUPT_OPTIONS)
    by_file = df.withColumn("uri", F.input_file_name()).groupBy("uri")
    footer_counts = by_file.agg(F.count("*").alias("rows"))
    force_decode = F.bit_xor(F.xxhash64(*df.columns)).isNotNull()
    decoded_counts = by_file.agg(F.when(force_decode, F.count("*")).alias("decoded"))
    stats_df = (
        table.files()
        .join(footer_counts, "uri", "left")
        .join(decoded_counts, "uri", "left")
    )
    return stats_df.withColumn(
        "is_damaged", F.expr("(rows = decoded) IS NOT TRUE")
    ).drop("decoded")


def _maintain_table(
    lake: Lake, name: str, source_df: DataFrame, rows_per_file: int
) -> DataFrame:
    table = lake.table(name)
    backup = _get_backup_table(lake, name)
    files_df = stage(inspect_files(table))
    stats_df = files_df.groupBy(*LAKE_DAY).agg(
        F.count("*").alias("files_before"),
        F.count_if("is_damaged").alias("files_quarantined"),
        F.ceil(F.sum("rows") / rows_per_file).alias("files_needed"),
    )
    corrupt = table.partitions_of(stats_df.filter("files_quarantined > 0"))
    fragmented = table.partitions_of(stats_df.filter("files_before > files_needed"))
    to_rewrite = corrupt | fragmented | table.partitions_of(backup.read())
    if to_rewrite:
        _quarantine_files(lake, name, files_df.filter("is_damaged"))
        reloaded_df = lake_rows(name, source_df).filter(
            _build_date_filter(corrupt) & table.is_in(corrupt)
        )
        df = table.read(to_rewrite - corrupt).unionByName(reloaded_df)
        backup.append(df.withColumn("copy_of", F.lit(name)), gathered=True)
        _overwrite_day_partitions(
            lake.writable(name),
            backup.read().drop("copy_of"),
            to_rewrite,
            rows_per_file,
        )
        backup.overwrite(backup.read().limit(0))
    return stats_df.drop("files_needed")


def _get_backup_table(lake: Lake, name: str) -> ParquetTable:
    schema = f"{lake.table(name).schema}, copy_of string"
    return ParquetTable(
        lake.spark, f"{lake.root}/maintenance/{name}", schema, ("copy_of",)
    )


def _build_date_filter(partitions: Collection[Partition]) -> Column:
    """Match the partition dates with ranges, which push down to the source, unlike an IN list."""
    date_col = F.col("lake_date")
    dates = {date for _, date in partitions}
    return any_of(
        date_col.between(date, date) if date else date_col.isNull() for date in dates
    )


def _quarantine_files(lake: Lake, name: str, files_df: DataFrame) -> None:
    """Copy each file to a quarantine directory unique to this run, keeping its partition path."""
    quarantine_dir = f"{lake.root}/quarantine/{name}/{uuid.uuid4().hex}"
    for (uri,) in files_df.select("uri").toLocalIterator():
        path = unquote(uri)
        copy_file(
            lake.spark,
            path,
            "/".join([quarantine_dir, *path.split("/")[-len(LAKE_DAY) - 1 :]]),
        )
        log.warning("%s is unreadable, and is kept in %s", path, quarantine_dir)


def _overwrite_day_partitions(
    table: ParquetTable,
    df: DataFrame,
    partitions: Collection[Partition],
    rows_per_file: int,
) -> None:
    """Overwrite partitions, bucketing by row hash so one shuffle sizes files and deduplicates."""
    keyed_df = df.withColumn("day", F.struct(*LAKE_DAY))
    row_hash = F.xxhash64(*df.columns)
    num_files = F.ceil(F.count_distinct(row_hash) / rows_per_file)
    # Safe to broadcast: there is only one row per source and date.
    file_counts = F.broadcast(
        stage(keyed_df.groupBy("day").agg(num_files.alias("files")))
    )
    file_no = F.pmod(row_hash, F.col("files")).alias("file_no")
    bucketed_df = lookup_join(keyed_df, file_counts, ["day"]).select(
        *df.columns, file_no
    )
    deduplicated_df = bucketed_df.repartition(*LAKE_DAY, "file_no").distinct()
    table.replace_partitions(deduplicated_df, partitions, gathered=True)
