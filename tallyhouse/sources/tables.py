"""Partitioned Parquet tables with write patterns for idempotent jobs.

Tables are plain Hive-partitioned Parquet that any engine can read. Concurrent writers are not
supported. Only partition values, never data rows, are collected to the driver.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from tallyhouse.functions.conditions import all_of, any_of
from tallyhouse.operators.keyed import (
    filter_by_keys,
    union_by_name,
    range_partitioned_anti_join,
)
from tallyhouse.sources.workspace import (
    list_entry_names,
    exists,
    literal_path,
    list_scanned_files,
)

# Partition column values, in ``partition_by`` order.
Partition = tuple

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark percent-encodes in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""")
_PARTITION_PARSERS = {
    StringType(): str,
    IntegerType(): int,
    DateType(): date.fromisoformat,
}


@dataclass(frozen=True)
class ParquetTable:
    """A table at ``path``, partitioned by the string, int or date columns in ``partition_by``.

    Directory names do not distinguish empty strings from nulls, so string partition columns read
    both as empty. Files are sorted by ``cluster_by``, which enables data skipping on those columns
    without partitioning by them.

    Writes rebalance by the partition columns to avoid small files. Pass ``gathered=True`` to skip
    that shuffle when rows are already colocated, with only a few table partitions per task.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]
    cluster_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        prefix = f"{self.partition_by[0]}="
        return any(
            name.startswith(prefix) for name in list_entry_names(self.spark, self.path)
        )

    def was_interrupted(self) -> bool:
        """Return whether the last write was killed and may be only partially committed."""
        return "_temporary" in list_entry_names(self.spark, self.path)

    def partitions(self) -> set[Partition]:
        """List existing partitions without opening files, so corrupt files cause no errors."""
        return set(self._folders())

    def files(self) -> DataFrame:
        """Return the ``uri`` and partition values of each data file without opening it."""

        def extract_partition_value(name: str) -> Column:
            encoded = F.regexp_extract("uri", f".*/{name}(?:=|%3D)([^/]*)/", 1)
            text = F.nullif(
                _percent_decode(_percent_decode(encoded)), F.lit(NULL_PARTITION_VALUE)
            )
            return text.cast(self._fields[name].dataType).alias(name)

        files_df = list_scanned_files(self.read()).select(
            "uri", *map(extract_partition_value, self.partition_by)
        )
        return self._with_plain_keys(files_df)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        keys_df = self._with_plain_keys(df.select(*self.partition_by))
        return {tuple(row) for row in keys_df.distinct().collect()}

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that matches rows in the given partitions."""
        *prefix_cols, last_col = map(F.col, self.partition_by)
        values_by_prefix = defaultdict(set)
        for partition in partitions:
            values_by_prefix[partition[:-1]].add(partition[-1])
        return any_of(
            all_of(
                column.eqNullSafe(value) for column, value in zip(prefix_cols, prefix)
            )
            & (
                last_col.isin(*values - {None})
                | (last_col.isNull() & F.lit(None in values))
            )
            for prefix, values in values_by_prefix.items()
        )

    def read(
        self, partitions: Collection[Partition] | None = None, **options: object
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others.

        A missing table reads as empty. ``options`` are passed to Spark's Parquet reader.
        """
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = list(self._folders(partitions).values())
        if not paths:
            return self._no_rows()
        return self._with_plain_keys(
            self._scan(paths, **options).select(*self._fields.names)
        )

    def not_stored(self, df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Deduplicate ``df`` on ``keys`` (default: all columns) and drop keys already in the table.

        Comparison is null-safe, and only partitions present in ``df`` are read. A single range
        shuffle in the table's sort order finds both duplicates and existing rows. If the keys
        include the partition columns, the result can be written with ``gathered=True``.
        """
        keys = list(keys or self._fields.names)
        leading_cols = [
            name for name in (*self.partition_by, *self.cluster_by) if name in keys
        ]
        range_cols = list(dict.fromkeys([*leading_cols, *keys]))
        combined_df = df.withColumn("_is_new", F.lit(True))
        if self.exists():
            existing_df = self._stored_near(df, keys).select(
                *keys, F.lit(False).alias("_is_new")
            )
            combined_df = union_by_name([combined_df, existing_df])
        row_number = F.row_number().over(
            Window.partitionBy(*range_cols).orderBy("_is_new")
        )
        return (
            combined_df.repartitionByRange(*range_cols)
            .withColumn("_is_due", F.col("_is_new") & (row_number == 1))
            .filter("_is_due")
            .select(*keys, *df.drop(*keys).columns)
        )

    def append(self, df: DataFrame, gathered: bool = False) -> None:
        """Append ``df`` to the table as new files."""
        self._write(df, "append", gathered)

    def append_new(self, df: DataFrame, keys: Sequence[str] | None = None) -> None:
        """Append rows that are not already in the table; see :meth:`not_stored`.

        Existing files are never rewritten, so an interrupted job loses no data and a rerun appends
        only the missing rows.
        """
        self.append(
            self.not_stored(df, keys), not keys or set(self.partition_by) <= set(keys)
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``.

        Spark commits partitions only after all rows are written, so a job that fails before the
        commit leaves the existing partitions intact.
        """
        paths = self._folders(partitions)
        old_files = {
            partition: self._some_file(path) for partition, path in paths.items()
        }
        self._write(df, "overwrite" if self.exists() else "append", gathered)
        # Dynamic overwrite skips partitions that receive no rows, leaving their old files behind.
        for partition, path in paths.items():
            if old_files[partition] in list_entry_names(self.spark, path):
                self._overwrite_with_no_rows(partition)

    def overwrite(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace_partitions(df, self.partitions(), gathered)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        replaced: DataFrame | None = None,
        touched: Collection[Partition] | None = None,
        gathered: bool = False,
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching ``keys`` (null-safe).

        Pass ``replaced`` with all keys to delete when some have no replacement rows in ``df``.
        Only partitions with deletes or inserts are rewritten. If these are known, pass them as
        ``touched`` to avoid reading other partitions.
        """
        if not self.exists():
            self.append(df, gathered)
            return
        delete_keys_df = (df if replaced is None else replaced).select(*keys).distinct()
        has_partition_keys = set(self.partition_by) <= set(keys)
        if touched is None and has_partition_keys:
            touched = self.partitions_of(delete_keys_df)
        elif touched is None:
            matched_df = filter_by_keys(self.read(), delete_keys_df, keys)
            touched = self.partitions_of(matched_df) | self.partitions_of(df)
        gathered = gathered and has_partition_keys
        if gathered:
            range_cols = list(dict.fromkeys([*self.partition_by, *keys]))
            unchanged_df = range_partitioned_anti_join(
                self.read(touched), delete_keys_df, range_cols
            )
        else:
            unchanged_df = filter_by_keys(
                self.read(touched), delete_keys_df, keys, "left_anti"
            )
        self.replace_partitions(
            unchanged_df.unionByName(df.select(*unchanged_df.columns)),
            touched,
            gathered,
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _stored_near(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read existing rows that could match ``df``, pruning by partition and timestamp range."""
        ts_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz" and name in keys
        ]
        range_aggs = (
            F.array(F.min(name), F.max(name)).cast("array<string>") for name in ts_cols
        )
        partitions_agg = F.collect_set(F.struct(*self.partition_by))
        partitions, *ts_ranges = (
            self._with_plain_keys(df).agg(partitions_agg, *range_aggs).first()
        )
        in_range = all_of(
            F.isnull(name)
            | F.col(name).between(*(F.lit(ts).cast("timestamp_ntz") for ts in bounds))
            for name, bounds in zip(ts_cols, ts_ranges)
        )
        return self.read({tuple(partition) for partition in partitions}).filter(
            in_range
        )

    def _folders(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, str]:
        if partitions is not None:
            candidate_paths = {
                partition: self._folder_of(partition) for partition in partitions
            }
            return {
                key: path
                for key, path in candidate_paths.items()
                if exists(self.spark, path)
            }
        paths = {(): self.path}
        for column in self.partition_by:
            paths = {
                (
                    *prefix,
                    _parse_partition_dir(name, self._fields[column]),
                ): f"{parent}/{name}"
                for prefix, parent in paths.items()
                for name in list_entry_names(self.spark, parent)
                if name.startswith(f"{column}=")
            }
        return paths

    def _folder_of(self, partition: Partition) -> str:
        return "/".join(
            [self.path, *map(_format_partition_dir, self.partition_by, partition)]
        )

    def _some_file(self, directory: str) -> str | None:
        names = list_entry_names(self.spark, directory)
        return next((name for name in names if not name.startswith(("_", "."))), None)

    def _scan(self, paths: Sequence[str], **options: object) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, **options
        )
        return reader.parquet(*map(literal_path, paths))

    def _no_rows(self) -> DataFrame:
        null_struct = F.lit(None).cast(f"struct<{self.schema}>").alias("row")
        return self.spark.range(0).select(null_struct).select("row.*").limit(0)

    def _with_plain_keys(self, df: DataFrame) -> DataFrame:
        string_cols = [
            name
            for name in self.partition_by
            if self._fields[name].dataType == StringType()
        ]
        return df.fillna("", string_cols) if string_cols else df

    def _write(self, df: DataFrame, mode: str, gathered: bool) -> None:
        options = {
            "partitionOverwriteMode": "dynamic",
            "compression": self.spark.conf.get(
                "spark.sql.parquet.compression.codec", "zstd"
            ),
            # With the default attempt ID, this job would also commit files left by a killed job.
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31,
        }
        df = df.select(*self._fields.names)
        if not gathered:
            # Rebalancing colocates each partition's rows but splits large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        (
            df.to(self._fields)
            .sortWithinPartitions(*self.partition_by, *self.cluster_by)
            .write.options(**options)
            .parquet(self.path, mode=mode, partitionBy=list(self.partition_by))
        )

    def _overwrite_with_no_rows(self, partition: Partition) -> None:
        view = f"table_{uuid.uuid4().hex}"
        partition_spec = ", ".join(f"{name} = :{name}" for name in self.partition_by)
        self._scan([self.path]).createTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT * FROM {{no_rows}}",
                args=dict(zip(self.partition_by, partition)),
                no_rows=self._no_rows().drop(*self.partition_by),
            )
        finally:
            self.spark.catalog.dropTempView(view)


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded string, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _format_partition_dir(column: str, value: object) -> str:
    """Format a partition directory name; the inverse of :func:`_parse_partition_dir`."""
    text = NULL_PARTITION_VALUE if value is None or value == "" else str(value)
    return f"{column}=" + _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", text
    )


def _parse_partition_dir(name: str, field: StructField) -> object:
    """Parse the partition value from a directory name such as ``source=a%2Fb``."""
    text = unquote(name.partition("=")[2])
    if text == NULL_PARTITION_VALUE:
        return "" if field.dataType == StringType() else None
    return _PARTITION_PARSERS[field.dataType](text)
