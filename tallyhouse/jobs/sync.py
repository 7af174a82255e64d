"""Incremental sales sync from the point-of-sale databases to the lake and downstream tables."""

import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_date_range
from tallyhouse.functions.text import file_name, trimmed
from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.jobs.facts import FactStore
from tallyhouse.jobs.lake import LAKE_DAY, Lake, lake_rows
from tallyhouse.jobs.monthly import MonthlyStore, days_of, months_of
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.rules import SALES_RULES, SalesRules
from tallyhouse.sources.inputs import read_till_table
from tallyhouse.sources.schemas import DATE_COLUMNS, RECEIPT_TABLES
from tallyhouse.sources.tables import ParquetTable, Partition
from tallyhouse.sources.workspace import stage

log = logging.getLogger(__name__)

# Takes a point-of-sale table name and returns that table's rows for one source.
SourceReader = Callable[[str], DataFrame]
# Added, modified or deleted lake partitions, keyed by table name.
ChangedPartitions = Mapping[str, set[Partition]]

MAX_ATTEMPTS = 3
VERSION_SCHEMA = (
    "table_name string, source_database string, lake_date date, version bigint"
)


class SyncReport(NamedTuple):
    """The sources that synced successfully, and the last error for each source that failed."""

    succeeded: list[str]
    failed: dict[str, str]


def build_folder_sources(
    spark: SparkSession, data_dir: str, databases: Iterable[str]
) -> dict[str, SourceReader]:
    """Build a reader per source database over the shared point-of-sale tables in ``data_dir``."""

    def read_source(db: str, name: str) -> DataFrame:
        return read_till_table(spark, data_dir, name).filter(
            trimmed("source_database") == db
        )

    return {db: partial(read_source, db) for db in databases}


@dataclass(frozen=True)
class SalesStores:
    """The lake under ``root`` and its downstream fact, monthly and combined stores.

    Each downstream store tracks the lake files it was built from. A run therefore reprocesses only
    changed partitions, whichever job changed them, and an interrupted run is safe to rerun.
    """

    spark: SparkSession
    root: str
    rules: SalesRules = SALES_RULES

    @property
    def lake(self) -> Lake:
        """The lake holding the rows synced so far from every source."""
        return Lake(self.spark, f"{self.root}/lake")

    @property
    def combined(self) -> Lake:
        """A snapshot of the lake as of the last run in which no source failed."""
        return Lake(self.spark, f"{self.root}/combined")

    @property
    def facts(self) -> FactStore:
        """The receipt, payment and item fact tables."""
        return FactStore(self.spark, f"{self.root}/facts")

    @property
    def monthly(self) -> MonthlyStore:
        """The monthly reporting store."""
        return MonthlyStore(self.spark, f"{self.root}/monthly")

    def sync(
        self,
        sources: Mapping[str, SourceReader],
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> SyncReport:
        """Fetch each source's recent rows, or a given date range, and update all stores.

        Each source gets up to three attempts. If all fail, none of its data is written and the
        remaining sources are still synced.
        """
        fetch_tasks = (
            partial(self._fetch, *source, start_date, end_date)
            for source in sources.items()
        )
        results = dict(zip(sources, run_concurrently(self.spark, *fetch_tasks)))
        failed = {
            db: str(result)
            for db, result in results.items()
            if isinstance(result, Exception)
        }
        succeeded = [db for db in sources if db not in failed]
        if not succeeded:
            return SyncReport(succeeded, failed)

        def ingest_table(name: str) -> DataFrame:
            write = (
                self.lake.merge if start_date or end_date else self.lake.complete_sync
            )
            write(name, union_by_name(results[db][name] for db in succeeded))
            by_partition = (
                self.lake.table(name)
                .files()
                .groupBy(F.lit(name).alias("table_name"), *LAKE_DAY)
            )
            return by_partition.agg(
                F.bit_xor(F.xxhash64(file_name("uri"))).alias("version")
            )

        ingest_tasks = (partial(ingest_table, name) for name in DATE_COLUMNS)
        versions = stage(union_by_name(run_concurrently(self.spark, *ingest_tasks)))
        update_tasks = [partial(self._update_sales, versions, succeeded)]
        if not failed:
            update_tasks.append(partial(self._update_combined, versions))
        run_concurrently(self.spark, *update_tasks)
        return SyncReport(succeeded, failed)

    def _fetch(
        self,
        db: str,
        reader: SourceReader,
        start_date: date | None,
        end_date: date | None,
    ) -> dict[str, DataFrame] | Exception:
        """Stage all four tables first, so a source failure cannot cause a partial lake write."""

        def fetch_table(name: str) -> DataFrame:
            df = reader(name).withColumn("source_database", F.lit(db))
            if start_date or end_date:
                in_range = in_date_range(F.col("lake_date"), start_date, end_date)
                return stage(lake_rows(name, df).filter(in_range))
            return stage(self.lake.due_rows(name, df))

        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                return {name: fetch_table(name) for name in DATE_COLUMNS}
            except Exception as error:
                log.warning("Attempt %d to fetch %s failed: %s", attempt, db, error)
                last_error = error
        return last_error

    def _update_sales(self, versions: DataFrame, databases: Collection[str]) -> None:
        with self._catching_up("sales", versions, databases) as changes:
            days = set().union(*(changes[name] for name in RECEIPT_TABLES))
            # Category changes apply retroactively, so rebuild every month of the affected sources.
            dbs_to_rebuild = {db for db, _ in changes["item_master"]}
            months = months_of(days) | {
                month for month in self.monthly.months() if month[0] in dbs_to_rebuild
            }
            monthly_tills = self.lake.tills(days_of(months), self.rules)
            tasks = [partial(self.monthly.build, monthly_tills, months)]
            if days:
                daily_tills = self.lake.tills(days, self.rules)
                tasks.append(partial(self.facts.rebuild_days, daily_tills, days))
            run_concurrently(self.spark, *tasks)

    def _update_combined(self, versions: DataFrame) -> None:
        def copy_partitions(name: str, days: Collection[Partition]) -> None:
            df = self.lake.table(name).read(days)
            self.combined.table(name).replace_partitions(df, days, gathered=True)

        with self._catching_up("combined", versions) as changes:
            tasks = (
                partial(copy_partitions, name, days)
                for name, days in changes.items()
                if days
            )
            run_concurrently(self.spark, *tasks)

    @contextmanager
    def _catching_up(
        self, target: str, versions: DataFrame, databases: Collection[str] | None = None
    ) -> Iterator[ChangedPartitions]:
        """Yield the partitions changed since the target's checkpoint, and update it on success."""
        path = f"{self.root}/built_from/{target}"
        checkpoint = ParquetTable(
            self.spark, path, VERSION_SCHEMA, ("source_database",)
        )
        source_filter = (
            F.lit(True)
            if databases is None
            else F.col("source_database").isin(*databases)
        )
        all_versions = versions.unionByName(checkpoint.read()).filter(source_filter)
        changes = {name: set() for name in DATE_COLUMNS}
        for row in (
            all_versions.groupBy(*all_versions.columns)
            .count()
            .filter("count = 1")
            .collect()
        ):
            changes[row.table_name].add((row.source_database, row.lake_date))
        yield changes
        changed_dbs = {(db,) for days in changes.values() for db, _ in days}
        checkpoint.replace_partitions(
            versions.filter(checkpoint.is_in(changed_dbs)), changed_dbs
        )
