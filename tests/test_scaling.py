"""Tests for query plan properties that determine scalability on large and skewed data."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.sales.cleaning import RECEIPT_KEY
from tallyhouse.operators.sales.filters import SalesFilter
from tallyhouse.operators.sales.tills import Tills
from tallyhouse.plans.catalog import discover_queries
from tallyhouse.sources.schemas import RECEIPT_TABLES
from tallyhouse.sources.workspace import (
    exists,
    passing_stage,
    get_checkpoint_dir,
    stage,
)
from tests.helpers import get_physical_plan, settings

JANUARY_ALPHA_FILTER = SalesFilter(date_from=date(2025, 1, 1), sources=["alpha"])


def get_table_scans(plan, table):
    """Return the location and filters of each scan of a table, asserting there is at least one."""
    scans = re.findall(rf"Location: [^\]]*/{table}\b.*?ReadSchema", plan, re.DOTALL)
    assert scans
    return scans


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(60_000, numPartitions=8).select(
        skewed_key.alias("key"), F.rand(1).alias("value")
    )
    totals = df.groupBy("key").agg(F.sum("value").alias("total")).filter("total > 0.5")
    with settings(
        spark,
        shuffle_partitions=50,
        autoBroadcastJoinThreshold=-1,
        adaptive_forceOptimizeSkewedJoin=False,
        adaptive_advisoryPartitionSizeInBytes="30k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="30k",
    ):
        result = lookup_join(df, totals, ["key"], how).groupBy("key").sum()
        result.collect()
        assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize("splits_any_join", [True, False])
def test_cleaning_uses_skew_join_for_hot_receipt_key(spark, splits_any_join):
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "'alpha' AS source_database",
        "'QUAY' AS store_name",
        "string(if(id % 3 = 0, 0, id)) AS sales_no",
        "timestamp_ntz'2025-01-01 12:00' AS c_date",
        "md5(string(id)) AS item_name",
    )
    tables = {
        "pos_lines": df.union(df.withColumn("sales_no", F.rpad("sales_no", 9, " "))),
        "pos_cancellations": df.filter("sales_no IN ('1', '2')"),
    }
    with settings(
        spark,
        shuffle_partitions=50,
        autoBroadcastJoinThreshold=-1,
        adaptive_forceOptimizeSkewedJoin=splits_any_join,
        adaptive_advisoryPartitionSizeInBytes="100k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="100k",
    ):
        receipts = Tills.from_raw(tables.get).live_lines.groupBy(*RECEIPT_KEY)
        # Spark measures skew in bytes. Without item_name, the repeated keys compress too well to trigger it.
        line_count = F.count_if(F.col("item_name") != "").alias("lines")
        receipt_sizes = receipts.agg(line_count).groupBy("lines").count()
        assert dict(receipt_sizes.collect()) == {10_000: 1, 1: 19_998}
        assert "skew=true" in get_physical_plan(receipt_sizes)


@pytest.mark.parametrize(
    "name",
    [
        "campaign_performance",
        "mail_claim_reconciliation",
        "mail_latest_order_attachments",
        "mail_submission_status",
        "outlet_match_cascade",
        "outlet_match_loose",
        "outlet_match_pattern",
        "supplier_file_match",
        "weekday_order_sheets",
    ],
)
def test_fuzzy_and_range_matches_use_equi_joins_without_python_udfs(
    spark, awkward_dir, name
):
    plan = get_physical_plan(discover_queries()[name](spark, awkward_dir))
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "Python", "InArrow")
        if node in plan
    ]


def test_date_filter_is_pushed_down_to_all_raw_table_scans(spark, awkward_dir):
    with settings(spark, maxMetadataStringLength=10_000):
        plan = get_physical_plan(
            Tills.in_folder(spark, awkward_dir).within(JANUARY_ALPHA_FILTER).detail
        )
    for name in RECEIPT_TABLES:
        assert all(
            "GreaterThanOrEqual(c_date,2025-01-01T00:00)" in scan
            for scan in get_table_scans(plan, name)
        )


def get_shuffle_keys(plan):
    """Return the partitioning columns and expressions of each hash shuffle."""
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\),", re.sub(r"#\d+L?", "", plan)
    )


@pytest.mark.parametrize(
    ("name", "line_scans", "shuffles"),
    [
        ("daily_store_sales", 1, 3),
        ("item_net_allocation", 1, 2),
        ("campaign_performance", 0, 7),
    ],
)
def test_scan_and_shuffle_counts_with_auto_broadcast_disabled(
    spark, awkward_dir, name, line_scans, shuffles
):
    with settings(spark, autoBroadcastJoinThreshold=-1, maxMetadataStringLength=10_000):
        plan = get_physical_plan(discover_queries()[name](spark, awkward_dir))
    assert (plan.count("/pos_lines.parquet"), len(get_shuffle_keys(plan))) == (
        line_scans,
        shuffles,
    )


def test_temporary_staging_files_are_deleted_on_exit(spark):
    with passing_stage(spark) as materialise:
        file, *_ = materialise(spark.range(1)).inputFiles()
        assert exists(spark, file)
    assert not exists(spark, file)


def test_staged_results_are_written_to_checkpoint_dir(spark):
    files = stage(spark.range(1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
