"""Tests that wide rows are shuffled as few times as possible, even in an untuned session."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse import session
from tallyhouse.jobs.facts import FactStore
from tallyhouse.jobs.sync import SalesStores
from tallyhouse.operators.sales.bundle import ReportBundle
from tallyhouse.operators.sales.cleaning import STORE_DAY_KEY
from tallyhouse.operators.sales.detail import with_category
from tallyhouse.plans.catalog import discover_queries
from tallyhouse.sources.inputs import read_table
from tests.helpers import (
    NOON,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    make_pos_row,
    create_sales_views,
    write_tables,
)

TEA = make_pos_row(item_name="Tea", sub_total=10, tender_amt=10)


@pytest.fixture
def untuned(spark):
    """Return a new session with forced skew join optimisation left at Spark's default."""
    new_session = spark.newSession()
    new_session.conf.unset(session.FORCE_SKEW_JOIN_CONF)
    return new_session


@pytest.fixture
def writes(monkeypatch):
    """Record each Parquet write's path, physical plan and whether shuffle cleanup is enabled."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        cleanup_enabled = writer._spark.conf.get(session.SHUFFLE_CLEANUP_CONF) == "true"
        recorded_writes.append((path, get_physical_plan(writer._df), cleanup_enabled))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


def shuffles(plan):
    """Return the partitioning keys of each hash or range shuffle."""
    return re.findall(
        r"Exchange \w+partitioning\((.*), \d+\),", re.sub(r"#\d+L?", "", plan)
    )


def count_shuffles_per_write(writes, table):
    """Return the number of shuffles in each write to a table."""
    return [len(shuffles(plan)) for path, plan, _ in writes if path == table.path]


def test_payment_method_join_reuses_partitioning_from_cleaning(untuned, awkward_dir):
    keys = shuffles(
        get_physical_plan(discover_queries()["sales_detail"](untuned, awkward_dir))
    )
    receipt_keys = [key for key in keys if "sales_no" in key]
    assert receipt_keys == ["source_database, store_name, sales_no, business_date"] * 4


def test_bundle_writes_enable_shuffle_cleanup(spark, writes):
    ReportBundle([create_sales_views(spark, [TEA], [TEA]).feed()])
    assert [cleanup_enabled for *_, cleanup_enabled in writes] == [True, True]


def test_unchanged_and_rebuilt_item_facts_are_each_shuffled_once(
    spark, tmp_path, writes
):
    facts = FactStore(spark, str(tmp_path))
    day = NOON + timedelta(days=1)
    lines = [{**TEA, "store_name": name, "c_date": day} for name in ("Pier", "Quay")]
    facts.build(create_sales_views(spark, lines))
    updated_sales = create_sales_views(spark, [{**lines[0], "sub_total": 25}])
    facts.rebuild_store_days(
        updated_sales,
        updated_sales.lines.select(*STORE_DAY_KEY),
        {("alpha", day.date())},
    )
    *_, plan = (plan for path, plan, _ in writes if path == facts.table("items").path)
    assert plan.count("Exchange rangepartitioning") == 1 and "REBALANCE" not in plan
    assert collect_sorted_rows(facts.read().items, "store_name", "item_net") == [
        ("Pier", 25),
        ("Quay", 10),
    ]


def test_combined_table_is_written_without_shuffle(
    spark, tmp_path, writes, monkeypatch
):
    monkeypatch.setattr(SalesStores, "_update_sales", lambda *_: None)
    stores = SalesStores(spark, str(tmp_path))
    sources = {
        "alpha": lambda name: create_df(
            spark, name, [TEA] if name == "pos_lines" else []
        )
    }
    stores.sync(sources, NOON.date(), NOON.date())
    assert count_shuffles_per_write(writes, stores.combined.table("pos_lines")) == [0]
    assert collect_sorted_rows(stores.combined.tills().lines, "item_name") == [("Tea",)]


@pytest.mark.parametrize(
    "name",
    [
        "campaign_performance",
    ],
)
def test_lines_are_not_shuffled_per_campaign_match_key(untuned, awkward_dir, name):
    keys = shuffles(get_physical_plan(discover_queries()[name](untuned, awkward_dir)))
    assert keys and not [key for key in keys if "hook" in key]


def assert_lines_shuffled_by_receipt_without_buffering(plan):
    """Assert raw lines are first shuffled by receipt, with no map-side aggregate buffering them in memory."""
    *plan_segments, _ = plan.split("/pos_lines.parquet")
    assert plan_segments
    for segment in plan_segments:
        scan_stage = segment[segment.rindex("Exchange ") :]
        assert shuffles(scan_stage) == [
            "source_database, store_name, sales_no, business_date"
        ]
        assert "Aggregate" not in scan_stage


@pytest.mark.parametrize(
    "name",
    [
        "item_net_allocation",
        "daily_store_sales",
        "daily_item_sales",
    ],
)
def test_raw_line_cleaning_uses_receipt_key_shuffle(untuned, awkward_dir, name):
    untuned.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_physical_plan(discover_queries()[name](untuned, awkward_dir))
    assert_lines_shuffled_by_receipt_without_buffering(plan)


def test_facts_are_written_without_extra_shuffle(spark, tmp_path, writes):
    facts = FactStore(spark, str(tmp_path))
    cancelled, unnumbered = ({**TEA, "sales_no": sales_no} for sales_no in ("2", None))
    facts.build(
        create_sales_views(
            spark, [TEA, TEA, cancelled, unnumbered], [], [cancelled, unnumbered]
        )
    )
    counts = [
        count_shuffles_per_write(writes, facts.table(name))
        for name in ("receipts", "items")
    ]
    assert counts == [[0], [0]]
    assert collect_sorted_rows(facts.read().receipts, "sales_no", "net_sales") == [
        (None, 10),
        ("1", 10),
    ]


def test_shuffle_partition_count_scales_with_input_size(
    untuned, awkward_dir, monkeypatch
):
    def get_min_shuffle_partitions():
        plan = get_physical_plan(
            discover_queries()["daily_store_sales"](untuned, awkward_dir)
        )
        return min(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\),", plan)))

    baseline = get_min_shuffle_partitions()
    monkeypatch.setattr(session, "FILE_BYTES_PER_PARTITION", 100)
    assert get_min_shuffle_partitions() > 10 * baseline


def test_explicit_force_skew_join_setting_is_preserved(untuned, awkward_dir):
    untuned.conf.set(session.FORCE_SKEW_JOIN_CONF, False)
    read_table(untuned, awkward_dir, "pos_lines")
    assert untuned.conf.get(session.FORCE_SKEW_JOIN_CONF) == "false"


def test_receipt_and_item_facts_share_one_shuffle_of_raw_lines(
    spark, awkward_dir, tmp_path, monkeypatch
):
    range_shuffles = []
    original_write = DataFrameWriter.parquet

    def record_range_shuffles(writer, path, **options):
        writer._df.collect()
        final_plan, *_ = get_physical_plan(writer._df).split("== Initial Plan ==")
        range_shuffles.extend(re.findall("- Exchange rangepartitioning", final_plan))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_range_shuffles)
    discover_queries()["daily_facts_build"](spark, awkward_dir, str(tmp_path))
    assert len(range_shuffles) == 1


@pytest.fixture
def one_receipt_dir(tmp_path):
    """Return a data directory containing one sales line and its tender."""
    return write_tables(tmp_path, {"pos_lines": [TEA], "pos_tenders": [TEA]})


def test_explicit_partition_size_settings_are_preserved(untuned, one_receipt_dir):
    for conf_key in session.PARTITION_SIZE_SETTINGS:
        untuned.conf.set(conf_key, "100m")
    read_table(untuned, one_receipt_dir, "pos_lines")
    assert set(map(untuned.conf.get, session.PARTITION_SIZE_SETTINGS)) == {"100m"}


@pytest.mark.parametrize(
    "name",
    [
        "item_net_allocation",
        "daily_store_sales",
        "daily_item_sales",
    ],
)
def test_small_partitions_are_not_coalesced_into_large_tasks(
    untuned, one_receipt_dir, name
):
    assert not discover_queries()[name](untuned, one_receipt_dir).isEmpty()
    conf_keys = ("adaptive.advisoryPartitionSizeInBytes", "files.maxPartitionBytes")
    assert [untuned.conf.get(f"spark.sql.{conf_key}") for conf_key in conf_keys] == [
        "16m",
        "32m",
    ]


def test_category_join_spreads_hot_item_key_across_partitions(untuned, one_receipt_dir):
    untuned.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    untuned.conf.set(session.INITIAL_PARTITIONS_CONF, 7)
    read_table(untuned, one_receipt_dir, "pos_lines")
    lines = untuned.range(800_000, numPartitions=8).selectExpr(
        "'alpha' AS source_database",
        "if(id = 0, 'Cake', 'Tea') AS item_name",
        "sha2(string(id), 256) AS sales_no",
    )
    items = create_df(untuned, "item_master", [("alpha", "Tea", "DRINKS")])
    categorised_lines = with_category(lines, items).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    counts = collect_sorted_rows(
        categorised_lines.groupBy("category_code", "task").agg({"sales_no": "count"})
    )
    hot_key_counts = [count for category, _, count in counts if category == "DRINKS"]
    assert sum(hot_key_counts) == 799_999
    assert max(hot_key_counts) <= 300_000


def get_shuffled_columns(df, capsys):
    """Return the ordered input columns of each shuffle, starting with the first shuffle."""
    df.explain("formatted")
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    return [
        names.split(", ")
        for names in re.findall(r"\) Exchange\nInput .*: \[(.*)\]", plan)
    ]


@pytest.mark.parametrize("name", ["item_net_allocation", "daily_item_sales"])
def test_receipt_columns_are_adjacent_in_shuffle_input(
    spark, one_receipt_dir, capsys, name
):
    line_columns, *_ = get_shuffled_columns(
        discover_queries()[name](spark, one_receipt_dir), capsys
    )
    assert line_columns[:5] == [
        "c_date",
        "store_name",
        "uploaded_at",
        "source_database",
        "sales_no",
    ]
    assert set(line_columns) == {
        *read_table(spark, one_receipt_dir, "pos_lines").columns,
        "business_date",
    }
