"""Tests for facts, monthly detail, exports and campaigns across repeated runs."""

import csv
import json
from datetime import date, datetime

import pytest

from tallyhouse.jobs.campaigns import CampaignStore
from tallyhouse.jobs.facts import FactStore
from tallyhouse.operators.sales.bundle import DisplayOptions, ReportBundle
from tallyhouse.operators.sales.cleaning import STORE_DAY_KEY
from tallyhouse.operators.sales.filters import SalesFilter
from tallyhouse.sources.exports import export
from tests.helpers import (
    create_df,
    collect_sorted_rows,
    make_pos_row,
    create_sales_views,
)

NOVEMBER, DECEMBER, JANUARY = (
    make_pos_row(
        c_date=datetime(year, month, 5), sub_total=10, tender_amt=10, item_name="Tea"
    )
    for year, month in [(2024, 11), (2024, 12), (2025, 1)]
)


def test_fact_build_overwrites_previous_build_and_exposes_sql_views(spark, tmp_path):
    facts = FactStore(spark, str(tmp_path))
    facts.build(create_sales_views(spark, [DECEMBER, JANUARY]))
    facts.build(
        create_sales_views(
            spark, [DECEMBER, {**JANUARY, "sub_total": 25}], cancellations=[DECEMBER]
        )
    )
    facts.read().register_views()
    amount_columns = {
        "daily_store": "net_sales",
        "daily_payment": "allocated_amt",
        "daily_item": "item_net",
    }
    for view, amount_column in amount_columns.items():
        result = spark.sql(f"SELECT business_date, {amount_column} FROM {view}")
        assert collect_sorted_rows(result) == [(date(2025, 1, 5), 25)]


def test_rebuild_updates_only_specified_store_days(spark, tmp_path):
    facts = FactStore(spark, str(tmp_path))
    day = JANUARY["c_date"].date()
    lines = [{**JANUARY, "store_name": name} for name in (None, "Pier", "Quay")]
    facts.build(create_sales_views(spark, lines))
    updated_sales = create_sales_views(
        spark, [{**row, "sub_total": 25} for row in lines], cancellations=lines[2:]
    )
    affected_store_days = updated_sales.lines.filter(
        "store_name IS DISTINCT FROM 'Pier'"
    ).select(*STORE_DAY_KEY)
    facts.rebuild_store_days(updated_sales, affected_store_days, {("alpha", day)})
    assert collect_sorted_rows(facts.read().receipts, "store_name", "net_sales") == [
        (None, 25),
        ("Pier", 10),
    ]


EDGE_CASE_NAMES = [
    '6" Roll, hot',
    "Two\nlines",
    "Two\r\nlines",
    "back\\slash",
    "海鮮 Açaí",
]
WHOLE_PERIOD = DisplayOptions(modes=["Period"])


@pytest.fixture(scope="module")
def bundle(spark):
    lines = [
        make_pos_row(item_name=name, disc_name=name, sub_total=10, disc_amt=5 - i)
        for i, name in enumerate(EDGE_CASE_NAMES)
    ]
    tenders = [
        make_pos_row(payment_name="VISA", tender_amt=7),
        make_pos_row(payment_name="AMEX", tender_amt=1),
    ]
    sales = create_sales_views(spark, lines[::-1], tenders)
    return ReportBundle([sales.feed()])


def read_exported_rows(folder, *columns):
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += [
                tuple(row[name] for name in columns) for row in csv.DictReader(file)
            ]
    return rows


def test_export_path_is_not_treated_as_glob(spark, tmp_path):
    assert collect_sorted_rows(
        export(spark.range(1), str(tmp_path / "out [1]"), "{ids}")
    ) == [(0,)]


def make_campaign_change(change_id, campaign_id, operation="save", **fields):
    payload = json.dumps({"name": f"v{change_id}", "brands": ["alpha"], **fields})
    return change_id, campaign_id, operation, datetime(2025, 1, change_id), payload


def test_campaigns_are_upserted_and_deleted_incrementally(spark, tmp_path):
    store = CampaignStore(spark, str(tmp_path))
    store.apply(
        create_df(
            spark,
            "campaign_log",
            [
                make_campaign_change(1, "kept"),
                make_campaign_change(2, "gone"),
                make_campaign_change(3, "back"),
            ],
        )
    )
    second_batch = [
        make_campaign_change(4, "kept"),
        make_campaign_change(5, "kept", date_from="2025-02-01", date_to="2025-01-01"),
        make_campaign_change(6, "gone", "delete"),
        make_campaign_change(7, "back", "delete"),
        make_campaign_change(8, "back"),
        make_campaign_change(9, "never", brands=[]),
    ]
    for _ in range(2):
        store.apply(create_df(spark, "campaign_log", second_batch))
        assert collect_sorted_rows(
            store.campaigns(), "campaign_id", "name", "created_at"
        ) == [
            ("back", "v8", datetime(2025, 1, 8)),
            ("kept", "v4", datetime(2025, 1, 1)),
        ]
        rejected = collect_sorted_rows(store.rejected(), "change_id", "rejection")
        assert rejected == [(5, "reversed_dates"), (9, "no_brand")]


def test_saved_campaign_converts_to_sales_filter(spark, tmp_path):
    store = CampaignStore(spark, str(tmp_path))
    change = make_campaign_change(
        1, "members", date_to="2025-01-31", discounts=["Member"]
    )
    store.apply(create_df(spark, "campaign_log", [change]))
    sales_filter = store.selection(
        "members", SalesFilter(discounts=("Staff",), payments=("VISA",))
    )
    assert sales_filter == SalesFilter(
        date_to=date(2025, 1, 31),
        sources=("alpha",),
        discounts=("Member",),
        payments=("VISA",),
    )
    assert sales_filter.promotion_grouping == "discount"
    with pytest.raises(KeyError, match="nobody"):
        store.selection("nobody")
