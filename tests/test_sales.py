"""Tests for the sales rules, using receipts small enough to verify by hand."""

import json
from datetime import date, datetime

import pytest

from tallyhouse.operators.sales import campaigns, cleaning, warehouse
from tallyhouse.operators.sales.bundle import DisplayOptions, ReportBundle
from tallyhouse.operators.sales.detail import compute_receipt_totals, with_category
from tallyhouse.operators.sales.filters import SalesFilter, filter_sales
from tallyhouse.rules import SalesRules
from tests.helpers import (
    create_df,
    collect_sorted_rows,
    make_pos_row,
    create_sales_views,
)

BOWL_LINE_ITEM = dict(
    item_name="Bowl",
    sub_total=60,
    disc_amt=6,
    svc_amt=5.4,
    tax_amt=5,
    take_away_item="N",
)
TEA = dict(item_name="Tea", sub_total=40, pro_disc_amt=4, tax_amt=3, take_away_item="Y")


@pytest.mark.parametrize(
    ("source", "warehouse_net", "item_nets", "report_net"),
    [
        ("alpha", 93.4, {"Bowl": 56.04, "Tea": 37.36}, 87.4),
        ("beta", 98.4, {"Bowl": 60.84, "Tea": 37.56}, 92.4),
        ("gamma", 98.4, {"Bowl": 60.84, "Tea": 37.56}, 87.4),
    ],
)
def test_net_sales_follow_source_rules(
    spark, source, warehouse_net, item_nets, report_net
):
    sales = create_sales_views(
        spark,
        [
            make_pos_row(source_database=source, **item)
            for item in (BOWL_LINE_ITEM, TEA)
        ],
    )
    assert collect_sorted_rows(
        warehouse.receipt_facts(sales.live_lines), "net_sales"
    ) == [(warehouse_net,)]
    items = collect_sorted_rows(
        warehouse.build_item_facts(sales.live_lines), "item_name", "item_net"
    )
    assert dict(items) == pytest.approx(item_nets)
    assert collect_sorted_rows(
        compute_receipt_totals(sales.report_lines), "receipt_net"
    ) == [(report_net,)]


def test_source_tax_rule_is_configurable(spark):
    lines = create_sales_views(
        spark, [make_pos_row(**BOWL_LINE_ITEM), make_pos_row(**TEA)]
    ).live_lines
    facts = warehouse.receipt_facts(lines, SalesRules(warehouse_all_tax_sources=()))
    assert collect_sorted_rows(facts, "net_rule", "net_sales") == [
        ("takeaway_tax", 98.4)
    ]


def test_cancellation_applies_at_receipt_or_item_level(spark):
    sales = create_sales_views(
        spark,
        [make_pos_row(**BOWL_LINE_ITEM), make_pos_row(**TEA)],
        cancellations=[make_pos_row(item_name=" Tea")],
    )
    assert sales.live_lines.isEmpty()
    remaining_lines = cleaning.drop_cancelled_items(sales.lines, sales.cancellations)
    assert collect_sorted_rows(remaining_lines, "item_name") == [("Bowl",)]


def test_category_lookup_selects_max_or_latest_value(spark):
    versions = [
        ("alpha", "Tea", "SIDES", None),
        ("alpha", "Tea", "DRINKS", datetime(2024, 5, 1)),
    ]
    sales = create_sales_views(spark, [make_pos_row(**TEA)], items=versions)
    for strategy, category in {"report": "SIDES", "latest": "DRINKS"}.items():
        assert (
            with_category(sales.lines, sales.items, strategy).first().category_code
            == category
        )


@pytest.fixture(scope="module")
def two_receipts(spark):
    """Return lines and tenders for two receipts with the same number that differ in every filterable field."""
    alpha_row = make_pos_row(item_name="Tea", disc_name="Member", payment_name="Visa")
    beta_row = make_pos_row(
        source_database="beta",
        store_name="Park",
        c_date=datetime(2024, 12, 20),
        payment_name="CASH",
    )
    sales = create_sales_views(
        spark,
        [alpha_row, beta_row],
        [alpha_row, beta_row],
        items=[("alpha", "Tea", "Drinks")],
    )
    return sales.categorised_lines, sales.tenders


@pytest.mark.parametrize(
    ("conditions", "store"),
    [
        ({"date_from": date(2025, 1, 2)}, "Quay"),
        ({"date_to": date(2024, 12, 20)}, "Park"),
        ({"sources": ["beta"]}, "Park"),
        ({"outlets": ["Quay", "park"]}, "Quay"),
        ({"months": ["2024-12"]}, "Park"),
        ({"weeks": ["2025-W01"]}, "Quay"),
        ({"weekdays": [4]}, "Park"),
        ({"categories": ["DRINKS"]}, "Quay"),
        ({"products": ["tea"]}, "Quay"),
        ({"discounts": ["MEMBER"]}, "Quay"),
        ({"payments": ["cash"]}, "Park"),
    ],
)
def test_each_condition_filters_lines_and_tenders(two_receipts, conditions, store):
    lines, tenders = filter_sales(*two_receipts, SalesFilter(**conditions))
    assert (
        collect_sorted_rows(lines, "store_name")
        == collect_sorted_rows(tenders, "store_name")
        == [(store,)]
    )


def test_filter_rejects_reversed_date_range():
    with pytest.raises(ValueError, match="after"):
        SalesFilter(date(2025, 1, 2), date(2025, 1, 1))


@pytest.fixture(scope="module")
def ten_day_bundle(spark):
    rows = [
        make_pos_row(
            store_name=store,
            item_name=item,
            sub_total=amount,
            qty=1,
            payment_name="CASH",
        )
        for store, item, amount in [
            ("Quay", "Tea", 100),
            ("Park", "Tea", 300),
            ("Park", "Bun", 80),
        ]
    ]
    sales = create_sales_views(spark, rows, rows)
    sales_filter = SalesFilter().during("month_to_date", as_of=date(2025, 1, 10))
    return ReportBundle([sales.feed()], sales_filter)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, {"Quay": 100, "Park": 300, "alpha All": 400}),
        ({"per_day": True}, {"Quay": 10, "Park": 30, "alpha All": 40}),
        ({"per_outlet": True}, {"Quay": 100, "Park": 300, "alpha All": 200}),
        ({"totals_only": True, "per_day": True, "per_outlet": True}, {"alpha All": 20}),
    ],
)
def test_display_options(ten_day_bundle, options, expected):
    display_options = DisplayOptions(modes=["Period"], search_text="TEA", **options)
    report = ten_day_bundle.report("product", display_options)
    assert dict(collect_sorted_rows(report, "outlet", "gross_sales")) == expected


def test_base_filter_fills_only_unset_campaign_fields(spark):
    payload = json.dumps({"name": "Tea week", "brands": ["alpha"], "products": ["Tea"]})
    change_log = create_df(
        spark, "campaign_log", [(1, "c", "save", datetime(2025, 1, 1), payload)]
    )
    base_filter = SalesFilter(
        date_to=date(2025, 1, 5), outlets=["Quay"], products=["Bowl"]
    )
    result = campaigns.with_base_filter(
        campaigns.apply_changes(campaigns.parse_changes(change_log)), base_filter
    )
    assert collect_sorted_rows(
        result, "date_from", "date_to", "outlets", "products", "brands"
    ) == [(None, date(2025, 1, 5), ["Quay"], ["Tea"], ["alpha"])]
