"""Test estimates against exact values and predictions against held-out data."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.insights import categories, forecast
from tallyhouse.plans.insights import queries
from tallyhouse.plans.statements import inline_dependencies
from tests.helpers import assert_equals_sql, create_df, collect_sorted_rows

DAILY_SCHEMA = (
    "source_database string, store_name string, business_date date, receipts bigint"
)
START_DATE = date(2025, 1, 25)


def test_forecast_beats_seasonal_naive_baseline_on_held_out_days(spark, sample_dir):
    backtest_df = queries.store_sales_forecast(spark, sample_dir)
    expected_sql = inline_dependencies("""-- uses: daily_store_sales
        SELECT source_database, store_name, day AS business_date,
               max(if(d.business_date = day, receipts, 0)) AS actual_receipts,
               max(if(d.business_date = day - 7, receipts, 0)) AS baseline_receipts
        FROM (SELECT *, DATE '2025-01-25' + unnest(range(7))::INT AS day FROM daily_store_sales) d
        WHERE store_name IS NOT NULL
        GROUP BY source_database, store_name, day
        HAVING bool_or(d.business_date BETWEEN '2025-01-18' AND '2025-01-24')""")
    assert_equals_sql(
        backtest_df.drop("predicted_receipts"), sample_dir, expected_sql, min_rows=100
    )
    model_error, baseline_error = (
        F.sum(F.abs(F.col(name) - F.col("actual_receipts")))
        for name in ("predicted_receipts", "baseline_receipts")
    )
    assert backtest_df.agg(model_error / baseline_error).first()[0] <= 0.95


def test_forecast_does_not_leak_future_data(spark):
    history = [
        ("alpha", "steady", START_DATE - timedelta(days=n), 10) for n in range(1, 90)
    ]
    history += [
        ("alpha", "new", date(2025, 1, 24), 4),
        ("alpha", "closed", date(2025, 1, 17), 9),
    ]
    future = [
        ("alpha", store, START_DATE, 1000) for store in ("steady", "closed", "unborn")
    ]
    without_future, with_future = (
        collect_sorted_rows(
            forecast.forecast_week(create_df(spark, DAILY_SCHEMA, rows), START_DATE)
        )
        for rows in (history, history + future)
    )
    assert [row[:3] for row in without_future] == [row[:3] for row in with_future]
    assert [row[3] for row in without_future] == pytest.approx(
        [row[3] for row in with_future]
    )
    assert [row[1] for row in without_future] == ["new"] * 7 + ["steady"] * 7
    assert all(
        math.isclose(row[3], {"new": 4, "steady": 10}[row[1]]) for row in without_future
    )


def test_history_over_a_year_old_affects_weekly_seasonality_but_barely_affects_level(
    spark,
):
    def get_receipt_count(age):
        return 100 if age > 400 and age % 7 == 0 else 10

    history = [
        ("alpha", "old", START_DATE - timedelta(days=age), get_receipt_count(age))
        for age in range(1, 800)
    ]
    forecast_rows = collect_sorted_rows(
        forecast.forecast_week(create_df(spark, DAILY_SCHEMA, history), START_DATE)
    )
    peak, *off_peak = (prediction for *_, prediction in forecast_rows)
    assert peak > 4 * max(off_peak)
    assert peak + sum(off_peak) == pytest.approx(70, rel=0.1)


def test_predicts_correct_category_for_most_labeled_items(spark, sample_dir):
    predictions = collect_sorted_rows(
        queries.item_category_prediction(spark, sample_dir)
    )
    labeled = [(label, prediction) for _, label, prediction in predictions if label]
    assert {prediction for *_, prediction in predictions} <= {
        label for label, _ in labeled
    }
    assert (
        sum(label == prediction for label, prediction in labeled)
        >= 0.7 * len(labeled)
        > 100
    )


def predicted(spark, category_by_item):
    df = create_df(
        spark, "item_name string, known_category string", category_by_item.items()
    )
    return dict(
        collect_sorted_rows(
            categories.predict_categories(df), "item_name", "predicted_category"
        )
    )


@pytest.mark.parametrize("own_category", [None, "DRINKS", "SOUPS", "ONLY MINE"])
def test_item_label_does_not_leak_into_its_prediction(spark, own_category):
    other_items = {"PLUM TEA": "DRINKS", "LIME TEA": "DRINKS", "BEEF SOUP": "SOUPS"}
    for name, expected in {"FISH SOUP": "SOUPS", "MYSTERY": "DRINKS"}.items():
        assert predicted(spark, {**other_items, name: own_category})[name] == expected


def test_returns_no_predictions_without_labeled_items(spark):
    assert predicted(spark, {"PLUM TEA": None}) == {}
