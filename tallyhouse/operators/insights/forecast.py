"""Daily receipt forecasts per store, modelled as recent level times day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.sales.cleaning import STORE_DAY_KEY

STORE_KEY = ("source_database", "store_name")
DAYS_PER_WEEK = 7
# Half-life of the exponential decay used to estimate the level.
HALF_LIFE_DAYS = 2 * DAYS_PER_WEEK
# A store needs this many receipts on a weekday before its seasonality outweighs the brand prior.
PRIOR_RECEIPTS = 30.0


def forecast_week(daily_sales: DataFrame, start: date) -> DataFrame:
    """Compute ``predicted_receipts`` for the seven days from ``start``, using all earlier days.

    Stores with no sales in the previous week are assumed closed and excluded.
    """
    window = Window.partitionBy(*STORE_KEY)
    receipts = F.col("receipts")
    expected = F.col("expected")
    daily_mean = F.sum(receipts).over(window) / F.sum("open_days").over(window)
    weekday_stats = _aggregate_weekday_history(daily_sales, start).withColumn(
        "expected", daily_mean * F.col("open_days")
    )
    brand_priors = weekday_stats.groupBy("source_database", "days_ahead").agg(
        ((F.sum(receipts) + PRIOR_RECEIPTS) / (F.sum(expected) + PRIOR_RECEIPTS)).alias(
            "usual"
        )
    )
    seasonality = (receipts + PRIOR_RECEIPTS * F.col("usual")) / (
        expected + PRIOR_RECEIPTS
    )
    level = F.sum("recent_receipts").over(window) / F.sum(
        F.col("recency") * seasonality
    ).over(window)
    return lookup_join(
        weekday_stats, brand_priors, ["source_database", "days_ahead"]
    ).select(
        *STORE_KEY,
        F.date_add(F.lit(start), "days_ahead").alias("business_date"),
        (level * seasonality).alias("predicted_receipts"),
    )


def _aggregate_weekday_history(daily_sales: DataFrame, start: date) -> DataFrame:
    """Aggregate sales history into seven rows per active store, one for each day of the week.

    Days without sales count as 0 from the store's first sale onwards. They need no input rows:
    a weekday's open days are a week apart, so their weights form a geometric series.
    """
    age = F.datediff(F.lit(start), "business_date")
    days_ahead = F.col("days_ahead")
    sums = F.struct(
        F.sum("receipts").alias("receipts"),
        F.sum(_decay_weight(age) * F.col("receipts")).alias("recent_receipts"),
    )
    stores = (
        daily_sales.filter((F.col("business_date") < start) & F.isnotnull("store_name"))
        .groupBy(*STORE_KEY, F.pmod(-age, F.lit(DAYS_PER_WEEK)).alias("days_ahead"))
        .agg(
            sums.alias("sums"),
            F.min(age).alias("last_sale"),
            F.max(age).alias("first_sale"),
        )
        .groupBy(*STORE_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("days_ahead", "sums"))).alias(
                "by_weekday"
            ),
            F.min("last_sale").alias("last_sale"),
            F.max("first_sale").alias("first_sale"),
        )
        .filter(F.col("last_sale") <= DAYS_PER_WEEK)
    )
    open_days = F.floor((F.col("first_sale") + days_ahead) / DAYS_PER_WEEK)
    weight_sum = (1 - _decay_weight(DAYS_PER_WEEK * open_days)) / (
        1 - _decay_weight(F.lit(DAYS_PER_WEEK))
    )
    weekday_sums = F.col("by_weekday")[days_ahead]
    return stores.withColumn(
        "days_ahead", F.explode(F.lit(list(range(DAYS_PER_WEEK))))
    ).select(
        *STORE_KEY,
        "days_ahead",
        *(
            null_to_zero(weekday_sums[name]).alias(name)
            for name in ("receipts", "recent_receipts")
        ),
        open_days.alias("open_days"),
        (_decay_weight(DAYS_PER_WEEK - days_ahead) * weight_sum).alias("recency"),
    )


def _decay_weight(age: Column) -> Column:
    return F.pow(0.5, age / HALF_LIFE_DAYS)


def backtest_week(daily_sales: DataFrame, start: date) -> DataFrame:
    """Join the forecast from ``start`` with actuals and a same-day-last-week baseline."""
    actual = daily_sales.select(
        *STORE_DAY_KEY, F.col("receipts").alias("actual_receipts")
    )
    baseline = daily_sales.select(
        *STORE_KEY,
        F.date_add("business_date", DAYS_PER_WEEK).alias("business_date"),
        F.col("receipts").alias("baseline_receipts"),
    )
    in_week = F.col("business_date").between(
        start, start + timedelta(days=DAYS_PER_WEEK - 1)
    )
    return (
        forecast_week(daily_sales, start)
        .join(actual.filter(in_week), list(STORE_DAY_KEY), "left")
        .join(baseline.filter(in_week), list(STORE_DAY_KEY), "left")
        .fillna(0, ["actual_receipts", "baseline_receipts"])
        .select(
            *STORE_DAY_KEY, "actual_receipts", "baseline_receipts", "predicted_receipts"
        )
    )
