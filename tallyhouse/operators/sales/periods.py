"""Report periods, date presets, and transformations shared by all period reports."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import explode_cases
from tallyhouse.functions.dates import start_of_week, month_key, week_key
from tallyhouse.functions.numbers import round_half_even, percentage
from tallyhouse.operators.keyed import window_by_keys

PERIOD_MODES = ("Daily", "Weekly", "Monthly", "Period")
# Until a report is labelled, each period is keyed by its start date, which is cheap to group by.
PERIOD_KEY = ("period_mode", "period")
OUTLET_KEY = ("source_database", "row_level", "outlet")
FRIDAY = 4


def period_start(day: Column | str, mode: str) -> Column:
    """Truncate ``day`` to the start of its period. ``Period`` mode puts all dates in one period."""
    if mode not in PERIOD_MODES:
        raise ValueError(
            f"Unknown period mode {mode!r}; choose from {', '.join(PERIOD_MODES)}"
        )
    if mode == "Daily":
        return F.to_date(day)
    if mode == "Weekly":
        return start_of_week(day)
    return F.trunc(day, "month") if mode == "Monthly" else F.lit(date(1970, 1, 1))


def common_period_start(day: Column | str, modes: Sequence[str]) -> Column:
    """Return the earliest date in the same period as ``day`` for every mode.

    The result can replace ``day`` as a grouping key.
    """
    bounded_modes = [mode for mode in modes if mode != "Period"] or ["Period"]
    starts = [
        period_start(day, mode)
        for mode in (["Daily"] if "Daily" in modes else bounded_modes)
    ]
    return reduce(F.greatest, starts)


def explode_periods(df: DataFrame, modes: Sequence[str] = PERIOD_MODES) -> DataFrame:
    """Explode each row into one row per mode, with the period start for its ``business_date``."""
    starts = ((mode, period_start("business_date", mode)) for mode in modes)
    return df.select("*", explode_cases(PERIOD_KEY, starts))


def label_periods(report: DataFrame) -> DataFrame:
    """Name periods ``2024-12-30``, ``2025-W01 (30/12~5/1)``, ``2024-12`` or ``Selected Period``."""
    mode = F.col("period_mode")
    start = F.col("period")
    monday, sunday = (
        F.date_format(day, "d/M") for day in (start, F.date_add(start, 6))
    )
    week_label = F.concat(
        week_key(start), F.lit(" ("), monday, F.lit("~"), sunday, F.lit(")")
    )
    label = (
        F.when(mode == "Daily", start.cast("string"))
        .when(mode == "Weekly", week_label)
        .when(mode == "Monthly", month_key(start))
        .otherwise("Selected Period")
    )
    return report.withColumn("period", label)


def as_store_rows(df: DataFrame) -> DataFrame:
    """Mark rows as store-level report rows, renaming ``store_name`` to ``outlet``."""
    return df.withColumnRenamed("store_name", "outlet").withColumn(
        "row_level", F.lit("store")
    )


def as_brand_rows(df: DataFrame) -> DataFrame:
    """Mark per-source rows as brand-level report rows, with outlets like ``alpha All``."""
    outlet = F.concat("source_database", F.lit(" All"))
    return df.withColumns({"row_level": F.lit("brand"), "outlet": outlet})


def aggregate_by_brand(stores: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Roll store rows up to brand level by summing ``measures`` within each source.

    Distinct counts are summed too, because receipt numbers are scoped to a store.
    """
    keys = [name for name in stores.columns if name not in (*measures, "store_name")]
    sums = [
        F.sum(name).cast(stores.schema[name].dataType).alias(name) for name in measures
    ]
    return as_brand_rows(stores.groupBy(*keys).agg(*sums))


def with_brand_rows(stores: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Union the store rows with their brand totals from :func:`aggregate_by_brand`."""
    return as_store_rows(stores).unionByName(aggregate_by_brand(stores, measures))


def with_shares(
    df: DataFrame,
    partition_keys: Sequence[str],
    ratios: Mapping[str, str],
    **denominators: Column,
) -> DataFrame:
    """Add each ratio as its measure's percentage of the total per ``partition_keys`` group.

    ``denominators`` overrides the column summed for a ratio's total, which defaults to its measure.
    Intended for aggregated data, where each group has one row per item or discount.
    """
    window = window_by_keys(*partition_keys)
    return df.withColumns(
        {
            name: percentage(
                F.col(measure), F.sum(denominators.get(name, measure)).over(window)
            )
            for name, measure in ratios.items()
        }
    )


def round_report(
    df: DataFrame, amounts: Iterable[str], ratios: Iterable[str]
) -> DataFrame:
    """Round amounts to 1 decimal place and ratios to 2, using half-even rounding."""
    scales = {**dict.fromkeys(amounts, 1), **dict.fromkeys(ratios, 2)}
    return df.withColumns(
        {name: round_half_even(F.col(name), n) for name, n in scales.items()}
    )


def get_date_presets(as_of: date) -> dict[str, tuple[date, date]]:
    """Return the inclusive start and end dates of every preset range, relative to ``as_of``."""
    day = timedelta(days=1)
    monday = as_of - as_of.weekday() * day
    month_start = as_of.replace(day=1)
    next_month_start = (month_start + 31 * day).replace(day=1)
    last_friday = as_of - ((as_of.weekday() - FRIDAY - 1) % 7 + 1) * day
    return {
        "today": (as_of, as_of),
        "yesterday": (as_of - day, as_of - day),
        "last_7_days": (as_of - 6 * day, as_of),
        "last_30_days": (as_of - 29 * day, as_of),
        "this_month": (month_start, next_month_start - day),
        "last_month": ((month_start - day).replace(day=1), month_start - day),
        "this_year": (date(as_of.year, 1, 1), date(as_of.year, 12, 31)),
        "last_year": (date(as_of.year - 1, 1, 1), date(as_of.year - 1, 12, 31)),
        "month_to_date": (month_start, as_of),
        "this_week": (monday, monday + 6 * day),
        "next_week": (monday + 7 * day, monday + 13 * day),
        "since_friday": (last_friday, as_of),
        "saturday_to_sunday": (monday - 2 * day, monday + 6 * day),
    }
