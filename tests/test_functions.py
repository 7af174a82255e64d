from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.numbers import round_half_even, plain_decimal
from tallyhouse.functions.text import WHITE_SPACE, file_ending, file_stem, trimmed
from tallyhouse.operators.sales.cleaning import trim_text
from tallyhouse.operators.sales.periods import (
    get_date_presets,
    explode_periods,
    label_periods,
)
from tests.helpers import create_df, collect_sorted_rows


def assert_column_mapping(spark, data_type, transform, expected):
    df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(df.select("value", transform(F.col("value"))).collect()) == expected


def test_whitespace_matches_unicode_definition(spark):
    characters_df = create_df(
        spark, "value string", [(chr(code),) for code in range(0x3100)]
    )
    whitespace_df = characters_df.filter(F.col("value").rlike(r"\p{IsWhite_Space}"))
    assert [char for (char,) in collect_sorted_rows(whitespace_df)] == sorted(
        WHITE_SPACE
    )


def test_dataframe_and_column_trimming_match_python_strip(spark):
    affixes = ["", "a", "~", "!", "à", "海", "\x1f", *WHITE_SPACE]
    texts = [
        left + middle + right
        for left in affixes
        for right in affixes
        for middle in ("", "x y")
    ]
    df = create_df(spark, "n int, value string", enumerate(texts))
    expected = [(n, text.strip(WHITE_SPACE)) for n, text in enumerate(texts)]
    assert (
        collect_sorted_rows(trim_text(df))
        == collect_sorted_rows(df.select("n", trimmed("value")))
        == expected
    )


@pytest.mark.parametrize("places", [1, 2])
def test_round_half_even_matches_decimal_arithmetic(spark, places):
    decimals = [
        base + Decimal(n) / 1000 for n in range(-2000, 2000) for base in (0, 98_765_432)
    ]
    step = Decimal(10) ** -places
    expected = {
        float(value): float(value.quantize(step, ROUND_HALF_EVEN)) for value in decimals
    }
    assert_column_mapping(
        spark, "double", lambda value: round_half_even(value, places), expected
    )


def test_round_half_even_detects_ties_despite_floating_point_error(spark):
    expected = {0.2500000001: 0.2, 0.3499999999: 0.4, 0.250001: 0.3}
    assert_column_mapping(
        spark, "double", lambda value: round_half_even(value, 1), expected
    )


def test_plain_decimal_returns_null_for_invalid_input(spark):
    invalid_cases = dict.fromkeys(["1e3", "NaN", "2 kg", "1d", "-", ".", "１"])
    assert_column_mapping(
        spark,
        "string",
        plain_decimal,
        {" -2.5\n": -2.5, "+4.": 4.0, ".5": 0.5, **invalid_cases},
    )


def test_file_names_split_at_the_last_dot(spark):
    assert_column_mapping(
        spark, "string", file_stem, {"a.b.xlsx": "a.b", "plain": "plain"}
    )
    assert_column_mapping(
        spark, "string", file_ending, {"a.b.XLS": ".XLS", "plain": ""}
    )


def test_parse_day_month_infers_year_across_year_boundary(spark):
    expected = {
        "31-dec": date(2024, 12, 31),
        "02-JAN": date(2025, 1, 2),
        **dict.fromkeys(["32-Dec", "2-Foo", "2-Jan-2025"]),
    }
    monday = F.lit(date(2024, 12, 30))
    assert_column_mapping(
        spark, "string", lambda text: dates.parse_day_month(text, monday), expected
    )


def test_excel_serial_dates_are_floored_to_whole_days(spark):
    assert_column_mapping(
        spark,
        "double",
        dates.serial_date,
        {45658.9: date(2025, 1, 1), 0.5: None, 1e30: None},
    )
    assert_column_mapping(
        spark, "double", dates.serial_weekday, {45658.9: 2, 0.0: 5, -0.5: 4}
    )


def test_weekly_period_label_uses_iso_week_year(spark):
    df = create_df(spark, "business_date date", [(date(2024, 12, 30),)])
    assert dict(
        collect_sorted_rows(label_periods(explode_periods(df)), "period_mode", "period")
    ) == {
        "Daily": "2024-12-30",
        "Weekly": "2025-W01 (30/12~5/1)",
        "Monthly": "2024-12",
        "Period": "Selected Period",
    }


def test_rejects_unknown_period_mode(spark):
    with pytest.raises(ValueError, match="Yearly"):
        explode_periods(create_df(spark, "business_date date", []), ["Yearly"])


@pytest.mark.parametrize(
    ("as_of", "preset", "first", "last"),
    [
        (date(2024, 1, 5), "since_friday", date(2023, 12, 29), date(2024, 1, 5)),
        (date(2024, 1, 6), "since_friday", date(2024, 1, 5), date(2024, 1, 6)),
        (date(2024, 3, 31), "last_month", date(2024, 2, 1), date(2024, 2, 29)),
        (date(2024, 12, 31), "this_month", date(2024, 12, 1), date(2024, 12, 31)),
        (date(2024, 12, 29), "next_week", date(2024, 12, 30), date(2025, 1, 5)),
    ],
)
def test_date_presets(as_of, preset, first, last):
    assert get_date_presets(as_of)[preset] == (first, last)
