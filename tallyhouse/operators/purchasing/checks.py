"""Validate an order form's header fields once its ``outlet_code`` is resolved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import first_match
from tallyhouse.functions.dates import weekday_number
from tallyhouse.functions.text import (
    keep_ascii_alphanumerics,
    null_to_empty,
    trimmed,
    normalize_upper,
)
from tallyhouse.operators.keyed import max_row_per_key, lookup_join
from tallyhouse.operators.purchasing.config import ALL_OUTLETS, get_outlets_with_code

BAD_DATE_STATUSES = ("wrong_day", "unparseable")


def check_delivery_days(sheets: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add ``allowed_days`` (Monday = 0) for the sheet's supplier and outlet, and ``day_status``.

    An outlet-specific schedule overrides the supplier's default, even if it lists no days. The
    status is ``no_date``, ``no_rule``, ``unparseable``, ``wrong_day`` or ``ok``.
    """
    schedule_key = ["supplier_key", "outlet_code"]
    day_names = F.split(null_to_empty("delivery_days"), ",")
    day_numbers = F.array_compact(
        F.transform(day_names, lambda name: weekday_number(trimmed(name)))
    )
    latest_schedules = max_row_per_key(schedules, schedule_key, ["row_id"]).select(
        *schedule_key, F.sort_array(F.array_distinct(day_numbers)).alias("own_days")
    )
    defaults = latest_schedules.filter(F.col("outlet_code") == ALL_OUTLETS).select(
        "supplier_key", F.col("own_days").alias("general_days")
    )
    keyed = sheets.withColumn("supplier_key", normalize_upper("sheet_name"))
    allowed_days = F.coalesce("own_days", "general_days", F.array())
    status = first_match(
        [
            (F.isnull("typed_date"), "no_date"),
            (F.size(allowed_days) == 0, "no_rule"),
            (F.isnull("order_date"), "unparseable"),
            (~F.array_contains(allowed_days, F.weekday("order_date")), "wrong_day"),
        ],
        "ok",
    )
    return lookup_join(
        lookup_join(keyed, latest_schedules, schedule_key), defaults, ["supplier_key"]
    ).select(
        *sheets.columns, allowed_days.alias("allowed_days"), status.alias("day_status")
    )


def check_addresses(sheets: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add the outlet's latest ``listed_address``, and ``address_status``.

    The status is ``no_address``, ``ok`` or ``mismatch``. The comparison ignores case, whitespace
    and punctuation, but does not expand abbreviations.
    """
    addresses = (
        get_outlets_with_code(outlets)
        .groupBy(F.col("code").alias("outlet_code"))
        .agg(F.max_by("address", "row_id").alias("listed_address"))
    )
    actual, expected = (
        keep_ascii_alphanumerics(F.lower(null_to_empty(name)))
        for name in ("form_address", "listed_address")
    )
    status = first_match(
        [
            (null_to_empty("form_address") == "", "no_address"),
            (actual == expected, "ok"),
        ],
        "mismatch",
    )
    return lookup_join(sheets, addresses, ["outlet_code"]).withColumn(
        "address_status", status
    )
