"""Column expressions for monetary amounts and ratios.

Amounts are summed exactly, so totals do not depend on row order. Shares are doubles,
and always use these exact totals as the denominator.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_full_match, trimmed

MONEY_TYPE = "decimal(18,4)"
MONEY_SCALE_FACTOR = 10_000
UNSIGNED_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]*)?|\.[0-9]+"


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.nvl(number, F.lit(0))


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Sum amounts exactly, optionally filtered by ``where``. Return 0 if there are none.

    Amounts are summed as longs in units of 1/10,000. A decimal sum exceeds 18 digits of precision,
    so Spark would switch to big integers, making each addition about three times as expensive.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    scaled_amount = (amount * MONEY_SCALE_FACTOR).cast("long")
    total = null_to_zero(
        F.sum(scaled_amount if where is None else F.when(where, scaled_amount))
    )
    return (total * (1 / Decimal(MONEY_SCALE_FACTOR))).cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if the denominator is 0."""
    return F.when(
        denominator != 0, numerator.cast("double") / denominator.cast("double")
    ).otherwise(0.0)


def percentage(value: Column, total: Column) -> Column:
    """Return ``value`` as a percentage of ``total``, or 0 if the total is not positive."""
    return F.when(
        total > 0, value.cast("double") * 100 / total.cast("double")
    ).otherwise(0.0)


def round_half_even(number: Column, places: int) -> Column:
    """Round to 6 decimal places, then half-even to ``places``, returning a double.

    The first step removes floating-point noise so that ties are detected correctly. Both steps use
    scaled integers, which doubles represent exactly, and avoid allocating a decimal per row.
    """
    millionths = F.rint(number.cast("double") * 1e6)
    return F.rint(millionths / 10.0 ** (6 - places)) / 10.0**places + 0.0


def clipped_total(factor: Column, positive_sum: Column, negative_sum: Column) -> Column:
    """Compute the sum of ``max(factor * x, 0)`` from the sums of positive and negative ``x``.

    This lets a regular aggregation total allocations that are clipped at 0 per row,
    before the factor is known.
    """
    return F.abs(
        factor * F.when(factor > 0, positive_sum).otherwise(negative_sum).cast("double")
    )


def plain_decimal(text: Column | str) -> Column:
    """Parse trimmed text like ``-2.5`` as a double; exponents, units and other text yield null."""
    text = trimmed(text)
    return F.when(
        is_full_match(text, f"[+-]?(?:{UNSIGNED_DECIMAL_PATTERN})"),
        text.try_cast("double"),
    )
