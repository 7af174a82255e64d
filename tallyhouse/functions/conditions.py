"""Expressions built from lists of rules or cases."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching ``(condition, value)`` case, or ``default``."""
    case_expr = F.when(F.lit(False), None)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def explode_cases(names: Sequence[str], cases: Iterable[Sequence]) -> Column:
    """Generate one row per case, mapping its literals or columns to the columns in ``names``."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in zip(names, case)))
        for case in cases
    )
    return F.inline(F.array(*structs))


def explode_matches(conditions: Mapping[str, Column]) -> Column:
    """Generate one row with the name of each matching condition, in a single pass over the data."""
    matches = [
        F.when(condition, F.array(F.lit(name)))
        for name, condition in conditions.items()
    ]
    return F.explode(F.concat(*(match.otherwise(F.array()) for match in matches)))
