"""Check that each supplier's pack includes every outlet required to order from that supplier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_of, any_of, first_match
from tallyhouse.functions.text import (
    keep_ascii_alphanumerics,
    null_to_empty,
    squeezed_key,
)
from tallyhouse.operators.keyed import lookup_join, cross_join_weeks
from tallyhouse.operators.purchasing import config
from tallyhouse.operators.purchasing.checks import (
    BAD_DATE_STATUSES,
    check_delivery_days,
)
from tallyhouse.operators.purchasing.forms import SHEET_KEY
from tallyhouse.operators.purchasing.outlets import match_exact
from tallyhouse.sources.workspace import stage

SUPPLIER_WEEK_KEY = ("week_start", "supplier")
FLAG_COLUMNS = ("name_mismatch", "bad_date")
CHECKLIST_COLUMNS = (*SUPPLIER_WEEK_KEY, "outlet", *SHEET_KEY, "status", *FLAG_COLUMNS)
# Checklist remarks by row status. Covered rows use FLAG_REMARKS instead.
STATUS_REMARKS = {
    "no_file": "Supplier file not found",
    "missing": "Missing outlet",
    "unidentified": "F5 error",
    "misfiled": "Short name mismatch",
}
FLAG_REMARKS = {
    "bad_date": "Invalid delivery date",
    "name_mismatch": "Short name mismatch",
}


def build_checklist(
    sheets: DataFrame, outlets: DataFrame, settings: DataFrame
) -> DataFrame:
    """Build the checklist for each configured supplier and week from packed sheets with headers.

    A sheet is ``covered`` if its entered name matches an outlet, otherwise ``unidentified``. A
    required outlet with no covered sheet is ``misfiled`` if a sheet filed under its code names
    another outlet, otherwise ``missing``. A supplier without a pack gets a single ``no_file`` row.
    """
    suppliers = config.get_supplier_names(settings)
    validated = stage(_check_sheets(sheets, outlets, settings))
    matched_sheets = validated.filter(F.isnotnull("supplier"))
    supplier_weeks = matched_sheets.select(*SUPPLIER_WEEK_KEY).distinct()
    missing_packs = (
        cross_join_weeks(suppliers, validated, "week_start")
        .join(supplier_weeks, list(SUPPLIER_WEEK_KEY), "left_anti")
        .withColumns({"outlet": F.lit("-"), "status": F.lit("no_file")})
    )
    return (
        matched_sheets.unionByName(
            _find_missing_outlets(supplier_weeks, matched_sheets, settings),
            allowMissingColumns=True,
        )
        .unionByName(missing_packs, allowMissingColumns=True)
        .fillna(False, FLAG_COLUMNS)
        .select(*CHECKLIST_COLUMNS)
    )


def _check_sheets(
    sheets: DataFrame, outlets: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return a checklist row per sheet, with its configured supplier name or null if unmatched."""
    supplier_key = squeezed_key("supplier")
    validated = check_delivery_days(
        match_exact(sheets, outlets), config.get_delivery_schedules(settings)
    )
    is_covered = F.col("match_kind").isin("exact", "retry")
    code = F.col("outlet_code")
    filed_as = F.upper("outlet")
    return lookup_join(
        validated.withColumn("name", supplier_key).drop("supplier"),
        config.get_supplier_names(settings).withColumn("name", supplier_key),
        ["name"],
    ).select(
        *SUPPLIER_WEEK_KEY,
        F.when(is_covered, code).otherwise(F.col("outlet")).alias("outlet"),
        filed_as.alias("filed_as"),
        *SHEET_KEY,
        F.when(is_covered, "covered").otherwise("unidentified").alias("status"),
        (is_covered & (filed_as != code)).alias("name_mismatch"),
        (is_covered & F.col("day_status").isin(*BAD_DATE_STATUSES)).alias("bad_date"),
    )


def _get_required_orders(supplier_weeks: DataFrame, settings: DataFrame) -> DataFrame:
    keyed = supplier_weeks.withColumn("supplier_key", F.upper("supplier"))
    return lookup_join(
        config.get_required_outlets(settings), keyed, ["supplier_key"], "inner"
    ).select(*SUPPLIER_WEEK_KEY, F.col("outlet_code").alias("outlet"))


def _find_missing_outlets(
    supplier_weeks: DataFrame, matched_sheets: DataFrame, settings: DataFrame
) -> DataFrame:
    order_key = [*SUPPLIER_WEEK_KEY, "outlet"]
    coverage = (
        matched_sheets.filter(F.col("status") == "covered")
        .selectExpr(
            *SUPPLIER_WEEK_KEY,
            "stack(2, outlet, true, filed_as, false) AS (outlet, named)",
        )
        .groupBy(*order_key)
        .agg(F.bool_or("named").alias("is_covered"))
    )
    status = F.when(F.isnull("is_covered"), "missing").otherwise("misfiled")
    return (
        _get_required_orders(supplier_weeks, settings)
        .join(coverage, order_key, "left")
        .filter(~F.col("is_covered").eqNullSafe(True))
        .select(*order_key, status.alias("status"))
    )


def compute_coverage(checklist: DataFrame, settings: DataFrame) -> DataFrame:
    """Count required and found outlets per supplier and week, and list the missing ones."""
    order_key = [*SUPPLIER_WEEK_KEY, "outlet"]
    actual = checklist.select(
        *order_key, (F.col("status") == "covered").alias("is_found")
    )
    required = _get_required_orders(
        checklist.select(*SUPPLIER_WEEK_KEY).distinct(), settings
    )
    is_found = F.col("is_found")
    is_required = F.col("is_required")
    missing_outlet = F.when(is_required & ~is_found, F.col("outlet"))
    return (
        actual.unionByName(
            required.withColumn("is_required", F.lit(True)), allowMissingColumns=True
        )
        .fillna(False)
        .groupBy(*order_key)
        .agg(
            F.bool_or(is_found).alias("is_found"),
            F.bool_or(is_required).alias("is_required"),
        )
        .groupBy(*SUPPLIER_WEEK_KEY)
        .agg(
            F.count_if(is_required).alias("required_count"),
            F.count_if(is_found).alias("found_count"),
            F.count_if(is_required & is_found).alias("covered_count"),
            F.count(missing_outlet).alias("missing_count"),
            F.sort_array(F.collect_list(missing_outlet)).alias("missing_outlets"),
        )
    )


def count_unmatched_names(
    sheets: DataFrame, outlets: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the sheets for each entered name that matches no outlet."""
    return (
        match_exact(sheets, outlets)
        .filter(F.col("match_kind") == "unknown")
        .groupBy(*group_by, "typed_name")
        .agg(F.count("*").alias("sheets"))
    )


def search_checklist(
    checklist: DataFrame,
    keyword: str = "",
    scope: str = "all",
    supplier: str | None = None,
    outlet: str | None = None,
) -> DataFrame:
    """Return the rows that contain ``keyword``, with a ``remark`` describing any issues.

    ``scope`` is ``supplier``, ``outlet``, or ``all`` to search both plus the remark. The keyword
    and names are compared case-insensitively on ASCII letters and digits only. The optional
    ``supplier`` and ``outlet`` filters require an exact match.
    """
    scopes = {
        name: [_normalize_search_text(null_to_empty(name))]
        for name in ("supplier", "outlet")
    }
    scopes["all"] = [*scopes["supplier"], *scopes["outlet"], F.lower("remark")]
    if scope not in scopes:
        raise ValueError(f"Unknown scope {scope!r}; choose from {', '.join(scopes)}")
    flag_remarks = F.concat_ws(
        "; ", *(F.when(F.col(flag), text) for flag, text in FLAG_REMARKS.items())
    )
    status_cases = (
        (F.col("status") == status, text) for status, text in STATUS_REMARKS.items()
    )
    filters = {"supplier": supplier, "outlet": outlet}
    return checklist.withColumn(
        "remark", first_match(status_cases, flag_remarks)
    ).filter(
        any_of(
            text.contains(_normalize_search_text(F.lit(keyword)))
            for text in scopes[scope]
        )
        & all_of(
            F.col(name) == value for name, value in filters.items() if value is not None
        )
    )


def _normalize_search_text(text: Column) -> Column:
    return F.lower(keep_ascii_alphanumerics(text))
