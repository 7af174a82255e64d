"""Validate and apply changes to saved campaigns, and compute metrics for all campaigns at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_of, first_match
from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.numbers import sum_money
from tallyhouse.functions.text import is_blank, trimmed
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.sales.cleaning import RECEIPT_KEY, STORE_DAY_KEY
from tallyhouse.operators.sales.filters import SalesFilter, filter_sales
from tallyhouse.operators.sales.periods import PERIOD_MODES, with_shares
from tallyhouse.operators.sales.products import PROMOTION_RATIOS, labelled_promotions
from tallyhouse.sources.workspace import stage

# Schema of a saved campaign. The payload's own id and created_at are not trusted.
PAYLOAD_FIELDS = {
    "name": "string",
    "details": "string",
    "date_from": "string",
    "date_to": "string",
    "weekdays": "array<int>",
    "outlets": "array<string>",
    "brands": "array<string>",
    "categories": "array<string>",
    "products": "array<string>",
    "discounts": "array<string>",
    "promotion_types": "array<string>",
}
ARRAY_FIELDS = tuple(
    name for name, dtype in PAYLOAD_FIELDS.items() if dtype.startswith("array")
)
# Array fields with the same meaning in a campaign and in a report filter.
FILTER_FIELDS = ("weekdays", "outlets", "categories", "products", "discounts")
# Line-level filter fields mapped to the columns they filter on, most selective first.
LINE_FILTER_COLUMNS = {
    "products": "item_name",
    "discounts": "disc_name",
    "categories": "category_code",
}
WILDCARD_KEY = "any"
DATE_FIELDS = ("date_from", "date_to")
SETTING_FIELDS = ("name", *DATE_FIELDS, *ARRAY_FIELDS)

# Spark's inferred JSON types that are accepted for each declared type; VOID means null.
_JSON_TYPES = {
    "string": ("VOID", "STRING"),
    "array<int>": ("VOID", "ARRAY<VOID>", "ARRAY<BIGINT>"),
    "array<string>": ("VOID", "ARRAY<VOID>", "ARRAY<STRING>"),
}


def parse_changes(change_log: DataFrame) -> DataFrame:
    """Parse each change's JSON payload into settings, with a ``rejection`` reason if invalid."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in PAYLOAD_FIELDS.items())
    # from_json coerces any value to a string and ignores trailing content. Parsing the payload
    # again as a variant, as the first element of a two-element array, detects both cases.
    parsed = change_log.withColumns(
        {
            "saved": F.from_json("payload", f"{schema}, _corrupt_record string"),
            "untyped": F.try_parse_json(
                F.concat(F.lit("["), "payload", F.lit(",true]"))
            ),
        }
    )
    payload = F.col("saved")
    change_kind = F.col("change_kind")
    dates = {name: parse_iso_date(payload[name]) for name in DATE_FIELDS}
    arrays = {name: F.nvl(payload[name], F.array()) for name in ARRAY_FIELDS}
    is_object = (
        (_json_type("$[0]").startswith("OBJECT"))
        & (_json_type("$[1]") == "BOOLEAN")
        & (_json_type("$[2]") == "VOID")
    )
    has_valid_types = payload["_corrupt_record"].isNull() & all_of(
        _json_type(f"$[0].{name}").isin(*_JSON_TYPES[dtype])
        for name, dtype in PAYLOAD_FIELDS.items()
    )
    has_valid_dates = all_of(
        payload[name].isNull() | day.isNotNull() for name, day in dates.items()
    )
    rejection = first_match(
        [
            (change_kind == "delete", None),
            (change_kind != "save", "unknown_change_kind"),
            (~is_object, "malformed_json"),
            (~has_valid_types, "wrong_field_type"),
            (is_blank(payload["name"]), "blank_name"),
            (F.size(arrays["brands"]) == 0, "no_brand"),
            (~has_valid_dates, "invalid_date"),
            (dates["date_from"] > dates["date_to"], "reversed_dates"),
        ]
    )
    settings = {"name": trimmed(payload["name"]), **dates, **arrays}
    return parsed.withColumns({**settings, "rejection": rejection}).drop(
        "saved", "untyped"
    )


def apply_changes(changes: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Apply valid parsed ``changes`` in ``change_id`` order and return the resulting campaigns.

    Only saves after a campaign's last delete count: the latest provides its settings and the
    earliest its ``created_at``. A campaign in ``snapshot`` is replayed as its last save, so the
    result does not depend on batch boundaries.
    """
    change_kind = F.col("change_kind")
    saves = changes.filter((change_kind == "save") & F.isnull("rejection")).select(
        "campaign_id",
        *SETTING_FIELDS,
        "changed_at",
        "change_id",
        F.lit(True).alias("is_new"),
    )
    if snapshot is not None:
        saves = saves.union(
            snapshot.select(
                "campaign_id",
                *SETTING_FIELDS,
                "created_at",
                "last_change_id",
                F.lit(False),
            )
        )
    deletes = (
        changes.filter(change_kind == "delete")
        .groupBy("campaign_id")
        .agg(F.max("change_id").alias("deleted_by"))
    )
    return (
        lookup_join(saves, deletes, ["campaign_id"])
        .filter(F.isnull("deleted_by") | (F.col("change_id") > F.col("deleted_by")))
        .groupBy("campaign_id")
        .agg(
            F.max_by(F.struct(*SETTING_FIELDS), "change_id").alias("last_save"),
            F.min_by("changed_at", F.struct("is_new", "change_id")).alias("created_at"),
            F.max("change_id").alias("last_change_id"),
        )
        .select("campaign_id", "last_save.*", "created_at", "last_change_id")
    )


def with_base_filter(campaigns: DataFrame, base: SalesFilter) -> DataFrame:
    """Fill unset campaign fields from ``base``, whose sources, if any, override the brands."""
    merged = {name: F.nvl(name, F.lit(getattr(base, name))) for name in DATE_FIELDS}
    for name in FILTER_FIELDS:
        fallback = F.lit(list(getattr(base, name)))
        merged[name] = F.when(F.size(name) > 0, F.col(name)).otherwise(fallback)
    if base.sources:
        merged["brands"] = F.lit(list(base.sources))
    return campaigns.withColumns(merged)


def match_campaign_lines(lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return a row per campaign and matching line, with receipt key, ``grouped_by`` and ``label``.

    The label is the discount name if the campaign lists discounts but no products, and the item
    name otherwise.

    Campaigns are exploded by store and trading day, and by the values of their most selective
    filter. A line is therefore only compared with campaigns that are active for its store and day
    and that list its product, discount or category, or use the wildcard key. Lines are shuffled
    once, by store and day, and all candidate campaigns are looked up within that partition.
    """
    staged = stage(
        lines.select(*RECEIPT_KEY, *LINE_FILTER_COLUMNS.values(), "sub_total", "qty")
    )
    store_days = stage(staged.select(*STORE_DAY_KEY).distinct())
    lowercased = {
        name: F.transform(name, lambda value: F.lower(value))
        for name in LINE_FILTER_COLUMNS
    }
    keyed_campaigns = campaigns.withColumns(lowercased).withColumn(
        "hooks", _campaign_join_keys()
    )
    campaign_index = _index_by_join_key(
        _get_active_campaigns(keyed_campaigns, store_days)
    )
    join_keys = (
        _join_key(name, F.lower(column)) for name, column in LINE_FILTER_COLUMNS.items()
    )
    candidates = (
        F.nvl(F.col("by_hook")[key], F.array())
        for key in (F.lit(WILDCARD_KEY), *join_keys)
    )

    is_match = all_of(
        _matches_filter(name, F.lower(column))
        for name, column in LINE_FILTER_COLUMNS.items()
    )
    by_discount = (F.size("discounts") > 0) & (F.size("products") == 0)
    label = F.when(by_discount, F.col("disc_name")).otherwise(F.col("item_name"))
    return (
        lookup_join(staged, campaign_index, STORE_DAY_KEY, "inner")
        .select(*staged.columns, F.inline(F.concat(*candidates)))
        .filter(is_match & (label != ""))
        .select(
            "campaign_id",
            *RECEIPT_KEY,
            F.when(by_discount, "discount").otherwise("item").alias("grouped_by"),
            label.alias("label"),
            "sub_total",
            "qty",
        )
    )


def compute_campaign_results(lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Aggregate each campaign's sales by store and label, with shares of its store total."""
    store_key = ("campaign_id", "source_database", "store_name")
    # Few lines share a receipt number and label, so map-side aggregation would gain almost nothing.
    matched_lines = match_campaign_lines(lines, campaigns).repartition(
        *store_key, "label"
    )
    results = matched_lines.groupBy(*store_key, "label").agg(
        sum_money("sub_total").alias("gross_sales"),
        F.count_distinct("sales_no").alias("transactions"),
        sum_money("qty").alias("quantity"),
    )
    return with_shares(results, store_key, PROMOTION_RATIOS)


def build_campaign_promotions(
    lines: DataFrame,
    tenders: DataFrame,
    campaigns: DataFrame,
    base: SalesFilter,
    modes: Sequence[str] = PERIOD_MODES,
) -> DataFrame:
    """Build the promotion report for every campaign, filling unset fields from ``base``.

    Campaign settings override the base filter, even if they are less restrictive. Sources,
    payments, months and weeks always come from the base filter.
    """
    shared_filter = SalesFilter(
        sources=base.sources,
        months=base.months,
        weeks=base.weeks,
        payments=base.payments,
    )
    lines, _ = filter_sales(lines, tenders, shared_filter)
    merged = with_base_filter(campaigns, base).withColumn(
        "brands", F.array().cast("array<string>")
    )
    return labelled_promotions(
        match_campaign_lines(lines, merged), modes, per=["campaign_id"]
    )


def _join_key(name: str, value: Column) -> Column:
    """Build a filter value's join key, or null if it is empty, as most lines have no discount."""
    return F.when(value != "", F.concat(F.lit(f"{name}:"), value))


def _campaign_join_keys() -> Column:
    """Return the join keys of the first non-empty filter with no empty string, or the wildcard."""

    def build_case(name: str) -> tuple[Column, Column]:
        is_selective = (F.size(name) > 0) & ~F.exists(
            name, lambda value: value.eqNullSafe("")
        )
        return is_selective, F.array_distinct(
            F.transform(name, lambda value: _join_key(name, value))
        )

    return first_match(map(build_case, LINE_FILTER_COLUMNS), F.lit([WILDCARD_KEY]))


def _index_by_join_key(active_campaigns: DataFrame) -> DataFrame:
    """Collect campaigns into a ``by_hook`` map per store and day; menu size bounds its keys."""
    join_key, prefix = F.col("hook"), "products:"
    # An entry keyed by product needs only that product, not the campaign's full product list.
    key_product = F.array(F.substr(join_key, F.lit(len(prefix) + 1)))
    products = F.when(join_key.startswith(prefix), key_product).otherwise(
        F.col("products")
    )
    return (
        active_campaigns.withColumn("hook", F.explode("hooks"))
        .filter(join_key.isNotNull())
        .withColumn("products", products)
        .repartition(*STORE_DAY_KEY)
        .groupBy(*STORE_DAY_KEY, "hook")
        .agg(
            F.collect_list(F.struct("campaign_id", *LINE_FILTER_COLUMNS)).alias(
                "campaigns"
            )
        )
        .groupBy(*STORE_DAY_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hook", "campaigns"))).alias(
                "by_hook"
            )
        )
    )


def _get_active_campaigns(campaigns: DataFrame, store_days: DataFrame) -> DataFrame:
    """Expand campaigns to one row per active trading day and store, listed or matched by brand.

    Trading days are passed as a single array from a scalar subquery. Its size is bounded by the
    number of brands and calendar days.
    """

    def is_active_on(trading_day: Column) -> Column:
        day = trading_day["business_date"]
        return (
            day.between(F.coalesce("date_from", day), F.coalesce("date_to", day))
            & _matches_filter("weekdays", F.weekday(day))
            & _matches_filter("brands", trading_day["source_database"])
        )

    brand_day_key = ["source_database", "business_date"]
    calendar = store_days.agg(F.collect_set(F.struct(*brand_day_key))).scalar()
    brand_days = campaigns.withColumn("calendar", calendar).select(
        *campaigns.columns, F.inline(F.filter("calendar", is_active_on))
    )
    by_outlet = brand_days.withColumn(
        "store_name", F.explode(F.array_distinct("outlets"))
    )
    by_brand = lookup_join(
        store_days, brand_days.filter(F.size("outlets") == 0), brand_day_key, "inner"
    )
    return by_outlet.unionByName(by_brand)


def _matches_filter(filter_column: str, value: Column) -> Column:
    return (F.size(filter_column) == 0) | F.array_contains(filter_column, value)


def _json_type(path: str) -> Column:
    value = F.try_variant_get("untyped", path, "variant")
    return F.nvl(F.schema_of_variant(value), F.lit("VOID"))
