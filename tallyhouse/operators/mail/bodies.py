"""Parse outlet email bodies and reconcile the orders they list against those received."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import explode_cases
from tallyhouse.functions.text import (
    keep_ascii_alphanumerics,
    contains_any,
    trim_to_null,
    null_to_empty,
    trimmed,
)
from tallyhouse.operators.keyed import max_row_per_key, lookup_join
from tallyhouse.operators.mail.attribution import (
    RECENCY_ORDER,
    SENDER_WEEK_KEY,
    filter_outlet_messages,
)
from tallyhouse.rules import MAIL_RULES, MailRules

# Days from the start of an intake week (Friday) to the start of its delivery week (Monday).
DAYS_TO_DELIVERY_WEEK = 10
# Two supplier names match if one contains this many leading characters of the other.
PREFIX_LENGTH = 4


def get_latest_bodies(
    attributed: DataFrame, rules: MailRules = MAIL_RULES
) -> DataFrame:
    """Return the latest body per outlet sender and intake week, truncated before its sign-off."""
    message_cols = (*SENDER_WEEK_KEY, "outlet_code", "message_id", "subject")
    outlet_messages = filter_outlet_messages(attributed).select(
        *message_cols, "received", "body"
    )
    sign_off_flags = F.transform(
        "lines", lambda line: contains_any(F.lower(line), rules.sign_offs)
    )
    sign_off_pos = F.array_position(F.array_append(sign_off_flags, True), True)
    truncated_body = F.array_join(F.slice("lines", 1, sign_off_pos - 1), "\n")
    return (
        max_row_per_key(outlet_messages, SENDER_WEEK_KEY, RECENCY_ORDER)
        .withColumn("lines", F.split(null_to_empty("body"), r"\r\n|\n|\r"))
        .select(
            *message_cols,
            F.nvl(trim_to_null(truncated_body), F.lit(rules.empty_body)).alias(
                "clean_body"
            )
        )
    )


def extract_claims(bodies: DataFrame) -> DataFrame:
    """Extract each body's claimed supplier orders from numbered lines such as ``1. Acme``."""
    list_items = F.transform(
        F.split("clean_body", "\n"),
        lambda line: trimmed(F.regexp_extract(trimmed(line), r"(?s)\A\d+\.(.*)", 1)),
    )
    return bodies.select(
        "*", F.posexplode(F.array_remove(list_items, "")).alias("position", "claim")
    ).select(
        "message_id",
        (F.col("position") + 1).alias("claim_no"),
        F.date_add("intake_start", DAYS_TO_DELIVERY_WEEK).alias("week_start"),
        "outlet_code",
        "claim",
    )


def reconcile_claims(claims: DataFrame, checklist: DataFrame) -> DataFrame:
    """Match each claim to a supplier with a covered sheet for the same outlet and week, if any.

    Equi-joining one side's name prefix to the other side's n-grams avoids a cross join of an
    outlet's claims with all of its suppliers.
    """
    join_keys = ["week_start", "outlet_code", "stem_of", "piece"]
    covered = checklist.filter(F.col("status") == "covered").select(
        "week_start", F.col("outlet").alias("outlet_code"), "supplier"
    )
    supplier_index = (
        _with_blocking_keys(covered, "supplier", other="claim")
        .groupBy(*join_keys)
        .agg(F.min("supplier").alias("supplier"))
    )
    claim_key = ["message_id", "claim_no"]
    keyed_claims = _with_blocking_keys(claims, "claim", other="supplier").select(
        *claim_key, *join_keys
    )
    matches = (
        lookup_join(keyed_claims, supplier_index, join_keys, "inner")
        .groupBy(*claim_key)
        .agg(F.min("supplier").alias("matched_supplier"))
    )
    return claims.join(matches, claim_key, "left").select(
        *claims.columns,
        F.isnotnull("matched_supplier").alias("integrated"),
        "matched_supplier"
    )


def _normalize_supplier_name(name_col: str) -> Column:
    """Strip parenthesized text, "update" and non-alphanumerics from a name, and upper-case it."""
    stripped = F.regexp_replace(
        F.regexp_replace(name_col, r"\([^)]*\)", ""), "(?i)update", ""
    )
    return F.upper(keep_ascii_alphanumerics(stripped))


def _with_blocking_keys(df: DataFrame, name_col: str, other: str) -> DataFrame:
    """Emit a row for the name's prefix and for each n-gram that could be the other side's prefix."""
    normalized_name = F.col("core")

    def build_ngrams(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(normalized_name))
        return F.transform(
            starts, lambda start: F.substr(normalized_name, start, F.lit(n))
        )

    ngrams = F.array_distinct(F.concat(*map(build_ngrams, range(1, PREFIX_LENGTH + 1))))
    prefix = F.array(F.substring(normalized_name, 1, PREFIX_LENGTH))
    return (
        df.withColumn("core", _normalize_supplier_name(name_col))
        .filter(normalized_name != "")
        .select(
            "*",
            explode_cases(["stem_of", "piece"], [(name_col, prefix), (other, ngrams)]),
        )
        .withColumn("piece", F.explode("piece"))
    )
