"""Four strategies for resolving a free-text name to an outlet.

Each adds an ``outlet_code`` based on the ``typed_name`` column: the matched outlet's code,
``EMPTY`` if the name is blank, or ``UNKNOWN``. Names and outlets both grow with the size of the
chain, so all matching uses equi-joins on distinct names and their substrings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import first_match
from tallyhouse.functions.text import (
    is_blank,
    normalize_lower,
    squeezed_key,
    trimmed,
    words,
)
from tallyhouse.operators.keyed import max_row_per_key, min_row_per_key, lookup_join
from tallyhouse.operators.purchasing.config import get_outlets_with_code
from tallyhouse.operators.substrings import find_all_parts, find_substrings

EMPTY, UNKNOWN = "EMPTY", "UNKNOWN"
# Four delivery days in parentheses at the end of a name, e.g. "(MON,WED,FRI,SAT)".
DELIVERY_DAYS_SUFFIX = r"\([A-Z]{2,4}(?:,[A-Z]{2,4}){3}\)\z"
EMPTY_TIER, STAND_IN_TIER = 0, 6


def match_exact(df: DataFrame, outlets: DataFrame) -> DataFrame:
    """Match on code, full name or display name, ignoring case and whitespace.

    Unmatched names are retried without the delivery days suffix. ``match_kind`` is ``exact``,
    ``retry``, ``empty`` or ``unknown``. If outlets share a name, the last listed is used.
    """
    name_variants = F.array(
        *map(squeezed_key, ("outlet_code", "full_name", "name_in_email"))
    )
    names = get_outlets_with_code(outlets).select(
        F.explode(name_variants).alias("text"), "code", "row_id"
    )
    codes = max_row_per_key(names.dropna(), ["text"], ["row_id"])
    join_keys = {
        "exact": squeezed_key("typed_name"),
        "retry": squeezed_key(
            F.regexp_replace(trimmed("typed_name"), DELIVERY_DAYS_SUFFIX, "")
        ),
    }
    matched = df
    for kind, join_key in join_keys.items():
        lookup = codes.select("text", F.col("code").alias(kind))
        matched = lookup_join(matched.withColumn("text", join_key), lookup, ["text"])
    kind = first_match((F.isnotnull(kind), kind) for kind in join_keys)
    return matched.select(
        *df.columns, _outlet_code(F.coalesce(*join_keys)), _match_kind(kind)
    )


def match_loose(df: DataFrame, outlets: DataFrame) -> DataFrame:
    """Match a code or full name that equals the text, occurs in it or contains one of its words.

    ``match_kind`` is ``exact`` (ties go to the last listed outlet), ``loose`` (ties go to the
    first listed), ``empty`` or ``unknown``.
    """
    outlet_entry = F.struct("row_id", "code")
    names = (
        get_outlets_with_code(outlets)
        .withColumn(
            "name",
            F.explode(
                F.array(normalize_lower("outlet_code"), normalize_lower("full_name"))
            ),
        )
        .groupBy("name")
        .agg(F.min(outlet_entry).alias("first"), F.max(outlet_entry).alias("last"))
    )
    normalized = _with_normalized_text(df)
    texts = normalized.select("text").dropna().distinct()

    needles = names.withColumnRenamed("name", "needle")
    is_exact = F.col("text") == F.col("needle")
    substring_matches = lookup_join(
        find_substrings(texts, needles), needles, ["needle"]
    ).select(
        "text",
        F.when(is_exact, "exact").otherwise("loose").alias("kind"),
        F.when(is_exact, F.col("last")).otherwise(F.col("first")).alias("listing"),
    )

    tokens = texts.withColumn("needle", F.explode(F.array_distinct(words("text"))))
    haystacks = names.withColumnRenamed("name", "text")
    first_outlet_per_token = (
        find_substrings(haystacks, tokens)
        .join(haystacks, "text")
        .groupBy("needle")
        .agg(F.min("first").alias("listing"))
    )
    token_matches = lookup_join(
        tokens, first_outlet_per_token, ["needle"], "inner"
    ).select("text", F.lit("loose").alias("kind"), "listing")

    best_matches = min_row_per_key(
        substring_matches.unionByName(token_matches),
        ["text"],
        [F.col("kind") != "exact", "listing"],
    )
    return lookup_join(normalized, best_matches, ["text"]).select(
        *df.columns, _outlet_code(F.col("listing.code")), _match_kind(F.col("kind"))
    )


def match_cascade(df: DataFrame, outlets: DataFrame) -> DataFrame:
    """Match using progressively looser rules, reporting the matching rule as ``tier``.

    The text equals the full name (tier 1), or contains the full name (2), its last two words (3),
    the code (4) or an alias (5). Otherwise its first four alphanumeric characters are used as a
    fallback code (6). Tier 0 means the name is blank. Ties go to the first listed outlet.
    """
    full_name = normalize_lower("full_name")
    long_words = F.filter(words(full_name), lambda word: F.length(word) > 1)

    def build_rule(tier: int, parts: Column) -> Column:
        return F.struct(F.lit(tier).alias("tier"), parts.alias("parts"))

    tier_rules = F.concat(
        F.array(
            build_rule(2, F.array(full_name)),
            build_rule(3, F.slice(F.reverse(long_words), 1, 2)),
            build_rule(4, F.array(normalize_lower("outlet_code"))),
        ),
        F.transform(
            F.nvl("aliases", F.array()),
            lambda alias: build_rule(5, F.array(normalize_lower(alias))),
        ),
    )
    rules = (
        get_outlets_with_code(outlets)
        .select(F.inline(tier_rules), "row_id", "code")
        .filter(F.get("parts", 0).isNotNull())
    )
    normalized = _with_normalized_text(df)
    tier = F.col("tier")
    is_exact = (tier == 2) & (F.col("text") == F.get("parts", 0))
    matches = find_all_parts(
        normalized, min_row_per_key(rules, ["parts"], ["tier", "row_id"])
    ).select(
        "text", F.when(is_exact, 1).otherwise(tier).alias("tier"), "row_id", "code"
    )
    fallback_code = F.upper(
        F.substring(F.regexp_replace("text", r"[^\p{L}\p{N}]+", ""), 1, 4)
    )
    fallback_tier = F.when(F.isnull("text"), EMPTY_TIER).otherwise(STAND_IN_TIER)
    return lookup_join(
        normalized, min_row_per_key(matches, ["text"], ["tier", "row_id"]), ["text"]
    ).select(
        *df.columns,
        _outlet_code(F.nvl("code", F.when(fallback_code != "", fallback_code))),
        F.nvl(tier, fallback_tier).alias("tier"),
    )


def is_listed() -> Column:
    """Return whether :func:`match_cascade` matched a listed outlet."""
    return ~F.col("tier").isin(EMPTY_TIER, STAND_IN_TIER)


def match_pattern(df: DataFrame, outlets: DataFrame) -> DataFrame:
    """Resolve to the first outlet with a matching ``name_pattern``; ``rule_id`` is its row ID.

    ``|`` separates alternatives, ``.*`` matches any characters, and everything else is literal.
    """
    alternatives = F.array_remove(F.split(trimmed("name_pattern"), r"\|"), "")
    literals = F.array_remove(F.split("alternative", r"\.\*"), "")
    parts = F.when(F.size(literals) > 0, literals).otherwise(F.array(F.lit("")))
    rules = (
        get_outlets_with_code(outlets)
        .withColumn("alternative", F.explode(alternatives))
        .select(parts.alias("parts"), F.col("row_id").alias("rule_id"), "code")
    )

    def find_match_end(start: Column, part: Column) -> Column:
        match_pos = F.position(part, F.col("text"), start)
        return F.when(match_pos > 0, match_pos + F.length(part))

    normalized = _with_normalized_text(df)
    candidates = find_all_parts(
        normalized, min_row_per_key(rules, ["parts"], ["rule_id"])
    )
    matches = candidates.filter(
        F.aggregate("parts", F.lit(1), find_match_end).isNotNull()
    ).drop("parts")
    return lookup_join(
        normalized, min_row_per_key(matches, ["text"], ["rule_id"]), ["text"]
    ).select(*df.columns, _outlet_code(F.col("code")), "rule_id")


def _with_normalized_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", normalize_lower("typed_name"))


def _outlet_code(code: Column) -> Column:
    fallback = F.when(is_blank("typed_name"), EMPTY).otherwise(UNKNOWN)
    return F.nvl(code, fallback).alias("outlet_code")


def _match_kind(kind: Column) -> Column:
    fallback = F.when(is_blank("typed_name"), "empty").otherwise("unknown")
    return F.nvl(kind, fallback).alias("match_kind")
