"""Substring joins that avoid a cross join between texts and search strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import min_row_per_key, lookup_join, force_shuffle_join

# Accessing a character by position requires a linear scan, so each text is first split into
# overlapping chunks with this many start positions each.
STRIDE = 256


def find_substrings(texts: DataFrame, needles: DataFrame) -> DataFrame:
    """Return the distinct ``(text, needle)`` pairs in which the text contains the needle.

    Each distinct text is exploded into character n-grams for every needle length, and these are
    equi-joined to the needles. Cost scales with the texts and the actual matches, not with the
    product of both tables. Texts may be long, so each n-gram carries only a hash of its text.
    """
    needles = needles.select("needle").dropna().distinct()
    texts = texts.select("text").dropna().distinct()
    texts = texts.withColumn("_digest", F.unhex(F.sha2("text", 256)))
    needle_lengths = needles.agg(F.collect_set(F.length("needle"))).scalar()
    last_start = F.length("text") - F.col("_width") + 1
    ngrams = (
        texts.withColumn("_width", needle_lengths)
        .withColumn("_width", F.explode("_width"))
        .filter(last_start >= 1)
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(1), last_start, F.lit(STRIDE)))
        )
        .withColumn("text", F.substr("text", "_start", F.col("_width") + STRIDE - 1))
        .withColumn("_start", F.explode(F.sequence(F.lit(1), last_start)))
        .select("_digest", F.substr("text", "_start", "_width").alias("needle"))
    )
    matches = lookup_join(ngrams, needles, ["needle"], "left_semi").distinct()
    return matches.join(force_shuffle_join(texts), "_digest").select("text", "needle")


def find_all_parts(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each distinct ``text`` to the rules whose ``parts`` all occur in it.

    Each rule's least frequent part is its blocking key, so a common word such as "Mall" does not
    make every rule that uses it a candidate for every text that contains it. Rules should be
    unique on ``parts``; their other columns are passed through.
    """
    parts = rules.withColumn("needle", F.explode(F.array_distinct("parts")))
    counts = parts.groupBy("needle").agg(F.count("*").alias("_uses"))
    keyed_rules = min_row_per_key(
        lookup_join(parts, counts, ["needle"]),
        rules.columns,
        ["_uses", -F.length("needle"), "needle"],
    )
    candidates = lookup_join(
        find_substrings(texts, keyed_rules), keyed_rules, ["needle"], "inner"
    )
    return candidates.filter(
        F.forall("parts", lambda part: F.contains("text", part))
    ).select("text", *rules.columns)
