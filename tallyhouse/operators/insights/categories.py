"""Item category prediction using naive Bayes over the unigrams and bigrams of item names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_upper, words
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.sales.lookups import latest_category
from tallyhouse.sources.workspace import stage

SMOOTHING = 1.0
# Added to every name, so that names with no known words still get a prediction.
BIAS_FEATURE = ""


def get_sold_items(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Return each sold item's upper-cased name and its latest known category, if any."""
    known_categories = (
        items.withColumns(
            {name: normalize_upper(name) for name in ("item_name", "category_code")}
        )
        .groupBy("item_name")
        .agg(latest_category().alias("known_category"))
    )
    sold_items = (
        lines.select(normalize_upper("item_name").alias("item_name"))
        .dropna()
        .distinct()
    )
    return sold_items.join(known_categories, "item_name", "left")


def predict_categories(items: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to a DataFrame of ``item_name`` and ``known_category``.

    The model is a table of counts. Scoring is leave-one-out: a labelled item's own counts are
    subtracted first, so each prediction comes from a model that never saw that item. Comparing the
    known and predicted categories therefore measures out-of-sample accuracy.
    """
    category = F.col("category")
    label = F.col("known_category")
    features = (
        stage(items)
        .withColumn("features", _extract_features(words("item_name")))
        .select(
            "*",
            F.size("features").alias("size"),
            F.explode("features").alias("feature"),
        )
        .drop("features")
    )
    feature_counts = (
        features.filter(label.isNotNull())
        .groupBy("feature", label.alias("category"))
        .agg(F.count("*").alias("uses"))
    )
    category_counts = feature_counts.groupBy("category").agg(
        F.max("uses").alias("members"), F.sum("uses").alias("all_uses")
    )
    vocab_size = features.agg(F.count_distinct("feature")).scalar()

    self_count = category.eqNullSafe(label).cast("int")
    evidence = (
        lookup_join(features, feature_counts, ["feature"], "inner")
        .groupBy("item_name", "known_category", "size", "category")
        .agg(F.sum(F.log1p((F.col("uses") - self_count) / SMOOTHING)).alias("evidence"))
    )
    n_features = F.col("size")
    log_denominator = F.log(
        F.col("all_uses") - self_count * n_features + SMOOTHING * vocab_size
    )
    score = (
        F.log(F.col("members") - self_count)
        + F.col("evidence")
        - n_features * log_denominator
    )
    return (
        lookup_join(evidence, category_counts, ["category"])
        .withColumn("score", F.round(score, 9))
        .groupBy("item_name", "known_category")
        .agg(
            F.max_by(category, F.struct("score", "category")).alias(
                "predicted_category"
            )
        )
    )


def _extract_features(tokens: Column) -> Column:
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    bigrams = F.zip_with(
        tokens, next_tokens, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return F.array_distinct(
        F.concat(F.array(F.lit(BIAS_FEATURE)), tokens, F.array_compact(bigrams))
    )
