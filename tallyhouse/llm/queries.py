"""Predefined corpus queries. Each runs one operator on a data directory's ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard_join import jaccard_components
from tallyhouse.llm.language_model import fit_language_model
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.mixing import cyclic_weights, plan_mix, expand_plan_to_rows
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality_classifier import fit_quality_model, extract_text_features
from tallyhouse.llm.quality_rules import evaluate_quality
from tallyhouse.llm.staging import materialize
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.sources.inputs import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality long"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix at 150% of corpus size, with cyclic source weights 3, 1, 2 and up to 2 copies."""
    return plan_mix(docs, cyclic_weights([3, 1, 2]), volume=1.5, max_copies=2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a positive-unlabelled classifier that uses only the good labels.

    A third of the documents are held out: neither their labels nor their text is used in training.
    """
    held_out = _in_fold(1, of=3)
    labels = spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))
    features = extract_text_features(read_documents(spark, data_dir))
    training = features.filter(~held_out)
    positive = materialize(
        training.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    )
    scores = fit_quality_model(positive, training).score(features)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix takes from each document."""
    docs = read_documents(spark, data_dir)
    plan = expand_plan_to_rows(docs, plan_standard_mix(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    return pack_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree language model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen chunks of lines from each text and report their positions."""
    return dedup_lines(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, its main signals and probability."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and degree at 85% Jaccard similarity of 4-word shingles."""
    return jaccard_components(read_documents(spark, data_dir), width=4, threshold=0.85)


def substring_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document is in ``fold`` out of ``of`` folds, based only on its id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
