"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, including any extra ones. Empty input produces
empty output, and null ids, languages and sources are treated as ordinary values.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.line_dedup import remove_repeated_chunks
from tallyhouse.llm.mixing import apply_mix
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.quality_rules import drop_low_quality_documents
from tallyhouse.llm.queries import read_documents, plan_standard_mix
from tallyhouse.llm.staging import materialize
from tallyhouse.session import session_builder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality_documents(docs)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, drop documents with no lines left, and recompute ``n_chars``."""
    return remove_repeated_chunks(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single lowest-id row per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their weights, using each document at most twice and keeping its id."""
    return apply_mix(docs, plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences, with one row per segment."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Each stage's output is materialized as Parquet in the cluster's shared directory and read back.
    """
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Build and write training sequences from the documents in a data directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    segments_df = run(session_builder(args.local).getOrCreate(), args.data)
    assemble_sequences(segments_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
