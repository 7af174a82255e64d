"""Exact Jaccard self-join on word shingles using signature trees, and its connected components.

1. Documents with identical shingle sets are collapsed into one equivalence *class*.
2. A class is pruned if it has too many shingles that occur in no other document.
3. The remaining classes are assigned to *groups* so that any two similar ones share at least one.
4. Large groups are partitioned into blocks. Each task builds signature trees over one or two blocks
   and traverses them together (:mod:`tallyhouse.llm.group_join`). Instead of pairs, it returns each
   class's link count and a forest with the same connectivity.
5. The forests are merged into connected components.

No step drops a link. Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import build_shingle_sets, hash_words
from tallyhouse.llm.documents import (
    doc_id,
    document_key,
    key_by_document,
    deduplicate_by_key,
    text_of,
)
from tallyhouse.llm.group_join import (
    BLOCK_SHINGLES,
    counting_forests,
    resolve_roots,
    spanning_forests,
)
from tallyhouse.llm.staging import materialize
from tallyhouse.llm.tasks import Columns, map_batches
from tallyhouse.operators.keyed import lookup_join, force_shuffle_join

# Step 2 samples this multiple of the fraction of a set that may be missing from a similar set.
PROBE_MARGIN = 1.6


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    A document's shingles are its distinct sequences of ``width`` words, with A-Z lowercased. A
    shorter document has one shingle of all its words. Two rows are linked if their Jaccard
    similarity is at least ``threshold``, so duplicate rows are linked. Null texts and texts without
    words have no links. ``component_id`` is the smallest document id in the component.
    ``block_shingles`` bounds memory per task and does not affect the result.
    """
    return _compute_components(
        docs, width, threshold, block_shingles, counting_forests
    ).select(
        "doc.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`jaccard_components`, unchanged.

    Rows with the same id and text are deduplicated even if they have no words. Links are not
    counted, so near-duplicates already known to be connected are not compared with each other.
    """
    components = _compute_components(
        docs, width, threshold, block_shingles, spanning_forests
    )
    duplicates = force_shuffle_join(
        materialize(components.filter("doc != first").select("doc").distinct())
    )
    return (
        deduplicate_by_key(key_by_document(docs))
        .join(duplicates, "doc", "left_anti")
        .select("row.*")
    )


def _compute_components(
    docs: DataFrame,
    width: int,
    threshold: float,
    block_shingles: int,
    join_groups: Callable[[DataFrame, DataFrame, Fraction, int], DataFrame],
) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles``, ``n_links`` found and ``first``.

    ``first`` is the smallest document key in the row's component.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    profiles = materialize(_build_set_profiles(docs, width, min_similarity))
    classes = materialize(_group_identical_sets(profiles, min_similarity))
    sets = materialize(_build_class_shingles(docs, classes.filter("may_link"), width))
    forests = join_groups(
        sets,
        _assign_prefix_groups(sets, min_similarity),
        min_similarity,
        block_shingles,
    )

    link_counts = forests.groupBy("set_id").agg(F.sum("links").alias("links"))
    members = materialize(
        classes.join(link_counts, "set_id", "left")
        .filter("copies > 1 OR links > 0")
        .join(resolve_roots(forests), "set_id", "left")
        .withColumn("n_links", F.expr("copies - 1 + coalesce(links, 0)"))
        .select("digest", "doc", F.coalesce("root", "set_id").alias("root"), "n_links")
    )
    representatives = members.groupBy("root").agg(F.min("doc").alias("first"))
    assignments = lookup_join(members, representatives, ["root"]).select(
        "digest", "first", "n_links"
    )
    return lookup_join(
        profiles.select("doc", "digest", "n_shingles"), assignments, ["digest"]
    ).selectExpr(
        "doc",
        "n_shingles",
        "coalesce(first, doc) AS first",
        "coalesce(n_links, 0) AS n_links",
    )


def _build_set_profiles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each row's shingle count, set digest and ``probes`` (shingles with low hashes)."""
    max_probe_hash = min(int(PROBE_MARGIN * (1 - threshold) * 2**64), 2**64 - 1)

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(*hash_words(batch["text"]), width)
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "probes": [
                shingles[shingles <= max_probe_hash].view(np.int64) for shingles in sets
            ],
        }

    texts = docs.select(
        doc_id(), F.xxhash64("text").alias("text_hash"), text_of().alias("text")
    )
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, probes array<long>"
    return map_batches(texts, profile_batch, schema).select(
        F.monotonically_increasing_id().alias("row_id"),
        document_key(F.col("text_hash")),
        "n_shingles",
        "digest",
        "probes",
    )


def _group_identical_sets(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each distinct non-empty set's first ``doc``, ``copies`` count and ``may_link`` flag.

    Probe selection depends only on the shingle, so a probe that occurs once is in no other set.
    Enough unique probes prove that a set has no similar set, using only a sample of the shingles.
    """
    unshared_counts = (
        profiles.select("row_id", F.explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("row_id")
        .agg(F.count("*").alias("unshared"))
    )
    max_overlap = F.col("n_shingles") - F.coalesce(F.max("unshared"), F.lit(0))
    return (
        profiles.filter("n_shingles > 0")
        .join(unshared_counts, "row_id", "left")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("row_id").alias("set_id"),
            F.min("doc").alias("doc"),
            F.count("*").alias("copies"),
            (max_overlap >= _min_overlap(threshold)).alias("may_link"),
        )
    )


def _build_class_shingles(docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """Compute the full set of ``shingles`` for each of the given classes."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(*hash_words(batch["text"]), width)
        passthrough = {name: batch[name] for name in ("set_id", "copies", "n_shingles")}
        return {
            **passthrough,
            "shingles": [shingles.view(np.int64) for shingles in sets],
        }

    texts = deduplicate_by_key(key_by_document(docs.select("doc_id", "text")))
    class_texts = texts.join(force_shuffle_join(classes), "doc").select(
        "set_id", "copies", "n_shingles", text_of("row.text").alias("text")
    )
    schema = "set_id long, copies long, n_shingles long, shingles array<long>"
    return map_batches(class_texts, shingle_batch, schema)


def _assign_prefix_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and assigned ``group``, with the set's ``earlier_groups``.

    Uses prefix filtering: with shingles sorted by ascending frequency, the prefixes of two similar
    sets must share a shingle. A shingle's group id is the smallest id of any set with it in its
    prefix, so the many shingles shared by near-duplicates map to only a few groups.
    """
    shingles = sets.select(
        "set_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    frequency = F.count("*").alias("holders")
    shared_shingles = shingles.groupBy("shingle").agg(frequency).filter("holders > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    prefix_length = F.greatest(F.count("*") - _min_overlap(threshold) + 1, F.lit(0))
    prefixes = materialize(
        lookup_join(shingles, shared_shingles, ["shingle"], "inner")
        .groupBy("set_id", "n_shingles")
        .agg(F.slice(rarest_first, 1, prefix_length.cast("int")).alias("prefix"))
        .select("set_id", "n_shingles", F.explode("prefix").alias("shingle"))
    )
    shingle_groups = prefixes.groupBy("shingle").agg(
        F.min("set_id").alias("group"), frequency
    )
    set_groups = materialize(
        lookup_join(
            prefixes, shingle_groups.filter("holders > 1"), ["shingle"], "inner"
        )
        .groupBy("set_id", "n_shingles")
        .agg(F.sort_array(F.collect_set("group")).alias("groups"))
    )
    members = set_groups.select("*", F.posexplode("groups").alias("n_earlier", "group"))
    earlier_groups = F.slice("groups", 1, F.col("n_earlier")).alias("earlier_groups")
    return members.select("set_id", "n_shingles", "group", earlier_groups)


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap between a set of size ``n_shingles`` and any similar set."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")
