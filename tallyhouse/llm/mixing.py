"""Mixing sources to target weights by systematic sampling, in built-in functions only.

:func:`plan_mix` decides how many copies of each document the mix takes, and :func:`apply_mix`
emits them. Sizes are counted in words.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    WORD_PATTERN,
    document_key,
    key_by_document,
    text_of,
)
from tallyhouse.llm.prefix_sums import with_prefix_sums
from tallyhouse.llm.staging import materialize
from tallyhouse.operators.keyed import lookup_join

# Adds the column ``weight`` to a table with a row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Sums of decimals are exact, so rounding can never give a document one copy too many.
COPIES_TYPE = "decimal(18,12)"


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Weigh sources by name. Unlisted ones and the null source weigh ``others``."""

    def weigh(sources: DataFrame) -> DataFrame:
        entries = map(F.lit, chain.from_iterable(weights.items()))
        listed = F.try_element_at(
            F.create_map(*entries).cast("map<string,double>"), "source"
        )
        return sources.withColumn("weight", F.coalesce(listed, F.lit(others)))

    return weigh


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Deal the weights of ``cycle`` to the sources in turn, by code point and with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sums(
            sources, {"rank": F.lit(1)}, [F.asc_nulls_last("source")]
        )
        weight = F.lit([float(weight) for weight in cycle])[F.col("rank") % len(cycle)]
        return ranked.withColumn("weight", weight).drop("rank")

    return weigh


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Decide each document's ``copies``, so that every source comes near its ``target``.

    The sources share ``volume`` times the size of the corpus by weight. A target stops at
    ``max_copies`` times the ``source_size``, and the excess goes to the others. Null is a source
    too. A source without words or without a positive weight has the target 0, and gives nothing.

    A document's expected copies are its source's target over its size. They are summed along the
    source, from one random offset, and the document is taken once for each integer that the sum
    passes. Because documents are lined up by size, ties at random, what a source gives differs from
    its target by no more than its largest document. The same ``seed`` gives the same plan, however
    the table is partitioned.

    Rows equal in id, text and source are planned together: the plan has one row for them, with
    their number in ``n_rows``, and ``taken`` counts the words of all their copies.
    """
    size = F.regexp_count(text_of(), F.lit(WORD_PATTERN)).cast("long")
    sized = docs.select(
        _sampling_key(document_key(), F.col("source")), size.alias("size")
    )
    units = materialize(sized.groupBy("unit", "size").agg(F.count("*").alias("n_rows")))
    units = units.withColumns(
        {"source": F.col("unit.source"), "words": F.expr("size * n_rows")}
    )
    sources = materialize(
        units.groupBy("source").agg(F.sum("words").alias("source_size"))
    )
    targets = _with_targets(weighting(sources), volume, max_copies)

    def by_source(rows: DataFrame) -> DataFrame:
        return rows.withColumn("source_key", F.struct("source"))

    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        COPIES_TYPE
    )
    lined_up = with_prefix_sums(
        lookup_join(
            by_source(units), by_source(targets).drop("source"), ["source_key"]
        ),
        {"expected_before": expected},
        order=["words", F.xxhash64(F.lit(seed), "unit"), "unit"],
        within=["source"],
    )
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), 10**9) / 10**9).cast(
        COPIES_TYPE
    )
    reached = F.col("expected_before").cast("decimal(32,12)") + offset
    copies = (F.floor(reached + expected) - F.floor(reached)).cast("int")
    return lined_up.select(
        F.col("unit.doc.doc_id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        "n_rows",
        copies.alias("copies"),
        (copies * F.col("words")).alias("taken"),
        "unit",
    )


def expand_plan_to_rows(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The plan made for ``docs`` with a row for each of theirs, ``taken`` being that row's own."""
    rows = docs.select(_sampling_key(document_key(), F.col("source")))
    planned = lookup_join(rows, plan.drop("n_rows"), ["unit"], "inner")
    return planned.withColumn("taken", F.col("copies") * F.col("size")).drop("unit")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Every row of ``docs``, unchanged, as many times as the plan made for them says."""
    rows = key_by_document(docs).select(
        _sampling_key(F.col("doc"), F.col("row.source")), "row"
    )
    chosen = lookup_join(
        rows, plan.filter("copies > 0").select("unit", "copies"), ["unit"], "inner"
    )
    return chosen.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _sampling_key(doc: Column, source: Column) -> Column:
    return F.struct(doc, source.cast("string").alias("source")).alias("unit")


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Share the volume by weight, up to each source's limit, without iterating.

    Sources fill up in the order of their limit per weight. Supposing the first few of them full
    gives a level, in words per weight, for the rest. No such level is above the true one, and the
    right supposition gives just that, so it is the greatest.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    limit = F.when(weight > 0, F.col("source_size") * max_copies).otherwise(0)
    filling = with_prefix_sums(
        sources.select(
            "source", "source_size", weight.alias("weight"), limit.alias("most")
        ),
        {"most_before": F.col("most"), "weight_before": F.col("weight")},
        order=[F.try_divide("most", "weight"), "source"],
    )
    filling = materialize(filling)
    size, all_weight = filling.agg(F.sum("source_size"), F.sum("weight")).first()
    level = F.try_divide(
        F.lit(size) * volume - F.col("most_before"),
        F.greatest(F.lit(all_weight) - F.col("weight_before"), "weight"),
    )
    (highest,) = filling.agg(F.coalesce(F.max(level), F.lit(0.0))).first()
    target = F.least(F.col("most").cast("double"), F.col("weight") * highest)
    return filling.select("source", "source_size", target.alias("target"))
