"""Removing repeated runs of lines by overlapping chunks, in built-in functions only.

A chunk reaches from each line that has a word to the next such line. Its bounds depend only on its
content, so a shared run of lines is covered by the same chunks wherever it stands and however short
it is. Chunks are found by hash, compared byte for byte, and extended over the blank lines around.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import WORD_PATTERN, key_by_document, let
from tallyhouse.llm.staging import materialize
from tallyhouse.operators.keyed import lookup_join, force_shuffle_join, union_by_name


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, and their texts as :func:`dedup_lines` leaves them.

    A document that loses all of its lines is left out.
    """
    cleaned = _remove_duplicate_lines(docs).filter("n_removed < n_lines")
    return cleaned.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    ).select("row.*")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Remove every run of lines that has occurred before, byte for byte, anywhere in the corpus.

    Lines end at line feeds. Only runs in which two or more lines have a word are removed. A run has
    occurred before if it stands in a document with a lesser ``doc_id``, or wholly above itself in
    its own. Runs are compared in the texts as given, and a line goes if any such run holds it.

    The result has a row per input row: ``doc_id``, the remaining ``text``, ``n_lines``,
    ``n_removed`` lines, and the unbroken stretches of ``removed`` lines as ``first`` line, from 0,
    and ``length``. A null text stays null and, like an empty one, counts as one line. Rows with
    equal id and text are one document, and all get its result.
    """
    return _remove_duplicate_lines(docs).select(
        "doc.doc_id", "text", "n_lines", "n_removed", "removed"
    )


def split_into_chunks(lines: Column) -> Column:
    """The chunks of an array of lines, as structs.

    Each has its ``first`` line, its ``length``, and how many blank lines are ``above`` and
    ``below`` it.
    """

    def chunks(worded: Column) -> Column:
        def chunk(first: Column, at: Column) -> Column:
            end = F.get(worded, at + 1) + 1
            return F.struct(
                first.alias("first"),
                (end - first).alias("length"),
                (first - F.coalesce(F.get(worded, at - 1) + 1, F.lit(0))).alias(
                    "above"
                ),
                (F.coalesce(F.get(worded, at + 2), F.size(lines)) - end).alias("below"),
            )

        return F.transform(
            F.slice(worded, 1, F.greatest(F.size(worded) - 1, F.lit(0))), chunk
        )

    numbers = F.transform(lines, lambda line, at: F.when(line.rlike(WORD_PATTERN), at))
    return let(F.filter(numbers, lambda at: at.isNotNull()), chunks)


def _remove_duplicate_lines(docs: DataFrame) -> DataFrame:
    rows = key_by_document(docs)
    texts = rows.select("doc", "row.text")
    repeats = materialize(_find_duplicate_ranges(texts, _find_candidate_chunks(texts)))
    lines, removed = F.col("lines"), F.col("removed")

    def gap_before(at: Column) -> Column:
        previous = F.get(removed, at - 1)
        start = F.coalesce(previous["first"] + previous["length"], F.lit(0))
        end = F.coalesce(F.get(removed, at)["first"], F.size(lines))
        return F.slice(lines, start + 1, end - start)

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size(removed)), gap_before))
    text = F.when(F.size(removed) == 0, F.col("row.text")).otherwise(
        F.array_join(kept, "\n")
    )
    n_removed = F.aggregate(
        removed["length"], F.lit(0).cast("long"), lambda a, b: a + b
    )
    return (
        lookup_join(rows, force_shuffle_join(repeats), ["doc"])
        .withColumns(
            {"lines": _lines("row.text"), "removed": F.coalesce(removed, F.array())}
        )
        .withColumns(
            {
                "text": text,
                "n_lines": F.size(lines).cast("long"),
                "n_removed": n_removed,
            }
        )
    )


def _find_candidate_chunks(texts: DataFrame) -> DataFrame:
    """Per document, the ``chunks`` whose hash occurs more than once. No text is shuffled."""

    def hashed(chunk: Column) -> Column:
        return F.struct(
            chunk.alias("chunk"), F.xxhash64(_slice_chunk_lines(chunk)).alias("hash")
        )

    chunks = materialize(
        texts.select("doc", _lines("text").alias("lines"))
        .select(
            "doc",
            F.inline_outer(F.transform(split_into_chunks(F.col("lines")), hashed)),
        )
        .filter(F.isnotnull("hash"))
    )
    repeated = chunks.groupBy("hash").count().filter("count > 1").select("hash")
    suspects = lookup_join(chunks, repeated, ["hash"], "inner")
    return suspects.groupBy("doc").agg(F.collect_set("chunk").alias("chunks"))


def _find_duplicate_ranges(texts: DataFrame, suspects: DataFrame) -> DataFrame:
    """Per document, the stretches of lines in runs whose bytes occur earlier, as ``removed``."""

    def spelled_out(chunk: Column) -> Column:
        first = chunk["first"]
        length = chunk["length"]
        above = chunk["above"]
        return F.struct(
            F.array_join(_slice_chunk_lines(chunk), "\n").alias("content"),
            F.struct("doc", first.alias("first")).alias("place"),
            length.alias("length"),
            F.slice("lines", first - above + 1, above).alias("above"),
            F.slice("lines", first + length + 1, chunk["below"]).alias("below"),
        )

    occurrences = materialize(
        lookup_join(texts, suspects, ["doc"], "inner")
        .select("doc", "chunks", _lines("text").alias("lines"))
        .select(F.inline_outer(F.transform("chunks", spelled_out)))
    )
    chunks = materialize(_with_first_occurrence(occurrences))
    first = F.col("place.first")
    length = F.col("length")
    inner = chunks.withColumn("line", F.explode(F.sequence(first, first + length - 1)))
    return (
        union_by_name([inner, _with_first_occurrence(_extend_over_blank_lines(chunks))])
        .filter("place.doc != earliest.doc OR place.first >= earliest.first + length")
        .groupBy(F.col("place.doc").alias("doc"))
        .agg(
            let(F.sort_array(F.collect_set("line")), _collapse_to_ranges).alias(
                "removed"
            )
        )
    )


def _with_first_occurrence(runs: DataFrame) -> DataFrame:
    """The runs, each with the ``earliest`` place of its ``content`` instead of that content."""
    earliest = runs.groupBy("content").agg(F.min("place").alias("earliest"))
    return lookup_join(runs, earliest, ["content"], "inner").drop("content")


def _extend_over_blank_lines(chunks: DataFrame) -> DataFrame:
    """For each blank ``line`` around a chunk, the run that reaches from the chunk to that line.

    In its ``content``, the chunk's earliest place stands for the chunk's bytes.
    """
    reach = F.col("reach")
    first = F.col("place.first")
    length = F.col("length")
    added = F.when(reach < 0, F.slice("above", reach, -reach)).otherwise(
        F.slice("below", 1, reach)
    )
    return (
        chunks.withColumn(
            "reach", F.explode(F.sequence(-F.size("above"), F.size("below")))
        )
        .filter(reach != 0)
        .select(
            F.struct("earliest", reach, F.array_join(added, "\n").alias("added")).alias(
                "content"
            ),
            F.col("place")
            .withField("first", first + F.least(reach, F.lit(0)))
            .alias("place"),
            (length + F.abs(reach)).alias("length"),
            (F.when(reach < 0, first).otherwise(first + length - 1) + reach).alias(
                "line"
            ),
        )
    )


def _collapse_to_ranges(numbers: Column) -> Column:
    """Ascending line numbers as structs of ``first`` and ``length``, one per unbroken stretch."""
    firsts = F.filter(
        numbers, lambda line, at: ~F.get(numbers, at - 1).eqNullSafe(line - 1)
    )
    lasts = F.filter(
        numbers, lambda line, at: ~F.get(numbers, at + 1).eqNullSafe(line + 1)
    )

    def stretch(first: Column, last: Column) -> Column:
        return F.struct(first.alias("first"), (last - first + 1).alias("length"))

    return F.zip_with(firsts, lasts, stretch)


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _slice_chunk_lines(chunk: Column) -> Column:
    return F.slice("lines", chunk["first"] + 1, chunk["length"])
