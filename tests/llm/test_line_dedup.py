from itertools import pairwise
from random import Random

from pyspark.sql import functions as F

from tallyhouse.llm.line_dedup import (
    dedup_lines,
    split_into_chunks,
    remove_repeated_chunks,
)
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import line_dedup
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def collect_chunks(spark, texts):
    lines_df = (
        documents(spark, texts)
        .select("doc_id", F.split("text", "\n").alias("lines"))
        .dropna()
    )
    chunked_df = lines_df.select("*", split_into_chunks(F.col("lines")))
    return {
        doc_id: [tuple(lines[start : start + length]) for start, length, *_ in chunks]
        for doc_id, lines, chunks in collect_sorted_rows(chunked_df)
    }


def collect_dedup_results(spark, texts):
    rows = dedup_lines(documents(spark, texts)).collect()
    return {row.doc_id: (row.text, list(map(tuple, row.removed))) for row in rows}


def test_chunks_cover_text_and_are_shift_invariant(spark):
    rng = Random(1)
    passage = prose(rng, 1000, 5)
    texts = {shift: prose(rng, 5 * shift, 5) + "\n" + passage for shift in (1, 2, 5)}
    chunks = collect_chunks(spark, texts)
    for doc_id, doc_chunks in chunks.items():
        lines = sum((chunk[1:] for chunk in doc_chunks), doc_chunks[0][:1])
        assert "\n".join(lines) == texts[doc_id] and min(map(len, doc_chunks)) >= 2
    assert set.intersection(*map(set, chunks.values())) == set(
        pairwise(passage.split("\n"))
    )


def test_removes_short_duplicate_passages_regardless_of_context(spark):
    rng, texts, expected_spans = Random(3), {}, {}
    for doc_id in range(140):
        length, start = 2 + doc_id % 7, rng.randint(1, 5)
        passage = prose(rng, 6 * length, 6)
        texts[doc_id] = "\n".join([prose(rng, 18, 6), passage, prose(rng, 12, 6)])
        texts[1000 + doc_id] = "\n".join(
            [prose(rng, 6 * start, 6), passage, prose(rng, 12, 6)]
        )
        expected_spans |= {doc_id: [], 1000 + doc_id: [(start, length)]}
    actual = collect_dedup_results(spark, texts)
    assert {
        doc_id: removed for doc_id, (_, removed) in actual.items()
    } == expected_spans
    assert actual == line_dedup(texts)


def test_removes_blank_lines_and_overlapping_runs_only_when_duplicated(spark):
    rng = Random(4)
    lines = [*"abcdefgh", "", "", "", " ", "\r"]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randint(1, 14)))
        for doc_id in range(300)
    }
    texts |= {
        300: "x\nx\nx",
        301: "y\ny\ny\ny\ny",
        302: "\np\n\nq\n",
        303: "\np\n\nq\n",
    }
    actual = collect_dedup_results(spark, texts)
    assert [actual[doc_id][1] for doc_id in range(300, 304)] == [
        [],
        [(2, 3)],
        [],
        [(0, 5)],
    ]
    assert actual == line_dedup(texts)


def test_keeps_only_first_occurrence_of_each_chunk(spark):
    rng = Random(2)
    passages = [prose(rng, 5 * n, 5) for n in (1, 2, 6, 12, 30)] + ["\n \n\n\n\n"]
    mixed_texts = [
        "\n".join(rng.choice([prose(rng, 8, 4), *passages]) for _ in range(6))
        for _ in range(40)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *mixed_texts,
                *EDGE_CASE_TEXTS,
                prose(rng, 40_000, 2) * 2,
            ]
        )
    )
    expected = line_dedup(texts)
    assert collect_dedup_results(spark, texts) == expected
    assert sum(expected[doc_id][0] != texts[doc_id] for doc_id in texts) > 30


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(1).cast("long"))
    docs = documents(spark, {1: "a\nb", 2: "a\nc", 3: "a\nb"})
    assert collect_sorted_rows(dedup_lines(docs), "doc_id", "n_removed") == [
        (1, 0),
        (2, 0),
        (3, 2),
    ]


def test_drops_emptied_documents_and_treats_duplicate_rows_as_one_document(spark):
    docs = documents(
        spark, [(None, "a\nb"), (7, "a\nb"), (7, "a\nb"), (7, "c"), (8, None)]
    )
    cleaned_df = remove_repeated_chunks(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (7, "a\nb"),
        (7, "a\nb"),
        (7, "c"),
        (8, None),
    ]
