from collections import Counter
from itertools import accumulate, cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import apply_mix, named_weights, plan_mix
from tallyhouse.llm.prefix_sums import with_prefix_sums
from tallyhouse.llm.queries import source_mix, plan_standard_mix
from tests.helpers import create_df, collect_sorted_rows, settings
from tests.llm.brute_force import compute_mix_targets, words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

# Sorted by code point, nulls last.
SOURCES = ["", "B", "a", "hot", "src10", "src2", "é", None]


def test_prefix_sums_carry_across_range_partitions(spark):
    rows = [
        (group, n, n % 7) for group in (None, "hot") for n in range(300 if group else 9)
    ]
    df = create_df(spark, "group string, n int, value int", rows[::-1])
    with settings(
        spark, shuffle_partitions=7, adaptive_coalescePartitions_enabled=False
    ):
        result_df = with_prefix_sums(df, {"before": F.col("value")}, ["n"], ["group"])
    prefix_sums = list(accumulate((n % 7 for n in range(300)), initial=0))
    assert collect_sorted_rows(result_df) == [
        (*row, prefix_sums[row[1]]) for row in rows
    ]


def test_mix_approximates_source_targets_regardless_of_partitioning(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 3000,
        *("w " * rng.randint(1, 200) for _ in range(900)),
    ]
    sources = rng.choices(SOURCES, [1, 3, 2, 12, 3, 3, 1, 3], k=len(texts))
    docs = documents(
        spark,
        [(doc_id, text, None, sources[doc_id]) for doc_id, text in enumerate(texts)],
    )
    columns = ("doc_id", "size", "source_size", "target", "copies", "taken")
    plan = collect_sorted_rows(plan_standard_mix(docs), *columns)
    with settings(
        spark, shuffle_partitions=5, adaptive_coalescePartitions_enabled=False
    ):
        assert (
            collect_sorted_rows(plan_standard_mix(docs.repartition(3)), *columns)
            == plan
        )

    sizes = {
        source: [len(words(t)) for t, s in zip(texts, sources) if s == source]
        for source in SOURCES
    }
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    targets = compute_mix_targets(totals, dict(zip(SOURCES, cycle([3, 1, 2]))), 1.5, 2)
    assert (
        0
        < sum(targets[source] == 2 * totals[source] for source in SOURCES)
        < len(SOURCES)
    )
    sampled_words = Counter()
    for (_, size, total, target, copies, taken), text, source in zip(
        plan, texts, sources
    ):
        assert (size, total, taken) == (len(words(text)), totals[source], size * copies)
        assert (
            target == pytest.approx(targets[source])
            and abs(copies - target / total) < 1
        )
        sampled_words[source] += taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(sizes[source])
        for source in SOURCES
    )


def test_mix_preserves_row_contents_and_samples_duplicates_together(spark):
    rows = [
        (1, "a b", None, "listed"),
        (1, "a b", None, "listed"),
        (None, "c d e f", None, "listed"),
        (2, None, None, "wordless"),
        (3, "g h", None, None),
    ]
    docs = documents(spark, rows)
    mixed_df = apply_mix(
        docs, plan_mix(docs, named_weights({"listed": 1, "wordless": 5}), volume=9)
    )
    assert mixed_df.dtypes == docs.dtypes
    assert (
        collect_sorted_rows(mixed_df, "doc_id", "copies")
        == [(None, "extra")] * 2 + [(1, "extra")] * 4
    )


def test_source_mix_reports_per_row_word_counts_for_duplicates(spark, tmp_path):
    rows = [(1, "a b", None, "small")] * 3 + [
        (None, "c " * 30, None, None),
        (2, None, None, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    mix_df = source_mix(spark, str(tmp_path))
    assert mix_df.count() == len(rows)
    assert (
        collect_sorted_rows(mix_df.filter("doc_id = 1"), "size", "source_size", "taken")
        == [(2, 6, 4)] * 3
    )
