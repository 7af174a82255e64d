"""Test the generic operators against brute-force reference results."""

from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.keyed import max_row_per_key, lookup_join, merge_summaries
from tallyhouse.operators.running import BLOCK_ROWS, with_running_max, with_running_sum
from tallyhouse.operators.substrings import STRIDE, find_all_parts, find_substrings
from tests.helpers import create_df, collect_sorted_rows


def random_texts(rng, count, max_length):
    return {
        "".join(rng.choices("ab海🍣", k=rng.randint(0, max_length)))
        for _ in range(count)
    }


def test_running_aggregates_carry_across_blocks_and_gaps(spark):
    rng = Random(1)
    row_numbers = sorted(rng.sample(range(40 * BLOCK_ROWS), 100))
    values = [rng.choice([None, None, None, rng.randint(1, 99)]) for _ in row_numbers]
    rows = [(file, *entry) for file in "ab" for entry in zip(row_numbers, values)]
    df = create_df(spark, "file string, row_no bigint, value bigint", rows)
    df = with_running_max(df, "highest", F.col("value"), ["file"])
    df = with_running_sum(df, "total", F.col("value"), ["file"])
    filled = [value or 0 for value in values]
    expected = list(zip(row_numbers, accumulate(filled, max), accumulate(filled)))
    assert (
        collect_sorted_rows(
            df.filter("file = 'b'").fillna(0), "row_no", "highest", "total"
        )
        == expected
    )


def test_substring_join_matches_brute_force(spark):
    rng = Random(2)
    texts = random_texts(rng, 60, 12) | {
        "x" * length + "far end" for length in (*range(STRIDE - 8, STRIDE + 2), 20_000)
    }
    needles = random_texts(rng, 60, 5) | {"far end"}
    matches_df = find_substrings(
        create_df(spark, "text string", [(text,) for text in [*texts, None]]),
        create_df(spark, "needle string", [(needle,) for needle in [*needles, None]]),
    )
    assert collect_sorted_rows(matches_df) == sorted(
        (t, needle) for t in texts for needle in needles if needle in t
    )


def test_rule_matches_when_text_contains_all_parts(spark):
    rng = Random(3)
    texts = random_texts(rng, 40, 10)
    parts = sorted(random_texts(rng, 30, 3))
    rules = [(n, rng.choices(parts, k=rng.randint(1, 3))) for n in range(40)]
    matches_df = find_all_parts(
        create_df(spark, "text string", [(text,) for text in texts]),
        create_df(spark, "rule int, parts array<string>", rules),
    )
    expected = [
        (text, n) for text in texts for n, rule in rules if all(p in text for p in rule)
    ]
    assert collect_sorted_rows(matches_df, "text", "rule") == sorted(expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = Random(4).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (2000, 2000),
    ]
    roots_df = connected_components(create_df(spark, "a int, b int", edges))
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 1200), 1500]
    ]
    assert collect_sorted_rows(roots_df) == expected


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint"):
        lookup_join(
            create_df(spark, "key int", []), create_df(spark, "key bigint", []), ["key"]
        )


def test_max_row_per_key_ranks_nulls_lowest_and_keeps_all_null_groups(spark):
    df = create_df(spark, "key string, rank int", [("a", None), ("a", -5), ("b", None)])
    assert collect_sorted_rows(max_row_per_key(df, ["key"], ["rank"])) == [
        ("a", -5),
        ("b", None),
    ]


def test_merge_summaries_matches_null_keys_and_zero_fills_missing_values(spark):
    left = create_df(spark, "key string, x bigint", [(None, 1), ("a", 2)])
    right = create_df(spark, "key string, y decimal(18,4)", [(None, 3), ("b", 4)])
    assert collect_sorted_rows(merge_summaries(["key"], left, right)) == [
        (None, 1, 3),
        ("a", 2, 0),
        ("b", 0, 4),
    ]
