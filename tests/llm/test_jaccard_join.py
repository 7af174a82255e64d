from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tallyhouse.llm.signature_tree import FlatSets, candidate_pairs, similar_pairs
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_random_words, prose


def find_similar_pairs(sets, search_fn, threshold):
    tokens = np.array([token for token_set in sets for token in token_set])
    set_ids = np.arange(len(sets))
    batches = search_fn(
        FlatSets(tokens, lengths_to_offsets(list(map(len, sets)))),
        set_ids,
        set_ids,
        threshold,
    )
    return sorted(pair for batch in batches for pair in zip(*batch))


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(1)])
def test_similar_pairs_match_brute_force(threshold):
    random = Random(1)
    bases = [random.sample(range(3000), random.randint(1, 40)) for _ in range(60)]
    sets = [
        {*base[random.randint(0, 4) :], base[-1]}
        for base in random.choices(bases, k=300)
    ]
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    assert find_similar_pairs(sets, similar_pairs, threshold) == expected != []


def test_candidate_generation_prunes_unrelated_sets():
    sets = [set(range(n // 2 * 50, n // 2 * 50 + 50)) for n in range(400)]
    hashed_sets = [{token * 7919 % 10_007 for token in token_set} for token_set in sets]
    assert (
        len(find_similar_pairs(hashed_sets, candidate_pairs, Fraction(4, 5)))
        < 400 * 399 / 2 / 20
    )


def test_components_and_degrees_match_brute_force(spark):
    random = Random(2)
    original, boilerplate, chained_text = (prose(random, n) for n in (120, 60, 90))
    texts = [*EDGE_CASE_TEXTS * 2, "ONE", "One two", "one\ntwo", *[original] * 20]
    texts += [replace_random_words(random, original, n % 4) for n in range(80)]
    texts += [f"{boilerplate} {prose(random, n % 25)}" for n in range(60)]
    texts += [
        chained_text := replace_random_words(random, chained_text, 1) for _ in range(25)
    ]
    # These two texts share 17 of 20 shingles, exactly meeting the 0.85 threshold.
    texts += [" ".join(f"w{n}" for n in range(length)) for length in (20, 23)]
    texts += [
        long_text := prose(random, 20_000),
        replace_random_words(random, long_text, 100),
    ]
    random.shuffle(texts)
    docs_df = documents(spark, enumerate(texts))
    actual = collect_sorted_rows(
        jaccard_components(docs_df, width=4, threshold=0.85, block_shingles=2000)
    )
    expected = brute_force.jaccard_components(dict(enumerate(texts)), 4, "0.85")
    assert {doc_id: tuple(values) for doc_id, *values in actual} == expected


def test_keeps_one_row_per_near_duplicate_group(spark):
    random = Random(3)
    text = prose(random, 200)
    other_text = prose(random, 200)
    rows = [
        (None, text),
        (9, replace_random_words(random, text, 2)),
        (5, text),
        (5, text),
        (5, other_text),
    ]
    docs_df = documents(spark, [*rows, (1, None), (2, ""), (2, ""), (None, "alone")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (1, None),
        (2, ""),
        *sorted([(5, text), (5, other_text)]),
    ]
