from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.bwt import BwtMerger, Transform
from tallyhouse.llm.substring_dedup import SLICE_WINDOWS, remove_repeated_substrings
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_random_words, prose


def test_bwt_matches_known_example():
    symbols = Transform.of([b"banana"]).symbols
    assert bytes(symbol - 1 if symbol else ord("$") for symbol in symbols) == b"annb$aa"


@pytest.mark.parametrize("depth", [1, 2, 7, 50, 200])
def test_bwt_merge_matches_global_suffix_sort(depth):
    rng = Random(depth)
    source = bytes(rng.choices(b"\x00ab\xf4", k=400))
    shards = [[source[rng.randrange(400) :] for _ in range(3)] for _ in range(3)]
    merger = BwtMerger(list(map(Transform.of, shards)))
    strings = sum(shards, [])
    lengths = np.array(list(map(len, strings)))
    prefixes = (
        string[start : start + depth]
        for string in strings
        for start in range(len(string))
    )
    prefix_by_row = dict(zip(merger.rows(lengths, lengths), prefixes, strict=True))

    order, lcp_array = merger.interleave(depth)
    merged = [prefix_by_row.get(row, b"") for row in order]
    assert merged == sorted(merged)
    for previous, prefix, lcp in zip(merged, merged[1:], lcp_array[1:]):
        assert (lcp == depth) == (previous == prefix)
        assert previous == prefix or lcp <= len(commonprefix([previous, prefix]))


def test_substring_dedup_matches_brute_force(spark):
    rng = Random(1)
    passage, original, long_text = (prose(rng, n) for n in (60, 150, 12_000))
    window_text = "".join(rng.choices("0123456789", k=200))
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 101,
        "cd" * 100,
        f"<{window_text}>",
        f"[{window_text}]",
        f"({window_text[1:]})",
    ]
    texts += [f"{prose(rng, n)} {passage} {prose(rng, 40 - n)}" for n in range(40)]
    texts += [replace_random_words(rng, original, n % 3) for n in range(30)]
    boundary_text = long_text.encode()[SLICE_WINDOWS - 150 :][:420].decode(
        errors="ignore"
    )
    texts += [
        long_text,
        boundary_text,
        f"é{'海' * 67}",
        f"©{'海' * 67}",
        prose(rng, 50) * 2,
    ]
    # A small group size forces the shared passage through the second partitioning pass.
    cleaned_df = remove_repeated_substrings(
        documents(spark, enumerate(texts)), group_bytes=3000
    )
    actual = {
        row.doc_id: (list(map(tuple, row.removed)), row.kept)
        for row in cleaned_df.collect()
    }
    assert actual == brute_force.substring_dedup(dict(enumerate(texts)), 200)


def test_duplicate_rows_are_emptied_and_windows_do_not_span_documents(spark):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (1, "ab"),
        (2, "cd"),
        (None, "abcd"),
        (None, "a twig"),
    ]
    cleaned_df = remove_repeated_substrings(documents(spark, rows), window=3)
    assert collect_sorted_rows(cleaned_df, "doc_id", "kept") == [
        (None, b"a g"),
        (None, b"abcd"),
        (1, b""),
        (1, b""),
        (1, b"ab"),
        (2, b"cd"),
    ]
    assert remove_repeated_substrings(documents(spark, {})).isEmpty()
