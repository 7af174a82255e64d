import base64
import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import (
    ENTROPY_CLASSES,
    FILTER_BITS,
    WINDOW,
    rank_entropy_classes,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


@pytest.fixture(scope="module")
def ranks(spark):
    return rank_entropy_classes(documents(spark, {1: prose(Random(1), 5000)}))


def test_most_frequent_entropy_classes_rank_last(spark):
    def entropy_class(window):
        probabilities = [count / WINDOW for count in Counter(window).values()]
        return -sum(p * math.log(p, WINDOW) for p in probabilities) * (
            ENTROPY_CLASSES - 1
        )

    texts = ["abcdefgh" * 6, "aabc" * 30, "z" * 500]
    ranks = rank_entropy_classes(documents(spark, enumerate(texts)))
    last_classes = sorted(range(ENTROPY_CLASSES), key=ranks.__getitem__)[-3:]
    assert last_classes == pytest.approx(
        [entropy_class(text[:WINDOW]) for text in texts], abs=1
    )
    assert rank_entropy_classes(documents(spark, {})) == list(
        reversed(range(ENTROPY_CLASSES))
    )


def test_fingerprint_depends_only_on_text(spark, ranks):
    random = Random(2)
    texts = [*EDGE_CASE_TEXTS, *(prose(random, n) for n in (5, 6, 7, 50, 30_000))]
    rows = [(None, text) for _ in range(3) for text in random.sample(texts, len(texts))]
    fingerprints_df = with_fingerprints(
        documents(spark, rows), ranks, {"digest": "text"}
    )
    actual = set(collect_sorted_rows(fingerprints_df.fillna(""), "text", "digest"))
    assert len(actual) == len({digest for _, digest in actual}) == len(texts) - 1
    n_filters = {
        text: len(base64.b64decode(digest)) * 8 / FILTER_BITS for text, digest in actual
    }
    assert n_filters[""] == 1 and n_filters[texts[-1]] > 20


@pytest.mark.parametrize("n_words", [400, 20_000])
def test_similarity_approximates_overlap_regardless_of_position(spark, ranks, n_words):
    random = Random(3)
    overlaps = [0, 0.25, 0.5, 0.9, 1]
    text = prose(random, n_words)
    other_text = prose(random, n_words)
    prefix_lengths = {overlap: int(overlap * len(text)) for overlap in overlaps}
    rows = [
        (overlap, text, other_text[n : len(text)] + text[:n])
        for overlap, n in prefix_lengths.items()
    ]
    pairs_df = create_df(spark, "share double, a string, b string", rows)
    scores_df = with_fingerprints(pairs_df, ranks, {"a": "a", "b": "b"}).select(
        "share",
        fingerprint_similarity("a", "b"),
        fingerprint_similarity("b", "a"),
        fingerprint_similarity("a", F.lit(None).cast("string")),
    )
    for overlap, score_ab, score_ba, score_with_null in collect_sorted_rows(scores_df):
        assert (
            score_ab
            == score_ba
            == pytest.approx(overlap, abs=0 if overlap == 1 else 0.1)
        )
        assert score_with_null is None
