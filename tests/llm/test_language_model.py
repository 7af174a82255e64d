import math
from random import Random

import pytest

from tallyhouse.llm import language_model, tasks
from tallyhouse.llm.language_model import fit_language_model
from tallyhouse.llm.queries import language_model_scores
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import SuffixTreeModel
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

# Predicting the token after "b c" requires a three-token context.
PHRASES = ["a b c d", "x b c y", "b", "c a", "The End"]


def phrases(rng, count):
    return " ".join(rng.choice([*PHRASES, prose(rng, 1)]) for _ in range(count))


def test_scores_match_reference_suffix_tree(spark, monkeypatch):
    # Use small sizes to force many batches and shards, with each shard replicated.
    monkeypatch.setattr(tasks, "BATCH_BYTES", 3000)
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 500)
    rng = Random(1)
    training = [*EDGE_CASE_TEXTS * 6, *(phrases(rng, n % 30) for n in range(200))]
    model = fit_language_model(
        documents(spark, enumerate(training)), min_divergence=4, strength=9
    )
    reference = SuffixTreeModel(
        training, depth=3, min_count=5, divergence=4, strength=9
    )
    assert ("x", "b", "c") in reference.states and (
        "b",
        "c",
        "d",
    ) in reference.next.keys() - reference.states
    assert all(
        sum(probs.values()) == pytest.approx(1) for probs in reference.next.values()
    )

    texts = [*EDGE_CASE_TEXTS, "x b c y", "x b c d", "unheard of", phrases(rng, 20_000)]
    rows = [(None, "b"), (None, "b"), *enumerate(texts)]
    for actual, (doc_id, text) in zip(
        collect_sorted_rows(model.score(documents(spark, rows))), rows, strict=True
    ):
        tokens = reference.tokens(text)
        assert actual[:3] == (
            doc_id,
            len(tokens),
            sum(token in reference.counts for token in tokens),
        )
        assert actual[3] == pytest.approx(reference.base_score(text), rel=1e-10)
        assert actual[4] == pytest.approx(reference.score(text), rel=1e-6)


@pytest.mark.parametrize("depth", [1, 4])
def test_scores_match_reference_at_non_default_depths(spark, depth):
    rng = Random(2)
    texts = [*EDGE_CASE_TEXTS * 6, *(phrases(rng, n % 30) for n in range(150))]
    model = fit_language_model(
        documents(spark, enumerate(texts[:-20])), max_depth=depth
    )
    reference = SuffixTreeModel(
        texts[:-20], depth, min_count=5, divergence=1, strength=30
    )
    scores = dict(
        collect_sorted_rows(
            model.score(documents(spark, enumerate(texts))), "doc_id", "score"
        )
    )
    assert scores == pytest.approx(
        dict(enumerate(map(reference.score, texts))), rel=1e-6
    )


def test_learns_words_and_contexts_at_min_count_in_large_corpus(spark):
    training = ["a b " * 5000] * 520 + ["kalo miren", "shavo berda", "b b b a"] * 5
    model = fit_language_model(documents(spark, enumerate(training)))
    texts = ["kalo miren", "kalo berda", "b b b a"]
    scores = dict(
        collect_sorted_rows(
            model.score(documents(spark, enumerate(texts))), "doc_id", "score"
        )
    )
    # Given "kalo", "miren" gets 4/35 directly; both words get their unigram share of the backoff mass.
    unigram_prob = 6 / (model.n_tokens + model.n_types + 1)
    assert scores[0] - scores[1] == pytest.approx(
        math.log10(1 + 4 / (31 * unigram_prob))
    )
    reference = SuffixTreeModel(
        training, depth=3, min_count=5, divergence=1, strength=30
    )
    assert model.n_tokens > 5_000_000 and (reference.END, "b") in reference.states
    assert scores == pytest.approx(
        dict(enumerate(map(reference.score, texts))), rel=1e-6
    )


def test_model_fit_on_empty_corpus_returns_zero_scores(spark):
    model = fit_language_model(documents(spark, {}))
    assert collect_sorted_rows(model.score(documents(spark, {1: "a b"}))) == [
        (1, 3, 0, 0, 0)
    ]
    assert model.score(documents(spark, {})).isEmpty()


def test_context_model_beats_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).filter("held_out")
    base_score, score = held_out_df.groupBy().sum("base_score", "score").first()
    assert base_score < 1.03 * score < 0
