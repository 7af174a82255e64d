"""Tests for the quality rules and the positive-unlabeled (PU) quality classifier."""

from collections import Counter
from random import Random

import pytest

from tallyhouse.llm.quality_classifier import fit_quality_model, extract_text_features
from tallyhouse.llm.quality_rules import (
    LabelModel,
    evaluate_quality,
    drop_low_quality_documents,
)
from tallyhouse.llm.queries import quality_scores
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import compute_base_signals
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose


def test_quality_signals_match_reference(spark):
    rng = Random(1)
    repetitive_texts = [
        "".join(rng.choices("ab#  \n\t", k=n)) for n in range(0, 600, 20)
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, prose(rng, 50_000)]
    results = (
        evaluate_quality(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    for row, text in zip(results, texts, strict=True):
        expected = compute_base_signals(text)
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = Random(2)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def simulate_votes(label):
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        return tuple(vote * (rng.random() < 0.7) for vote in votes)

    true_labels = rng.choices([1, -1], [3, 1], k=20_000)
    model = LabelModel.fit(Counter(map(simulate_votes, true_labels)), len(accuracies))
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.log_odds((1, 0, 0, -1, -1)) > 0 > model.log_odds((-1, 0, 0, 0, 1))


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    rng = Random(3)
    good_texts = [prose(rng, 120) for _ in range(160)] + [
        prose(rng, 120).replace(".", "")
    ]
    good_rows = [*enumerate(good_texts), (0, good_texts[0]), (None, good_texts[1])]
    bad_rows = [(1000 + n, junk(rng, 120)) for n in range(40)] + [(0, None), (None, "")]
    docs = documents(spark, good_rows + bad_rows)
    filtered_df = drop_low_quality_documents(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(collect_sorted_rows(filtered_df, "doc_id", "text")) == Counter(
        good_rows
    )
    assert evaluate_quality(docs).filter("doc_id = 160").first().votes.line_ends == -1


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = Random(4)
    docs = documents(spark, enumerate(prose(rng, 50 + 9 * n) for n in range(100)))
    assert drop_low_quality_documents(docs).count() == 100


def test_classifier_estimates_prior_and_detects_low_quality_without_negative_labels(
    spark,
):
    rng = Random(5)

    def make_features(n_good, n_bad):
        generators = [(1, prose)] * n_good + [(0, junk)] * n_bad
        rows = [
            (label, generate(rng, rng.randint(40, 300)))
            for label, generate in generators
        ]
        return extract_text_features(documents(spark, rows))

    model = fit_quality_model(make_features(150, 0), make_features(360, 240))
    assert model.prior == pytest.approx(0.6, abs=0.03)
    held_out = collect_sorted_rows(
        model.score(make_features(100, 100)), "doc_id", "predicted"
    )
    assert sum(label == predicted for label, predicted in held_out) >= 196
    edge_case_docs = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS * 2, prose(rng, 100_000)]]
    )
    scores = collect_sorted_rows(
        model.score(extract_text_features(edge_case_docs)), "score"
    )
    assert len(scores) == edge_case_docs.count() and all(
        0 <= score <= 1 for (score,) in scores
    )


def test_scores_default_to_one_half_without_positive_examples(spark):
    empty_df, unlabeled_df = (
        extract_text_features(documents(spark, texts)) for texts in ({}, {1: "a"})
    )
    assert collect_sorted_rows(
        fit_quality_model(empty_df, unlabeled_df).score(unlabeled_df)
    ) == [(1, 0.5, 1)]


def test_predicts_held_out_labels_on_sample_data(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = (
        quality_scores(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    (_, fpr), (_, tpr) = collect_sorted_rows(
        held_out_df.groupBy("quality").avg("predicted")
    )
    assert fpr < 0.1 and tpr > 0.97
