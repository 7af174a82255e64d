"""A quality classifier trained on positive and unlabelled documents, with no negative examples.

The model is linear in surface features of the text, so it does not mistake language or topic for
quality. Training follows Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (NeurIPS 2017), with the class prior estimated as in Garg et al., "Mixture Proportion
Estimation and PU Learning" (NeurIPS 2021). Each step is one Spark aggregation over all examples,
and only the sums are collected to the driver.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    flatten_binary_column,
    offsets_to_parent_indices,
    build_shingle_sets,
    hash_words,
)
from tallyhouse.llm.documents import select_id_and_text
from tallyhouse.llm.staging import materialize
from tallyhouse.llm.tasks import Columns, map_batches, map_partitions

CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "#*$%&|<>~^{}\\",
    "\"'()[]-+/=@_`",
)
# One feature per character class, plus an intercept, a length feature and three repetition ratios.
N_FEATURES = len(CHARACTER_CLASSES) + 5

RIDGE = 1e-4
STEP_SIZES = np.array([0, 0.05, 0.2, 0.5, 1, 2])
MIN_IMPROVEMENT = 1e-4
SCORE_EDGES = np.linspace(-10, 10, 801)
PRIOR_CONFIDENCE = 0.9

# Maps margins to per-example losses for the positive label, and to their derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
# Maps three mean losses to their coefficients in the risk. In order, the losses are for positives
# treated as positive, positives treated as negative, and unlabelled examples treated as negative.
Risk = Callable[[np.ndarray], tuple[float, float, float]]


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the class prior (the fraction of unlabelled documents that are good)."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: DataFrame) -> DataFrame:
        """Score the output of :func:`extract_text_features`.

        Replaces ``features`` with ``score``, from 0 to 1, and ``predicted``, which is 1 (good) for
        a score of at least 0.5.
        """
        margin = sum(
            F.col("features")[i] * weight for i, weight in enumerate(self.weights)
        )
        score = 1 / (1 + F.exp(-margin))
        scored = features.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )
        return scored.drop("features")


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for every row, including null and empty texts.

    Features depend only on the text. They are materialized because training reads them repeatedly.
    """

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "features": list(_build_feature_matrix(batch["text"])),
        }

    schema = "doc_id long, features array<double>"
    return materialize(map_batches(select_id_and_text(docs), featurize_batch, schema))


def fit_quality_model(
    positive: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    max_steps: int = 12,
) -> QualityModel:
    """Fit a model to known good documents and an unlabelled corpus.

    Both inputs come from :func:`extract_text_features`. The corpus may include the positive
    documents, and duplicate rows count once per occurrence. ``prior``, the fraction of good
    documents in the corpus, is estimated if omitted. If either input is empty, training is skipped
    and the model scores every document 0.5.
    """
    examples = _TrainingData(positive, unlabelled)
    if not examples.counts.all():
        return QualityModel((0.0,) * N_FEATURES, 0.5 if prior is None else prior)

    # A positive-versus-unlabelled classifier also ranks good documents above bad ones.
    initial = np.zeros(N_FEATURES)
    ranking = _minimise_risk(
        examples, _logistic_loss, lambda _: (0.5, 0, 0.5), initial, max_steps
    )
    estimated_prior, threshold = _estimate_prior(examples, ranking)
    prior = estimated_prior if prior is None else prior

    def non_negative_risk(losses: np.ndarray) -> tuple[float, float, float]:
        negative_class_risk = losses[2] - prior * losses[1]
        return (prior, -prior, 1) if negative_class_risk > 0 else (prior, 0, 0)

    initial = ranking - threshold * np.eye(N_FEATURES)[0]
    weights = _minimise_risk(
        examples, _sigmoid_loss, non_negative_risk, initial, max_steps
    )
    return QualityModel(tuple(weights.tolist()), prior)


class _TrainingData:
    """Positive and unlabelled examples, kept distributed in Spark."""

    def __init__(self, positive: DataFrame, unlabelled: DataFrame):
        self._rows = positive.select("features", F.lit(0).alias("side")).unionAll(
            unlabelled.select("features", F.lit(1).alias("side"))
        )
        self.counts = np.array([positive.count(), unlabelled.count()])

    def means(self, sum_fn: Callable[[np.ndarray], np.ndarray]) -> list[np.ndarray]:
        """Return the mean of a statistic over the positive and over the unlabelled examples.

        ``sum_fn`` sums the statistic over the rows of a feature matrix.
        """
        shape = (2, *sum_fn(np.zeros((0, N_FEATURES))).shape)

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            sums = np.zeros(shape)
            for batch in batches:
                matrix = batch["features"].flatten().to_numpy().reshape(-1, N_FEATURES)
                sums += [
                    sum_fn(matrix[batch["side"].to_numpy() == side]) for side in (0, 1)
                ]
            yield {"slot": np.arange(sums.size), "part": sums.ravel()}

        partial_sums = map_partitions(
            self._rows, sum_partition, "slot long, part double"
        )
        slot_totals = sorted(partial_sums.groupBy("slot").sum("part").collect())
        sums = np.reshape([value for _, value in slot_totals], shape)
        return [total / count for total, count in zip(sums, self.counts)]


def _minimise_risk(
    examples: _TrainingData, loss: Loss, risk: Risk, weights: np.ndarray, max_steps: int
) -> np.ndarray:
    """Minimise the risk with Newton-like steps, trying several step sizes per data pass."""
    candidates, best_risk = weights[None], np.inf
    for _ in range(max_steps):
        positive, unlabelled = examples.means(
            lambda matrix: np.array(
                [_compute_loss_totals(matrix, w, loss) for w in candidates]
            )
        )
        results = [
            _evaluate_risk_and_step(risk, *args)
            for args in zip(candidates, positive, unlabelled)
        ]
        risk_value, weights, step = min(results, key=lambda result: result[0])
        if best_risk - risk_value < MIN_IMPROVEMENT:
            break
        candidates, best_risk = weights + STEP_SIZES[:, None] * step, risk_value
    return weights


def _compute_loss_totals(
    matrix: np.ndarray, weights: np.ndarray, loss: Loss
) -> np.ndarray:
    """Sum the losses, gradients and approximate Hessian over a feature matrix.

    Rows 0 and 1 hold the loss and its gradient for the positive and negative label respectively.
    The remaining rows hold the approximate Hessian.
    """
    margins = matrix @ weights
    totals = np.zeros((2 + N_FEATURES, 1 + N_FEATURES))
    for row, sign in enumerate((1, -1)):
        losses, derivatives = loss(sign * margins)
        totals[row] = losses.sum(), *(sign * derivatives @ matrix)
    totals[2:, 1:] = matrix.T * (_sigmoid(margins) * _sigmoid(-margins)) @ matrix
    return totals


def _evaluate_risk_and_step(
    risk: Risk, weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the L2-regularised risk at ``weights``, the weights, and the next update step."""
    terms = np.array([positive[0], positive[1], unlabelled[1]])
    risk_value, *gradient = risk(terms[:, 0]) @ terms
    hessian = unlabelled[2:, 1:] + RIDGE * np.eye(N_FEATURES)
    step = -np.linalg.solve(hessian, gradient + RIDGE * weights)
    return risk_value + RIDGE * weights @ weights / 2, weights, step


def _estimate_prior(
    examples: _TrainingData, ranking_weights: np.ndarray
) -> tuple[float, float]:
    """Estimate the class prior and the margin above which all unlabelled examples appear positive.

    The fraction of unlabelled examples above that threshold is the prior times the fraction of
    positives above it. The chosen threshold minimises the upper confidence bound of this ratio.
    """

    def count_at_or_above_edges(matrix: np.ndarray) -> np.ndarray:
        margins = np.sort(np.maximum(matrix @ ranking_weights, SCORE_EDGES[0]))
        return len(margins) - np.searchsorted(margins, SCORE_EDGES)

    positive, unlabelled = examples.means(count_at_or_above_edges)
    error_bound = np.sqrt(
        np.log(4 / (1 - PRIOR_CONFIDENCE)) / (2 * examples.counts)
    ).sum()
    upper_bounds = (unlabelled + error_bound)[positive > 0] / positive[positive > 0]
    best_idx = int(np.median(np.flatnonzero(upper_bounds == upper_bounds.min())))
    return (
        min(float(unlabelled[best_idx] / positive[best_idx]), 1.0),
        SCORE_EDGES[best_idx],
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Build one feature row per text.

    Character class ratios are square-rooted so that even a few per cent affect the score.
    """
    data, offsets = flatten_binary_column(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    n_bytes = np.maximum(np.diff(offsets), 1)
    ratios = [
        counts[:, list(chars.encode())].sum(axis=1) / n_bytes
        for chars in CHARACTER_CLASSES
    ]

    words, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    text_idx = offsets_to_parent_indices(offsets)
    repeats_previous = (words[1:] == words[:-1]) & (text_idx[1:] == text_idx[:-1])
    repeat_counts = [np.bincount(text_idx[1:][repeats_previous], minlength=len(texts))]
    for width in (2, 5):
        n_distinct = [
            len(shingles) for shingles in build_shingle_sets(words, offsets, width)
        ]
        repeat_counts.append(np.maximum(n_words - width + 1 - n_distinct, 0))
    repeat_ratios = np.array(repeat_counts) / np.maximum(n_words, 1)
    inv_sqrt_length = 1 / np.sqrt(1 + n_words)
    return np.column_stack(
        [np.ones(len(texts)), inv_sqrt_length, *np.sqrt(ratios), *repeat_ratios]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, -margins), -_sigmoid(-margins)


def _sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _sigmoid(-margins), -_sigmoid(-margins) * _sigmoid(margins)
