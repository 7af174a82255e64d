"""Quality rules under weak supervision, in built-in functions only.

Each rule votes for a document, against it, or abstains. How accurate each is on good and on bad
documents is estimated from their agreement alone, by expectation-maximisation, and a document is
judged by its probability of being good given all votes. The model is from Dawid and Skene, "Maximum
Likelihood Estimation of Observer Error-Rates Using the EM Algorithm" (1979).
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import first_match
from tallyhouse.llm.documents import (
    WORD_PATTERN,
    document_key,
    key_by_document,
    let,
    text_of,
)
from tallyhouse.llm.staging import materialize
from tallyhouse.operators.keyed import lookup_join, force_shuffle_join

log = logging.getLogger(__name__)

AGAINST, ABSTAIN, IN_FAVOUR = -1, 0, 1


@dataclass(frozen=True)
class Rule:
    """Two SQL conditions on the :func:`text_signals`. If neither holds, the rule abstains."""

    name: str
    against: str
    in_favour: str = "false"

    def vote(self) -> Column:
        """The rule's vote on a row of signals."""
        cases = [(F.expr(self.against), AGAINST), (F.expr(self.in_favour), IN_FAVOUR)]
        return first_match(cases, ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_odd_chars > 0.05 * word_chars"),
    Rule("plain_words", "n_odd_words > 0.2 * n_words", "n_odd_words < 0.1 * n_words"),
    Rule("shouting", "n_shouted_words > 0.25 * n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule("phrases", "n_repeat_words > 0.4 * n_words", "n_repeat_words < 0.2 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("vocabulary", "n_distinct_words < least(3 * sqrt(n_words), 0.4 * n_words)"),
    Rule(
        "line_ends",
        "n_closed_lines < 0.3 * n_lines",
        "n_closed_lines >= 0.75 * n_lines",
    ),
)
SYMBOL_PATTERN = "[#*$%&|<>]"
# Neither a letter, a digit, white space nor the punctuation of running prose.
UNUSUAL_CHAR_PATTERN = r"[^a-z\s.,\p{L}\p{M}\p{N};:?'\"()\-]"
UPPERCASE_WORD_PATTERN = r"\p{Lu}{2}\S*"
TERMINAL_PUNCTUATION_PATTERN = r"[.?!。？！][\"')\]]?\s*$"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
PHRASE_WORDS = 3

# The model is fitted to the count of each pattern of votes, of which there are 3 ** rules at most.
MAX_RULES = 12
# The fit starts from these rates of the three votes, and counts them as so many documents.
ASSUMED_IF_GOOD = (0.02, 0.49, 0.49)
ASSUMED_IF_BAD = (0.3, 0.35, 0.35)
PRIOR_PSEUDOCOUNT = 10
MAX_ITERATIONS, TOLERANCE = 500, 1e-9

VotePattern = tuple[int, ...]
# For each rule, how often it votes against, abstains and votes in favour.
VoteRates = tuple[tuple[float, ...], ...]


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how each rule votes on good and on bad ones."""

    good_share: float
    if_good: VoteRates
    if_bad: VoteRates

    @classmethod
    def fit(cls, patterns: Mapping[VotePattern, int], n_rules: int) -> "LabelModel":
        """Estimate the model from how many documents got each pattern of votes."""
        patterns = dict(sorted(patterns.items()))
        model, good = (
            cls(0.5, (ASSUMED_IF_GOOD,) * n_rules, (ASSUMED_IF_BAD,) * n_rules),
            patterns,
        )
        total = sum(patterns.values())
        for _ in range(MAX_ITERATIONS):
            before = good
            good = {
                votes: n * _expit(model.log_odds(votes))
                for votes, n in patterns.items()
            }
            bad = {votes: n - good[votes] for votes, n in patterns.items()}
            model = cls(
                (sum(good.values()) + 1) / (total + 2),
                _estimate_vote_rates(good, ASSUMED_IF_GOOD, n_rules),
                _estimate_vote_rates(bad, ASSUMED_IF_BAD, n_rules),
            )
            if math.dist(good.values(), before.values()) <= TOLERANCE * total:
                break
        return model

    @property
    def accuracies(self) -> list[float]:
        """For each rule, the share of its votes that are right."""
        odds = self.good_share / (1 - self.good_share)
        return [
            (odds * good[-1] + bad[0])
            / (odds * (good[0] + good[-1]) + bad[0] + bad[-1])
            for good, bad in zip(self.if_good, self.if_bad)
        ]

    def log_odds(self, votes: VotePattern) -> float:
        """The log-odds that a document with these votes is good."""
        evidence = (
            weights[vote - AGAINST] for vote, weights in zip(votes, self._weights)
        )
        return sum(evidence, _logit(self.good_share))

    def probability(self, votes: Sequence[Column]) -> Column:
        """The probability that a row with these votes is good."""
        evidence = (
            F.lit(weights)[vote - AGAINST]
            for vote, weights in zip(votes, self._weights)
        )
        return 1 / (1 + F.exp(-sum(evidence, _logit(self.good_share))))

    @cached_property
    def _weights(self) -> list[list[float]]:
        rules = zip(self.if_good, self.if_bad)
        return [[math.log(good / bad) for good, bad in zip(*rates)] for rates in rules]


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """The :func:`text_signals` of every row, with ``votes``, ``quality`` and the verdict ``kept``.

    ``quality`` is the probability of being good, and ``kept`` needs ``min_probability``. A text
    that is ``base_failed`` is never kept: it has under 50 words, as null and empty ones do, or
    more than half of them in repeated phrases. Repeated rows each count towards the model, and
    get the same verdict.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    signals = materialize(compute_text_signals(docs))
    votes = [rule.vote().alias(rule.name) for rule in rules]
    counted = signals.groupBy(F.array(*votes).alias("votes")).count().collect()
    model = LabelModel.fit(
        {tuple(pattern): count for pattern, count in counted}, len(rules)
    )
    for rule, accuracy in zip(rules, model.accuracies):
        log.info(
            "The rule %s is right in about %.0f%% of its votes",
            rule.name,
            100 * accuracy,
        )

    quality = model.probability(votes)
    words = F.col("n_words")
    repeated = F.col("n_repeat_words")
    base_failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)
    return signals.withColumns(
        {
            "votes": F.struct(*votes),
            "quality": quality,
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= min_probability),
        }
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """The rows of ``docs``, unchanged, that :func:`judge_quality` keeps."""
    verdicts = evaluate_quality(docs, rules, min_probability)
    rejected = force_shuffle_join(verdicts.filter("NOT kept").select("doc").distinct())
    return lookup_join(key_by_document(docs), rejected, ["doc"], "left_anti").select(
        "row.*"
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """What the rules look at, for each row with its ``doc_id`` and its key ``doc``.

    - ``n_words``, ``n_distinct_words``, and ``word_chars``: the code points in words.
    - ``n_symbols``: characters among ``#*$%&|<>``. ``n_odd_chars``: all characters that prose
      rarely has, and ``n_odd_words``: the words with one. ``n_shouted_words``: words with two
      capitals in a row.
    - ``n_repeat_words``: words in a run of three that the text has more than once.
    - ``n_lines`` with a word; of these, ``n_dup_lines`` equal an earlier one, and
      ``n_closed_lines`` end a sentence.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    closed = F.filter(
        lines,
        lambda line: F.right(F.rtrim(line), F.lit(4)).rlike(
            TERMINAL_PUNCTUATION_PATTERN
        ),
    )
    signals = {
        "n_words": F.size(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": matches(SYMBOL_PATTERN),
        "n_odd_chars": matches(UNUSUAL_CHAR_PATTERN),
        "n_odd_words": matches(UNUSUAL_CHAR_PATTERN + r"\S*"),
        "n_shouted_words": matches(UPPERCASE_WORD_PATTERN),
        "n_repeat_words": _count_repeated_phrase_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_closed_lines": F.size(closed),
    }
    parts = {
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    texts = docs.select(document_key(), text_of().alias("text")).withColumns(parts)
    counts = (value.cast("long").alias(name) for name, value in signals.items())
    return texts.select("doc", "doc.doc_id", *counts)


def _count_repeated_phrase_words(words: Column) -> Column:
    """Sorting brings equal phrases together: first by hash, then the few suspects by spelling."""
    openers = F.slice(words, 1, F.greatest(F.size(words) - PHRASE_WORDS + 1, F.lit(0)))

    def phrase(start: Column) -> list[Column]:
        return [words[start + step] for step in range(PHRASE_WORDS)]

    def hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*phrase(start)), 32).bitwiseOR(start)

    def spelled_out(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF)
        return F.struct(
            F.concat_ws(" ", *phrase(start)).alias("phrase"), start.alias("start")
        )

    suspects = _keep_duplicates(
        F.transform(openers, hash_and_start), lambda x: F.shiftright(x, 32)
    )
    repeated = _keep_duplicates(
        F.transform(suspects, spelled_out), lambda x: x["phrase"]
    )
    covered = F.transform(
        repeated, lambda x: F.sequence(x["start"], x["start"] + PHRASE_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their ``key``, by which they must sort, with another."""

    def twins(ordered: Column) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            return key(item).isin(
                key(F.get(ordered, at - 1)), key(F.get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(items), twins)


def _estimate_vote_rates(
    documents: Mapping[VotePattern, float], assumed: Sequence[float], n_rules: int
) -> VoteRates:
    counts = [[rate * PRIOR_PSEUDOCOUNT for rate in assumed] for _ in range(n_rules)]
    for votes, weight in documents.items():
        for rule, vote in enumerate(votes):
            counts[rule][vote - AGAINST] += weight
    return tuple(tuple(count / sum(own) for count in own) for own in counts)


def _logit(share: float) -> float:
    return math.log(share / (1 - share))


def _expit(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))
