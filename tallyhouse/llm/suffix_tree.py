"""A single shard of a probabilistic suffix tree, stored as arrays for vectorized processing.

The tree's symbols are the frequent words, ``RARE`` for any other word, and ``END``, which ends a
text and is the context of its first word. An *n-gram* is a sequence of symbols, most recent first
and padded with ``NONE``; n-gram arrays hold one per column. A *transition* is an n-gram interpreted
as a symbol and its context. A context's *parent* is that context without its oldest symbol.

No process holds the whole tree; see :mod:`tallyhouse.llm.language_model`.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

NONE, END, RARE, FIRST_WORD = 0, 1, 2, 3


def build_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return the n-gram ending at each symbol of the concatenated texts, with wraparound."""
    return np.stack([np.roll(symbols, lag) for lag in range(length)])


def distinct(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct tuple of ``keys``, in key order, and each row's dense rank.

    Each radix sort pass packs the row positions into the low bits, which keeps the sort stable
    and is several times faster than an argsort.
    """
    size = len(keys[0])
    index_bits = size.bit_length()
    digits = list(_iter_radix_digits(keys, 63 - index_bits))
    order = indices = np.arange(size)
    for digit in digits:
        order = order[
            np.sort(digit[order] << index_bits | indices) & ((1 << index_bits) - 1)
        ]
    is_last = indices == size - 1
    for digit in digits:
        sorted_digit = digit[order]
        is_last[:-1] |= sorted_digit[:-1] != sorted_digit[1:]
    ranks = np.empty(size, np.int64)
    ranks[order] = np.cumsum(is_last) - is_last
    return order[is_last], ranks


def count_transitions(
    ngrams: np.ndarray, counts: np.ndarray, max_depth: int, min_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each depth, yield the transitions seen more than once, their counts and context counts.

    ``ngrams`` must include every n-gram whose context ends in one of the shard's symbol pairs.
    These pairs are the depth-1 transitions; their contexts span shards and get a count of 0 here.
    """
    unique_idx, nodes = distinct(ngrams[1:3])
    context_counts = _sums(nodes, counts)
    repeated = context_counts > 1
    yield ngrams[1:3, unique_idx[repeated]], context_counts[repeated], np.zeros(
        repeated.sum(), np.int64
    )
    for depth in range(2, max_depth + 1):
        if depth > 2:
            _, nodes = distinct([nodes, ngrams[depth]])
            context_counts = _sums(nodes, counts)
        is_candidate = (context_counts[nodes] >= min_count) & (ngrams[depth - 1] != END)
        ngrams = ngrams[:, is_candidate]
        counts = counts[is_candidate]
        nodes = nodes[is_candidate]
        unique_idx, transition_ids = distinct([nodes, ngrams[0]])
        freqs = _sums(transition_ids, counts)
        unique_idx = unique_idx[freqs > 1]
        yield ngrams[: depth + 1, unique_idx], freqs[freqs > 1], context_counts[
            nodes[unique_idx]
        ]


def compute_transition_weights(
    ngrams: np.ndarray,
    counts: np.ndarray,
    context_counts: np.ndarray,
    bigram_probs: np.ndarray,
    smoothing: float,
    min_divergence: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield retained n-grams beyond depth 1, their :class:`Weights`, and whether they are contexts.

    Takes complete subtrees from :func:`count_transitions`, with each transition's depth-1
    probability in ``bigram_probs``. A transition seen ``c`` times in a context seen ``n`` times has
    the discounted probability ``(c - 1) / (n + smoothing)``. The remaining mass, the *backoff*
    ``b``, follows the parent's distribution. If every symbol were only scaled by ``b``, the KL
    divergence would be ``b * log(b)``. Each stored transition adds a correction to that value.
    """
    depths = (ngrams != NONE).sum(axis=0) - 1
    probs = bigram_probs.copy()
    is_significant = np.zeros(len(counts), bool)
    levels = []
    for depth in range(2, depths.max() + 1):
        subtree_idx = np.flatnonzero(depths >= depth)
        _, nodes = distinct(ngrams[1 : depth + 1, subtree_idx])
        _, transition_ids = distinct([nodes, ngrams[0, subtree_idx]])
        at_depth = depths[subtree_idx] == depth
        idx = subtree_idx[at_depth]
        contexts = nodes[at_depth]
        discounted = (counts[idx] - 1) / (context_counts[idx] + smoothing)
        parent_prob = probs[idx]
        backoff = 1 - np.bincount(contexts, discounted)[contexts]
        prob = discounted + backoff * parent_prob
        base_kl = backoff * np.log(backoff)
        kl_delta = np.bincount(
            contexts, prob * np.log(prob / parent_prob) - parent_prob * base_kl
        )
        is_significant[idx] = (
            context_counts[idx] * (base_kl + kl_delta[contexts]) >= min_divergence
        )
        probs[subtree_idx] = np.bincount(transition_ids[at_depth], prob)[transition_ids]
        levels.append(
            (subtree_idx, nodes, idx, contexts, backoff, prob / (backoff * parent_prob))
        )
    for subtree_idx, nodes, idx, contexts, backoff, gain in levels:
        retained = np.flatnonzero(
            np.bincount(nodes, is_significant[subtree_idx])[contexts]
        )
        yield ngrams[:, idx[retained]], np.log10(gain[retained]), False
        unique_idx = retained[distinct([contexts[retained]])[0]]
        yield ngrams[1:, idx[unique_idx]], np.log10(backoff[unique_idx]), True


class Weights:
    """A shard's n-gram weights, summed to get the contexts' share of a text's log10 probability.

    A retained context's weight is the log of its backoff, which scales any symbol that follows it.
    A stored transition's weight is the log ratio of its probability to the backed-off estimate.
    """

    def __init__(self, ngrams: np.ndarray, weights: np.ndarray):
        self._unknown = int(ngrams.max(initial=0)) + 1
        self._levels = []
        lengths = (ngrams != NONE).sum(axis=0)
        nodes = ngrams[0]
        for lag in range(1, len(ngrams)):
            nodes, node_keys = pd.factorize(self._names(nodes, ngrams[lag]))
            node_weights = np.bincount(nodes, weights * (lengths == lag + 1))
            self._levels.append((pd.Index(node_keys), node_weights))

    def of_suffixes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the total weight of each n-gram's suffixes of two or more symbols."""
        ngrams = np.minimum(ngrams, self._unknown)
        totals = np.zeros(ngrams.shape[1])
        matched = np.arange(ngrams.shape[1])
        nodes = ngrams[0]
        for lag, (node_keys, node_weights) in enumerate(self._levels, 1):
            nodes = node_keys.get_indexer(self._names(nodes, ngrams[lag, matched]))
            matched = matched[nodes >= 0]
            nodes = nodes[nodes >= 0]
            totals[matched] += node_weights[nodes]
        return totals

    def _names(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return nodes * (self._unknown + 1) + symbols


def _iter_radix_digits(keys: Sequence[np.ndarray], width: int) -> Iterator[np.ndarray]:
    """Bit-pack non-negative keys and yield ``width``-bit digits, least significant first."""
    digit, free_bits = 0, width
    for key in keys[::-1]:
        key = key.astype(np.int64, copy=False)
        key_bits = int(key.max(initial=0)).bit_length()
        while key_bits > free_bits:
            yield digit | (key & ((1 << free_bits) - 1)) << (width - free_bits)
            key = key >> free_bits
            key_bits = key_bits - free_bits
            digit = 0
            free_bits = width
        digit = digit | key << (width - free_bits)
        free_bits = free_bits - key_bits
    yield digit


def _sums(group_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, counts).astype(np.int64)
