"""Task-local similarity join by simultaneous traversal of two signature trees.

Each leaf is a set with a bitmap of its tokens. Each internal node stores the OR of its descendants'
bitmaps and their size range. These give an upper bound on the intersection of any two sets under a
pair of nodes, and pairs that cannot meet the threshold are pruned. The remaining leaf pairs are
verified token by token, unless their overlap on the most frequent tokens is already sufficient.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
)

FANOUT = 4
BITS_PER_TOKEN = 4
# Node pairs are processed in batches whose bitmaps total this many 64-bit words.
RUN_WORDS = 1 << 20


class FlatSets:
    """Sets stored as a flat array with offsets, using zero-based token ids.

    Tokens unique to one set count towards its size but are dropped, as they cannot overlap.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        _, token_ids, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = (frequencies > 1)[token_ids]
        self.sizes = np.diff(offsets)
        self.n_tokens = int((frequencies > 1).sum())
        self.tokens = lengths_to_offsets(frequencies > 1)[token_ids[is_shared]]
        self.bounds = lengths_to_offsets(is_shared)[offsets]

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size for each pair of set indices."""
        sizes = np.zeros(len(left), np.int64)
        if not self.n_tokens:
            return sizes
        in_left_set = np.zeros(self.n_tokens, bool)
        order = np.argsort(left)
        starts = self.bounds[right]
        lengths = self.bounds[right + 1] - self.bounds[right]
        for pairs in np.split(order, find_run_starts(left[order]))[1:]:
            set_idx = left[pairs[0]]
            left_tokens = self.tokens[self.bounds[set_idx] : self.bounds[set_idx + 1]]
            in_left_set[left_tokens] = True
            in_both = in_left_set[
                self.tokens[concat_ranges(starts[pairs], lengths[pairs])]
            ]
            sizes[pairs] = np.diff(
                lengths_to_offsets(in_both)[lengths_to_offsets(lengths[pairs])]
            )
            in_left_set[left_tokens] = False
        return sizes

    def widespread_bitmaps(self) -> np.ndarray:
        """Build each set's bitmap of the most frequent tokens, about twice the mean set size wide.

        Each token has its own bit, so counting common bits gives a lower bound on the intersection.
        """
        n_bits = 64 * (2 * len(self.tokens) // max(len(self.sizes), 1) // 64 + 1)
        ranks = np.empty(self.n_tokens, np.int64)
        ranks[np.argsort(-np.bincount(self.tokens))] = np.arange(self.n_tokens)
        bit_idx = ranks[self.tokens]
        bits = np.zeros((len(self.sizes), n_bits), bool)
        bits[
            offsets_to_parent_indices(self.bounds)[bit_idx < n_bits],
            bit_idx[bit_idx < n_bits],
        ] = True
        return np.packbits(bits, axis=1).view(np.uint64)


class Level(NamedTuple):
    """The nodes of one tree level. ``hidden`` is the maximum number of bit collisions in a set."""

    bitmap: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def above(self) -> "Level":
        """Build the parent level."""
        starts = np.arange(0, len(self.bitmap), FANOUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return Level(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )

    def nodes(self, indices: np.ndarray) -> "Level":
        """Select the nodes at the given indices."""
        return Level(*(field[indices] for field in self))


def similar_pairs(
    sets: FlatSets,
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
    is_wanted: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all left-right set pairs with Jaccard similarity at least ``threshold``.

    ``left`` and ``right`` hold set indices, ideally with similar sets adjacent. If both are the
    same object (a self-join), each pair of distinct sets appears once. ``is_wanted`` filters each
    batch of candidates before verification.
    """
    bitmaps = sets.widespread_bitmaps()
    for left_idx, right_idx in candidate_pairs(sets, left, right, threshold):
        if is_wanted:
            mask = is_wanted(left_idx, right_idx)
            left_idx = left_idx[mask]
            right_idx = right_idx[mask]
        size_sums = sets.sizes[left_idx] + sets.sizes[right_idx]
        is_similar = _meets_jaccard_threshold(
            _count_common_bits(bitmaps[left_idx], bitmaps[right_idx]),
            size_sums,
            threshold,
        )
        to_verify = np.flatnonzero(~is_similar)
        overlaps = sets.overlaps(left_idx[to_verify], right_idx[to_verify])
        is_similar[to_verify] = _meets_jaccard_threshold(
            overlaps, size_sums[to_verify], threshold
        )
        yield left_idx[is_similar], right_idx[is_similar]


def candidate_pairs(
    sets: FlatSets, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the leaf pairs that remain after pruning; see :func:`similar_pairs`."""
    if not (len(left) and len(right)):
        return
    leaves = _build_leaf_level(sets)
    levels = [(leaves.nodes(left), leaves.nodes(right))]
    while max(len(side.bitmap) for side in levels[-1]) > 1:
        levels.append(tuple(side.above() for side in levels[-1]))
    batch_size = RUN_WORDS // (leaves.bitmap.shape[1] + FANOUT**2) + 1
    left_child_offsets, right_child_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)

    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, left_idx, right_idx = stack.pop()
        left_level, right_level = levels[height]
        is_valid = (left_idx < len(left_level.bitmap)) & (
            right_idx < len(right_level.bitmap)
        )
        if left is right:
            is_valid &= left_idx <= right_idx if height else left_idx < right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        is_candidate = _may_meet_threshold(
            left_level.nodes(left_idx), right_level.nodes(right_idx), threshold
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if height == 0:
            yield left[left_idx], right[right_idx]
            continue
        left_idx = (left_idx[:, None] * FANOUT + left_child_offsets).ravel()
        right_idx = (right_idx[:, None] * FANOUT + right_child_offsets).ravel()
        for i in range(0, len(left_idx), batch_size):
            stack.append(
                (
                    height - 1,
                    left_idx[i : i + batch_size],
                    right_idx[i : i + batch_size],
                )
            )


def _build_leaf_level(sets: FlatSets) -> Level:
    width = min(sets.n_tokens, int(BITS_PER_TOKEN * sets.sizes.mean())) // 64 + 1
    bits = np.zeros((len(sets.sizes), 64 * width), bool)
    bits[offsets_to_parent_indices(sets.bounds), sets.tokens % bits.shape[1]] = True
    n_collisions = np.diff(sets.bounds) - bits.sum(axis=1)
    return Level(
        np.packbits(bits, axis=1).view(np.uint64), sets.sizes, sets.sizes, n_collisions
    )


def _may_meet_threshold(left: Level, right: Level, threshold: Fraction) -> np.ndarray:
    bitmap_bound = _count_common_bits(left.bitmap, right.bitmap) + np.minimum(
        left.hidden, right.hidden
    )
    size_bound = np.minimum(left.largest, right.largest)
    return _meets_jaccard_threshold(
        np.minimum(bitmap_bound, size_bound), left.smallest + right.smallest, threshold
    )


def _count_common_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left & right).sum(axis=1, dtype=np.int64)


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )
