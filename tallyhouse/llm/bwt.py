"""Build and merge Burrows-Wheeler transforms (BWTs) of byte string collections.

Merging follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and
derives longest common prefix (LCP) values during refinement, as in Egidi and Manzini, "Lightweight
BWT and LCP merging via the Gap algorithm" (2017). Those algorithms refine the interleave by one
symbol per pass; this implementation uses prefix doubling, so 200 symbols take eight passes.

A *row* is a suffix's index in its collection's suffix array. Bytes are incremented by one, which
cannot overflow for UTF-8, to reserve 0 as the string terminator.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, sliding_uint64_view, concat_ranges

SAMPLE_STEP = 64


class Transform(NamedTuple):
    """A BWT: the symbol before each sorted suffix, and the row of every 64th suffix per string."""

    symbols: np.ndarray
    sampled_rows: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> "Transform":
        """Build the BWT of one shard of non-empty strings."""
        text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
        suffix_array = _build_suffix_array(text)
        rows = np.empty(len(text), np.int32)
        rows[suffix_array] = np.arange(len(text))
        lengths = np.array([len(string) for string in strings])
        string_ids, offsets = _sample_suffixes(lengths)
        return cls(
            text[suffix_array - 1],
            rows[lengths_to_offsets(lengths + 1)[string_ids] + offsets],
        )


class BwtMerger:
    """Merges BWTs without the original text. Rows are numbered consecutively across the inputs."""

    def __init__(self, transforms: Sequence[Transform]):
        offsets = lengths_to_offsets([len(bwt.symbols) for bwt in transforms])
        shards = list(zip(transforms, offsets))
        # Psi (inverse LF mapping): the k-th suffix starting with a symbol maps to the row of that
        # symbol's k-th occurrence in the BWT.
        psi = [
            np.argsort(bwt.symbols, kind="stable") + offset for bwt, offset in shards
        ]
        psi = np.concatenate(psi)
        self._first = np.concatenate([bwt.symbols for bwt in transforms])[psi]
        self._next = np.where(self._first == 0, np.arange(len(psi)), psi)
        self._sampled = np.concatenate(
            [bwt.sampled_rows + offset for bwt, offset in shards]
        )

    def interleave(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all rows sorted by their first ``depth`` symbols, and their LCP lower bounds.

        Each bound is the longest prefix length, among those the passes compared, at which a row
        still matched the previous one. Strings are treated as zero-padded past their end.

        Rows with equal prefixes form a block. Each pass sorts the rows of a block by the block of
        their remaining suffix. Each BWT's rows are already in that order, so the stable sort only
        has to merge one ascending run per BWT.
        """
        blocks = np.zeros(len(self._next), np.int64)
        jump = np.arange(len(self._next))
        prefix_len = 0
        lcp = np.zeros(len(blocks), np.int32)
        for bit in f"{depth:b}":
            keys = blocks * len(blocks) + blocks[jump]
            jump = jump[jump]
            prefix_len = 2 * prefix_len
            if bit == "1":
                keys = keys << 8 | self._first[jump]
                jump = self._next[jump]
                prefix_len = prefix_len + 1
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            is_tied = keys[1:] == keys[:-1]
            np.copyto(lcp[1:], prefix_len, where=is_tied)
            blocks[order] = lengths_to_offsets(~is_tied)
        return order, lcp

    def rows(self, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the rows of the first ``counts[i]`` suffixes of each string, in text order."""
        string_ids, offsets = _sample_suffixes(lengths)
        rows_by_step = [self._sampled]
        for _ in range(1, SAMPLE_STEP):
            rows_by_step.append(self._next[rows_by_step[-1]])
        return np.array(rows_by_step).T[
            np.arange(SAMPLE_STEP) < (counts[string_ids] - offsets)[:, None]
        ]


def _sample_suffixes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and offset of each sampled suffix."""
    counts = -(-lengths // SAMPLE_STEP)
    return (
        np.repeat(np.arange(len(lengths)), counts),
        concat_ranges(0 * counts, counts) * SAMPLE_STEP,
    )


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling from eight symbols, re-sorting only tied suffixes."""
    size, depth = len(text), 8
    keys = sliding_uint64_view(np.pad(text, (0, 7)), ">").astype(np.uint64)
    suffix_array = np.arange(size)
    tied_rows = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while len(tied_rows):
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        tied_suffixes = suffix_array[tied_rows][order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied_rows] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(tied_rows * is_boundary[:-1]) + 1
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied_rows = tied_rows[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = (
            ranks[tied_suffixes] * (size + 1)
            + ranks[np.minimum(tied_suffixes + depth, size)]
        )
        depth *= 2
    return suffix_array
