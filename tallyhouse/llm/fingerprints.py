"""Similarity digests built from a text's statistically improbable byte windows.

The method is from Roussev, "Data Fingerprinting with Similarity Digests" (2010). Windows are ranked
by how rare their entropy is in the corpus. Those that outrank their neighbours often enough are
selected as features and inserted into a chain of Bloom filters, so texts with common passages set
the same bits.

Fingerprints are only comparable if computed with the same ranks, so store the ranks with them.
"""

import base64
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64_view,
    concat_ranges,
    find_run_starts,
    splitmix64,
    sliding_minimum,
)
from tallyhouse.llm.documents import text_of
from tallyhouse.llm.tasks import Columns, limit_arrow_batch_size, map_batches

WINDOW = 32
ENTROPY_CLASSES = 1000
# A window is a feature if it ranks first in at least this many of the 32 runs of 32 windows that
# contain it.
MIN_POPULARITY = 8
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
# An overlap is significant if it exceeds chance by at least this many standard deviations and bits.
MIN_SIGNIFICANCE = 4
# Texts are processed in batches of about this size so that they fit in the CPU cache.
BATCH_BYTES = 1 << 16


def rank_entropy_classes(docs: DataFrame) -> list[int]:
    """Rank the entropy classes by their window count across the corpus, rarest first.

    Ties are broken by descending entropy. In an empty corpus, all classes are tied.
    """

    def count_windows(batch: pa.RecordBatch) -> Columns:
        chunks = _iter_byte_batches(batch["text"])
        counts = sum(
            np.bincount(_compute_entropy_classes(*chunk), minlength=ENTROPY_CLASSES + 1)
            for chunk in chunks
        )
        return {
            "entropy": np.arange(ENTROPY_CLASSES),
            "windows": counts[:ENTROPY_CLASSES],
        }

    batch_counts = map_batches(
        docs.select(text_of().alias("text")),
        count_windows,
        "entropy long, windows long",
    )
    window_counts = dict(batch_counts.groupBy("entropy").sum("windows").collect())
    order = sorted(
        range(ENTROPY_CLASSES),
        key=lambda entropy: (window_counts.get(entropy, 0), -entropy),
    )
    return np.argsort(order).tolist()


def with_fingerprints(
    df: DataFrame, ranks: Sequence[int], text_columns: Mapping[str, Column | str]
) -> DataFrame:
    """Add or replace a fingerprint column for each entry of ``text_columns``.

    A fingerprint is a Base64-encoded Bloom filter chain, about 340 characters per 4 kB of text. It
    depends only on the text and the ranks from :func:`rank_entropy_classes`. A text shorter than
    one window, including a null or empty text, produces a single feature.
    """
    limit_arrow_batch_size(df.sparkSession)
    precedence = np.array([*ranks, ENTROPY_CLASSES])

    @F.arrow_udf("array<string>")
    def compute_fingerprints(text_lists: pa.Array) -> pa.Array:
        encoded = text_lists.flatten().dictionary_encode()
        chunks = _iter_byte_batches(encoded.dictionary)
        chains = [
            chain
            for chunk in chunks
            for chain in _build_filter_chains(*chunk, precedence)
        ]
        fingerprints = pa.array(map(base64.b64encode, chains), pa.string()).take(
            encoded.indices
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(text_lists.value_lengths().to_numpy()), fingerprints
        )

    fingerprints = compute_fingerprints(F.array(*map(text_of, text_columns.values())))
    return df.withColumns(
        {name: fingerprints[i] for i, name in enumerate(text_columns)}
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the fraction of features shared by two fingerprinted texts, from 0 to 1.

    The score is symmetric, 1 for equal fingerprints, and null if either is null.
    """

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_similarity, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return compare(first, second)


def _iter_byte_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of texts as bytes and offsets, padding short texts with a non-UTF-8 byte."""
    padded = [
        text.ljust(WINDOW, b"\xff")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) for text in padded])
    split_points = [*find_run_starts(offsets[:-1] // BATCH_BYTES), len(padded)]
    for start, end in zip(split_points, split_points[1:]):
        data = np.frombuffer(b"".join(padded[start:end]), np.uint8)
        yield data, offsets[start : end + 1] - offsets[start]


def _compute_entropy_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each window's entropy class, or ``ENTROPY_CLASSES`` if it crosses a text boundary.

    Entropy is derived from a rolling sum of ``c * log2(c)`` over the window's byte counts. Each
    byte entering or leaving the window updates the sum based on that byte's current count. Integer
    sums avoid rounding drift, so a window's class does not depend on the preceding data.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += equal
        matches_after[:-distance] += equal
    counts = np.arange(WINDOW + 1)
    terms = counts * np.log2(np.maximum(counts, 1))
    increments = np.diff(
        np.rint(terms / terms[-1] * ((ENTROPY_CLASSES - 1) << 16))
    ).astype(np.int32)
    deltas = increments.take(matches_before)
    deltas[WINDOW:] -= increments.take(matches_after[:-WINDOW])
    classes = ENTROPY_CLASSES - 1 - (np.cumsum(deltas)[WINDOW - 1 :] >> 16)
    classes[(offsets[1:-1, None] - np.arange(1, WINDOW)).ravel()] = ENTROPY_CLASSES
    return classes


def _extract_features(
    data: np.ndarray, offsets: np.ndarray, precedence: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature hashes in order of occurrence, and their text indices.

    The 31 consecutive windows that cross a text boundary rank last, so no run of 32 contains valid
    windows from two texts.
    """
    ranks = precedence[_compute_entropy_classes(data, offsets)]
    ranks = np.pad(ranks, WINDOW - 1, constant_values=ENTROPY_CLASSES)
    minima = sliding_minimum(ranks << 32 | np.arange(len(ranks)), WINDOW)
    run_starts = find_run_starts(minima)
    popular_runs = run_starts[np.diff(run_starts, append=len(minima)) >= MIN_POPULARITY]
    feature_starts = (minima[popular_runs] & 0xFFFFFFFF) - (WINDOW - 1)

    words = sliding_uint64_view(data)
    hashes = np.ones(len(feature_starts), np.uint64)
    for word_offset in range(0, WINDOW, 8):
        hashes = splitmix64(hashes + words[feature_starts + word_offset])
    text_indices = np.searchsorted(offsets, feature_starts, "right") - 1
    unique_indices = np.sort(
        np.unique(hashes + text_indices.astype(np.uint64), return_index=True)[1]
    )
    return hashes[unique_indices], text_indices[unique_indices]


def _build_filter_chains(
    data: np.ndarray, offsets: np.ndarray, precedence: np.ndarray
) -> list[bytes]:
    """Build each text's Bloom filter chain, starting a new filter when the current one is full."""
    hashes, text_indices = _extract_features(data, offsets, precedence)
    counts = np.bincount(text_indices)
    chain_offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
    filter_indices = (
        concat_ranges(chain_offsets[:-1] * FEATURES_PER_FILTER, counts)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit = np.divmod(hashes, FILTER_BITS)
        bits[filter_indices, bit] = True
    return [
        chain.tobytes()
        for chain in np.split(np.packbits(bits, axis=1), chain_offsets[1:-1])
    ]


def _compute_similarity(first: str | None, second: str | None) -> float | None:
    if first is None or second is None:
        return None
    if first == second:
        return 1.0
    left, right = (
        np.frombuffer(base64.b64decode(fingerprint), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for fingerprint in (first, second)
    )
    total_bits = _count_set_bits(left).sum() + _count_set_bits(right).sum()
    return min(
        (_count_matching_bits(left, right) + _count_matching_bits(right, left))
        / total_bits,
        1.0,
    )


def _count_matching_bits(source: np.ndarray, target: np.ndarray) -> float:
    """Count the bits each source filter shares with its best target match, corrected for chance.

    Edits can shift features between filters, so each candidate is the union of two adjacent ones.
    """
    candidates = target[1:] | target[:-1] if len(target) > 1 else target
    density = _count_set_bits(candidates) / FILTER_BITS
    matching_bits = 0.0
    for source_filter, n_bits in zip(source, _count_set_bits(source)):
        excess = _count_set_bits(candidates & source_filter) - n_bits * density
        stddev = np.sqrt(np.maximum(n_bits * density * (1 - density), 1))
        matching_bits += np.max(
            excess / (1 - density), where=excess >= MIN_SIGNIFICANCE * stddev, initial=0
        )
    return matching_bits


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)
