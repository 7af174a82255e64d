"""NumPy and Arrow helpers for processing text and ragged arrays on executors.

Variable-length lists are concatenated into one flat array. For ``n`` lists, ``offsets`` has
``n + 1`` entries, and list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = np.minimum(values[:-shift], values[shift:])
        current_size += shift
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64_view(data: bytes | np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view of each overlapping eight-byte window as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (as ``dtype``) and offsets of a string or binary column with no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def build_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from values and offsets. Inverse of :func:`flatten_binary_column`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split ASCII-lowercased texts into words. Return the vocabulary, word ids and offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return words.dictionary, words.indices.to_numpy(), offsets


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each ASCII-lowercased word, and the per-text offsets."""
    vocab, word_ids, offsets = split_words(texts)
    vocab_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab)
    )
    return hashes[word_ids], offsets


def build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's word shingles.

    A text with fewer than ``shingle_size`` words yields a single shingle of all its words. A text
    with no words yields none.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    starts = concat_ranges(offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for idx in (starts + step for step in range(shingle_size)):
        hashes = np.where(
            idx < ends, splitmix64(hashes + word_hashes.take(idx, mode="clip")), hashes
        )
    return [
        sorted_distinct(shingles)
        for shingles in np.split(hashes, np.cumsum(counts)[:-1])
    ]


def compress(values: np.ndarray) -> bytes:
    """Compress a numeric array with Zstandard, byte-shuffling it so small values compress well.

    All-zero high-order byte planes are dropped. The first output byte is the number of planes kept.
    """
    max_value = int(values.view(f"<u{values.itemsize}").max(initial=1))
    num_planes = (max_value.bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T[:num_planes]
    return bytes([num_planes]) + zstandard.compress(planes.copy().tobytes(), 1)


def decompress(data: bytes, dtype) -> np.ndarray:
    """Decompress the output of :func:`compress` into an array of ``dtype``."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = np.zeros(planes.shape[1], dtype)
    for byte_index, plane in enumerate(planes):
        values.view(np.uint8)[byte_index :: values.itemsize] = plane
    return values
