"""Pack documents into training sequences using first-fit decreasing within random groups."""

from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import select_id_and_text
from tallyhouse.llm.tasks import Columns, map_partitions, share
from tallyhouse.llm.tokenizing import CachingEncoder

PIECE_TYPES = {
    "doc_id": "long",
    "start": "long",
    "length": "long",
    "doc_tokens": "long",
    "ids": "binary",
    "sequence_id": "long",
    "offset": "long",
}
ID_TYPE = np.dtype("<u4")
TOKENS_PER_BATCH = 1 << 20
SEQUENCES_PER_PARTITION = 1 << 36
# Above this many groups per task, add tasks regardless of the configured shuffle partition count.
GROUPS_PER_TASK = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    group_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields
    only that id. Every row is a document; duplicates are not removed. A document is split only if
    it exceeds ``capacity``, into full sequences and at most one remainder piece. Pieces shorter
    than ``capacity`` are randomly assigned to groups of ``group_size``. Each group is packed
    independently, longest piece first with ties in assignment order, so a task never holds more
    than one group in memory.

    Return one row per piece: ``doc_id``, ``start`` and ``length`` within the ``doc_tokens``
    of its document, ``ids`` as little-endian unsigned 32-bit integers, and ``offset`` within
    ``sequence_id``. Sequence ids are unique but not consecutive.
    """
    if capacity < 1 or group_size < 1:
        raise ValueError("The capacity and the group size must be positive")
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    encoder = share(spark, CachingEncoder(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sequence_ids = count(TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION)
        pieces = _split_into_pieces(batches, encoder.value, capacity, end_id)
        packed = _pack_pieces(pieces, sequence_ids, capacity, group_size)
        while rows := list(islice(packed, TOKENS_PER_BATCH // capacity + 1)):
            yield dict(zip(PIECE_TYPES, zip(*rows)))

    # Round-robin partitioning also spreads duplicate rows, and is deterministic on task retry.
    n_groups = docs.count() // group_size + 1
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(min(n_groups, shuffle_partitions), n_groups // GROUPS_PER_TASK)
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    shuffled = (
        texts.withColumn("lot", sort_key)
        .repartition(n_partitions)
        .sortWithinPartitions("lot")
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in PIECE_TYPES.items())
    return map_partitions(shuffled, pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble packed pieces into one row per sequence.

    The columns are ``sequence_id``, ``doc_ids``, ``offsets``, ``n_tokens`` and ``ids``. The ids are
    padded to ``capacity`` unless the token count is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = F.rpad("ids", capacity * ID_TYPE.itemsize, padding)
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded)
    )


class TournamentTree:
    """A binary tree over bins in which each node stores the maximum free space in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * 2 * self._first_leaf

    def put(self, size: int) -> tuple[int, int]:
        """Insert an item into the first bin it fits. Return the bin index and the item's offset."""
        free_space, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    encoder: CachingEncoder,
    capacity: int,
    end_id: int,
) -> Iterator[_Piece]:
    for batch in batches:
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id).astype(ID_TYPE, copy=False)
        documents = np.split(ids, (bounds + np.arange(len(bounds)))[1:-1])
        for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), documents):
            for start in range(0, len(token_ids), capacity):
                piece_ids = token_ids[start : start + capacity]
                yield _Piece(
                    doc_id, start, len(piece_ids), len(token_ids), piece_ids.tobytes()
                )


def _pack_pieces(
    pieces: Iterator[_Piece],
    sequence_ids: Iterator[int],
    capacity: int,
    group_size: int,
) -> Iterator[tuple]:
    group = []
    for piece in pieces:
        if piece.length == capacity:
            yield *piece, next(sequence_ids), 0
            continue
        group.append(piece)
        if len(group) == group_size:
            yield from _first_fit_decreasing(group, sequence_ids, capacity)
            group = []
    yield from _first_fit_decreasing(group, sequence_ids, capacity)


def _first_fit_decreasing(
    group: list[_Piece], sequence_ids: Iterator[int], capacity: int
) -> Iterator[tuple]:
    bins = TournamentTree(len(group), capacity)
    bin_sequence_ids = []
    for piece in sorted(group, key=lambda piece: -piece.length):
        bin_index, offset = bins.put(piece.length)
        if bin_index == len(bin_sequence_ids):
            bin_sequence_ids.append(next(sequence_ids))
        yield *piece, bin_sequence_ids[bin_index], offset
