from collections import Counter
from random import Random

import numpy as np

from tallyhouse.llm.packing import TournamentTree, assemble_sequences, pack_documents
from tallyhouse.llm.staging import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import token_ids
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_tournament_tree_finds_first_fit_bin():
    rng = Random(1)
    tree = TournamentTree(300, 100)
    bin_loads = [0] * 300
    for size in (rng.randint(1, 100) for _ in range(300)):
        first_fit = next(i for i, load in enumerate(bin_loads) if load + size <= 100)
        assert tree.put(size) == (first_fit, bin_loads[first_fit])
        bin_loads[first_fit] += size


def test_packs_each_token_exactly_once_with_low_padding(spark):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *(prose(rng, n % 70) for n in range(400)),
    ]
    docs = documents(spark, enumerate(texts))
    chunks_df = materialize(pack_documents(docs, capacity=128, group_size=100))

    reconstructed, sequences = {}, {}
    for doc_id, start, total, ids in collect_sorted_rows(
        chunks_df, "doc_id", "start", "doc_tokens", "ids"
    ):
        assert start == len(reconstructed.setdefault((doc_id, total), []))
        reconstructed[doc_id, total] += unpack_token_ids(ids)
    expected_ids = [[*token_ids(text), 0] for text in texts]
    assert reconstructed == {
        (doc_id, len(ids)): ids for doc_id, ids in enumerate(expected_ids)
    }

    for sequence_id, offset, ids in collect_sorted_rows(
        chunks_df, "sequence_id", "offset", "ids"
    ):
        assert offset == len(sequences.setdefault(sequence_id, []))
        sequences[sequence_id] += unpack_token_ids(ids)
    assert max(map(len, sequences.values())) == 128
    assert len(sequences) < 1.02 * sum(map(len, expected_ids)) / 128
    for sequence_id, ids in collect_sorted_rows(
        assemble_sequences(chunks_df, 128, 7), "sequence_id", "ids"
    ):
        unpadded = sequences[sequence_id]
        assert unpack_token_ids(ids) == unpadded + [7] * (
            0 if len(unpadded).bit_count() == 1 else 128 - len(unpadded)
        )


def test_packing_uses_first_fit_decreasing(spark):
    docs = documents(spark, {size: " a" * (size - 1) for size in (2, 3, 4, 5, 7)})
    chunks_df = pack_documents(docs, capacity=10)
    assert collect_sorted_rows(assemble_sequences(chunks_df, 10), "doc_ids") == [
        ([2],),
        ([5, 4],),
        ([7, 3],),
    ]


def test_duplicate_rows_are_all_packed_and_distributed_across_groups(spark):
    docs = documents(spark, [(1, "same")] * 300 + [(None, None)])
    chunks = collect_sorted_rows(
        pack_documents(docs, group_size=100), "doc_id", "sequence_id", "offset"
    )
    assert Counter(doc_id for doc_id, *_ in chunks) == {1: 300, None: 1}
    assert len(set(chunks)) == 301
    assert max(Counter(sequence_id for _, sequence_id, _ in chunks).values()) <= 100
    assert pack_documents(documents(spark, {})).isEmpty()


def test_partition_count_scales_with_corpus_size(spark):
    docs = documents(spark, dict.fromkeys(range(640), "word"))
    chunks_df = pack_documents(docs, group_size=2).selectExpr(
        "doc_id", "spark_partition_id() AS task"
    )
    doc_ids, partition_ids = zip(*collect_sorted_rows(chunks_df))
    assert sorted(doc_ids) == list(range(640)) and len(set(partition_ids)) == 5
