import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.token_counts import apply_edit_log, apply_edits, build_token_index
from tallyhouse.llm.tokenizing import CachingEncoder
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.brute_force import token_ids, tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

EDIT_LOG_SCHEMA = "doc_id long, edit_no int, start int, length int, replacement string"
FRAGMENTS = [*"  \n\n\t\r.,'st1Aé海🍣\x1c\x85\xa0   　", "ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_segmentation_preserves_token_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [tokens.tolist() for tokens in np.split(ids, offsets)[1:-1]] == list(
        map(token_ids, texts)
    )
    for text in texts:
        assert sum(map(token_ids, encoder.segments(text, 2)), []) == token_ids(text)


def test_skips_segmentation_for_other_tokenizers():
    filename = "word_bpe_49k.json"
    text = "Two  Words, and\nmore."
    word_encoder = CachingEncoder(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    assert word_encoder.segments(text, 2) == [text]
    assert word_encoder.count([text]) == [
        len(tokenizer(filename).encode(text, add_special_tokens=False))
    ]


def test_incremental_counts_match_full_retokenization(spark):
    rng = Random(1)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(prose(rng, n) for n in (30, 200, 900))])
    )
    index_df = build_token_index(documents(spark, texts))
    for _ in range(2):
        edit_log = []
        for doc_id in texts:
            for edit_no in range(25):
                text = texts[doc_id] or ""
                start = rng.randint(0, len(text) + 2)
                length = rng.choice([0, 1, 9, 400])
                replacement = "".join(
                    rng.choices(FRAGMENTS, k=rng.choice([0, 1, 5, 500]))
                )
                texts[doc_id] = text[:start] + replacement + text[start + length :]
                edit_log.append((doc_id, edit_no, start, length, replacement))
        index_df = apply_edit_log(
            index_df, create_df(spark, EDIT_LOG_SCHEMA, edit_log[::-1])
        )
    expected = [(doc_id, text, len(token_ids(text))) for doc_id, text in texts.items()]
    assert collect_sorted_rows(index_df, "doc_id", "text", "n_tokens") == expected
    for text, tree_chars, tree_tokens in collect_sorted_rows(
        index_df, "text", "tree_chars", "tree_tokens"
    ):
        assert tree_chars[1] == len(text)
        for tree in (tree_chars, tree_tokens):
            assert all(
                tree[n] == tree[2 * n] + tree[2 * n + 1]
                for n in range(1, len(tree) // 2)
            )


def test_small_edit_to_long_text_retokenizes_few_characters(spark):
    text = prose(Random(2), 100_000)
    edit = F.expr(
        "array(named_struct('start', 300000, 'length', 3, 'replacement', ' new words'))"
    )
    edited_row = apply_edits(
        build_token_index(documents(spark, {1: text})), edit
    ).first()
    assert edited_row.n_tokens == len(token_ids(edited_row.text))
    assert edited_row.n_tokens - edited_row.added_tokens == len(token_ids(text))
    assert edited_row.encoded_chars < 400


def test_handles_nulls_duplicates_and_out_of_range_edits(spark):
    index_df = build_token_index(
        documents(spark, [(1, "a b"), (1, "a b"), (2, None), (None, "c")])
    )
    edit_log = [
        (1, 1, -5, None, "z "),
        (1, 1, -5, None, "z "),
        (1, 2, 2, 2**31 - 1, None),
        (None, 1, 0, 1, ""),
        (9, 1, 0, 0, "x"),
    ]
    edited_df = apply_edit_log(index_df, create_df(spark, EDIT_LOG_SCHEMA, edit_log))
    assert collect_sorted_rows(edited_df, "doc_id", "text", "n_tokens") == [
        (None, "c", 1),
        (1, "z ", 2),
        (1, "z ", 2),
        (2, "", 0),
    ]
    assert build_token_index(documents(spark, {})).isEmpty()
