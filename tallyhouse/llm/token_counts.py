"""Incremental token counts that apply edits without re-encoding whole documents.

A *token index* has one row per document: ``doc_id``, ``text``, ``n_tokens``, and a segment tree in
``tree_chars`` and ``tree_tokens``. The leaves are short runs of whole pre-tokens, and each node
stores its subtree's character and token counts. ``added_tokens`` is the change in token count from
the last update, and ``encoded_chars`` is the number of characters that update encoded. The index
is a regular table that can be persisted and updated as edits arrive.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import islice, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import doc_id, select_id_and_text, text_of
from tallyhouse.llm.tasks import Columns, map_batches, share
from tallyhouse.llm.tokenizing import CachingEncoder
from tallyhouse.operators.keyed import lookup_join

INDEX_SCHEMA = """
    doc_id long, text string, n_tokens long, added_tokens long, encoded_chars long,
    tree_chars array<int>, tree_tokens array<int>
"""
LEAF_CHARS = 128

Leaf = tuple[int, int]


def build_token_index(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Compute each document's token count and segment tree. Null or empty text has 0 tokens."""
    encoder = share(docs.sparkSession, CachingEncoder(tokenizer_path))

    def index_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        trees = map(SegmentTree.over, _build_leaves(texts, encoder.value))
        documents = [
            _Document(text, tree, len(text)) for text, tree in zip(texts, trees)
        ]
        return _build_index_columns(batch["doc_id"], documents, tokens_before=0)

    return map_batches(select_id_and_text(docs), index_batch, INDEX_SCHEMA)


def apply_edits(
    index: DataFrame, edits: Column, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply each row's ``edits`` to the token index. The resulting counts match a full rebuild.

    ``edits`` is an array of structs, each replacing ``length`` characters at the zero-based offset
    ``start`` with ``replacement``. Edits apply in order, each to the result of the previous one.
    Ranges are clipped to the text, null numbers default to 0, a null replacement is empty, and a
    null array is a no-op. The tokenizer must be the one that built the index.
    """
    encoder = share(index.sparkSession, CachingEncoder(tokenizer_path))

    def normalize_edit(edit: Column) -> Column:
        range_cols = (
            F.greatest(edit[name], F.lit(0)).alias(name) for name in ("start", "length")
        )
        return F.struct(*range_cols, text_of(edit["replacement"]).alias("replacement"))

    def update_batch(batch: pa.RecordBatch) -> Columns:
        texts, chars, tokens, edits = (
            batch[name].to_pylist()
            for name in ("text", "tree_chars", "tree_tokens", "edits")
        )
        trees = map(SegmentTree, chars, tokens)
        documents = [
            _Document(text, tree, 0, ops)
            for text, tree, ops in zip(texts, trees, edits)
        ]
        _apply_edits_in_batches(documents, encoder.value)
        return _build_index_columns(
            batch["doc_id"], documents, batch["n_tokens"].to_numpy()
        )

    edits_col = F.coalesce(F.transform(edits, normalize_edit), F.array()).alias("edits")
    with_edits = index.select(
        "doc_id", "text", "n_tokens", "tree_chars", "tree_tokens", edits_col
    )
    return map_batches(with_edits, update_batch, INDEX_SCHEMA)


def apply_edit_log(
    index: DataFrame, edit_log: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Run :func:`apply_edits` from a log with one edit per row, plus ``doc_id`` and ``edit_no``.

    Each document's edits are ordered by ``edit_no``, then ``start``. Duplicate rows apply once,
    and edits with null or unknown ids are ignored.
    """
    edit = F.struct("edit_no", "start", "length", "replacement")
    edits_by_doc = edit_log.groupBy(doc_id()).agg(
        F.sort_array(F.collect_set(edit)).alias("edits")
    )
    with_edits = lookup_join(index.drop("edits"), edits_by_doc, ["doc_id"])
    return apply_edits(with_edits, F.col("edits"), tokenizer_path)


@dataclass
class SegmentTree:
    """Character and token sums in heap order: the root is 1, ``n`` has children ``2n``, ``2n + 1``.

    Unused leaves hold zeros and may appear at any position.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[Leaf]) -> "SegmentTree":
        """Build a tree from (character count, token count) leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = [0] * 2 * width, [0] * 2 * width
        for node, leaf in enumerate(leaves, width):
            chars[node], tokens[node] = leaf
        tree = cls(chars, tokens)
        tree._sum_above(width, 2 * width - 1)
        return tree

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf at or nearest to a character position, and the leaf's start offset."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, first: int, last: int, leaves: list[Leaf]) -> None:
        """Replace nodes ``first`` through ``last`` with new leaves and recompute the sums."""
        slots = range(first, last + 1)
        if len(leaves) == len(slots) + 1:
            leaves = [*leaves[:-2], tuple(map(sum, zip(*leaves[-2:])))]
        if len(leaves) <= len(slots):
            for node, leaf in zip_longest(slots, leaves, fillvalue=(0, 0)):
                self.chars[node], self.tokens[node] = leaf
            self._sum_above(first, last)
        else:
            nodes = list(zip(self.chars, self.tokens))
            all_leaves = [*nodes[len(nodes) // 2 : first], *leaves, *nodes[last + 1 :]]
            rebuilt = SegmentTree.over([leaf for leaf in all_leaves if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _sum_above(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


@dataclass
class _Document:
    text: str
    tree: SegmentTree
    encoded_chars: int
    edits: list[dict] = field(default_factory=list)

    def splice(self, start: int, length: int, replacement: str) -> tuple[int, int, str]:
        """Edit the text and return the first and last affected leaves and that region's new text.

        A leaf boundary depends on the characters on both sides of it. The region therefore includes
        the leaves holding the characters next to the edit, so its outer boundaries stay valid.
        """
        start, end = min(start, len(self.text)), min(start + length, len(self.text))
        (first, region_start), (last, last_start) = map(
            self.tree.leaf_at, (start - 1, end)
        )
        region_end = last_start + self.tree.chars[last]
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:start] + replacement + self.text[end:]
        self.encoded_chars += len(region)
        return first, last, region


def _apply_edits_in_batches(
    documents: list[_Document], encoder: CachingEncoder
) -> None:
    """Apply one edit per document per pass, so each pass encodes its regions in a single batch."""
    edit_idx = 0
    while documents := [doc for doc in documents if edit_idx < len(doc.edits)]:
        firsts, lasts, regions = zip(
            *(doc.splice(**doc.edits[edit_idx]) for doc in documents)
        )
        for doc, first, last, leaves in zip(
            documents, firsts, lasts, _build_leaves(regions, encoder)
        ):
            doc.tree.replace(first, last, leaves)
        edit_idx += 1


def _build_leaves(texts: Iterable[str], encoder: CachingEncoder) -> list[list[Leaf]]:
    segments_by_text = [encoder.segments(text, LEAF_CHARS) for text in texts]
    all_segments = [segment for segments in segments_by_text for segment in segments]
    leaves = zip(map(len, all_segments), encoder.count(all_segments))
    return [list(islice(leaves, len(segments))) for segments in segments_by_text]


def _build_index_columns(
    doc_ids: pa.Array, documents: list[_Document], tokens_before: np.ndarray | int
) -> Columns:
    n_tokens = np.array([doc.tree.tokens[1] for doc in documents])
    return {
        "doc_id": doc_ids,
        "text": [doc.text for doc in documents],
        "n_tokens": n_tokens,
        "added_tokens": n_tokens - tokens_before,
        "encoded_chars": [doc.encoded_chars for doc in documents],
        "tree_chars": [doc.tree.chars for doc in documents],
        "tree_tokens": [doc.tree.tokens for doc in documents],
    }
