"""Cached tokenization from a ``tokenizers`` definition, encoding each distinct word only once.

Byte-level BPE first splits a text into pre-tokens and never merges across them. A text can
therefore be split at any guaranteed pre-token boundary and the parts encoded independently. Two
kinds of boundary suffice here: before a space or line feed that follows a non-whitespace
character, and between an ASCII letter and a full stop or comma.
"""

import json
import os
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import Model

from tallyhouse.llm.arrays import (
    build_binary_column,
    lengths_to_offsets,
    flatten_binary_column,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 64 << 20
BYTES_PER_ENTRY = 120

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Byte-level vocabularies map these bytes to U+0100 onwards, and all others to Latin-1 characters.
UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_TO_UNICODE = [
    chr(0x100 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte)
    for byte in range(0x100)
]


class CachingEncoder:
    """A tokenizer wrapper that caches recent words and produces the same ids as the tokenizer.

    No special tokens are added, and nothing is truncated or padded. Tokenizers other than plain
    byte-level BPE are supported, but their texts are never split.
    """

    def __init__(self, path: str | None = None):
        """Read a definition, by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        self._definition = Path(path).read_text("utf-8")
        self._may_cut = _is_plain_byte_level(json.loads(self._definition))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, starts, lengths, word_offsets = self._encode_words(texts)
        return (
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[word_offsets],
        )

    def count(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        _, _, lengths, word_offsets = self._encode_words(
            pa.array(texts, pa.large_string())
        )
        return np.diff(lengths_to_offsets(lengths)[word_offsets]).tolist()

    def segments(self, text: str, min_length: int) -> list[str]:
        """Split text at pre-token boundaries. Only the last segment may be under ``min_length``."""
        if not self._may_cut:
            return [text] if text else []
        return re.findall(rf"(?s).{{1,{min_length}}}.*?(?:(?<=\S)(?=[ \n])|\Z)", text)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return an id buffer, each word's start and length in it, and each text's word offset."""
        data, offsets = flatten_binary_column(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        if self._may_cut:
            is_split[_find_pretoken_boundaries(data)] = True
        splits = np.flatnonzero(is_split)
        words = build_binary_column(data, splits).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids = np.frombuffer(b"".join(encoded), np.uint32)
        indices = words.indices.to_numpy()
        return (
            ids,
            lengths_to_offsets(lengths)[indices],
            lengths[indices],
            np.searchsorted(splits, offsets),
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        encoded = list(map(self._known.get, words))
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            word = words[i]
            encoded[i] = self._known[word] = ids = array("I", self._ids(word)).tobytes()
            self._known_bytes += BYTES_PER_ENTRY + len(word) + len(ids)
        return encoded

    def _ids(self, word: bytes) -> list[int]:
        text = word.decode()
        # Letters with an optional leading space form a single pre-token, so skip pre-tokenization.
        if self._may_cut and text.removeprefix(" ").isalpha():
            pretoken = word.decode("latin-1").translate(BYTE_TO_UNICODE)
            return [token.id for token in self._model.tokenize(pretoken)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_pretoken_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets that are guaranteed to be pre-token boundaries."""
    spaces = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev = data[spaces - 1]
    maybe_space = (prev <= ord(" ")) | (prev >= 0x80) & np.isin(
        data[spaces - 2], WIDE_SPACE_BYTES
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_lower = data[punctuation - 1] | 0x20
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    return np.concatenate([spaces[~maybe_space], punctuation[after_letter]])


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens_interfere = any(
        re.search(r"[ \n.,]|^\w+$", token["content"])
        or token["rstrip"]
        or token["single_word"]
        for token in definition.get("added_tokens", ())
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not added_tokens_interfere
    )
