"""Brute-force reference implementations of the corpus operators, over texts keyed by ID."""

import math
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

Texts = dict[int, str | None]


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def compute_base_signals(text: str | None) -> dict[str, int]:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeat_starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = lowercase_words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard_components(texts: Texts, width: int, threshold: str) -> dict[int, tuple]:
    """Return each document's shingle count, connected component and degree."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    adjacency = defaultdict(set)
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= Fraction(threshold) * len(sets[a] | sets[b]):
            adjacency[a].add(b)
            adjacency[b].add(a)
    component = {}
    for root_id in sorted(sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component:
                component[doc_id] = root_id
                stack += adjacency[doc_id]
    return {
        doc_id: (len(shingle_set), component[doc_id], len(adjacency[doc_id]))
        for doc_id, shingle_set in sets.items()
    }


def substring_dedup(texts: Texts, window_size: int) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes of each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def sliding_windows(data: bytes) -> list[bytes]:
        return [data[i : i + window_size] for i in range(len(data) - window_size + 1)]

    counts = Counter(
        window for data in encoded.values() for window in sliding_windows(data)
    )
    results = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for i, window in enumerate(sliding_windows(data)):
            if counts[window] > 1:
                duplicate_mask[i : i + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_dup in zip(data, duplicate_mask) if not is_dup
        )
    return results


def line_dedup(texts: Texts) -> dict[int, tuple[str | None, list]]:
    """Return each document's deduplicated text and removed spans, checking runs of every length."""
    lines_by_doc = {
        doc_id: (texts[doc_id] or "").split("\n") for doc_id in sorted(texts)
    }
    duplicate_masks = {
        doc_id: bytearray(len(lines)) for doc_id, lines in lines_by_doc.items()
    }
    occurrences = defaultdict(list)
    for doc_id, lines in lines_by_doc.items():
        for i, line in enumerate(lines):
            for other_id, start in occurrences[line]:
                max_len = min(
                    len(lines) - i,
                    (i if other_id == doc_id else len(lines_by_doc[other_id])) - start,
                )
                extends_match = (
                    i and start and lines[i - 1] == lines_by_doc[other_id][start - 1]
                )
                if extends_match and (other_id != doc_id or len(lines) - i < i - start):
                    continue
                match_len = next(
                    (
                        j
                        for j in range(max_len)
                        if lines[i + j] != lines_by_doc[other_id][start + j]
                    ),
                    max_len,
                )
                if (
                    sum(
                        bool(words(matched_line))
                        for matched_line in lines[i : i + match_len]
                    )
                    >= 2
                ):
                    duplicate_masks[doc_id][i : i + match_len] = b"x" * match_len
            occurrences[line].append((doc_id, i))
    return {
        doc_id: (
            texts[doc_id]
            and "\n".join(
                line
                for line, is_dup in zip(lines, duplicate_masks[doc_id])
                if not is_dup
            ),
            [
                (match.start(), len(match[0]))
                for match in re.finditer(b"x+", duplicate_masks[doc_id])
            ],
        )
        for doc_id, lines in lines_by_doc.items()
    }


def compute_mix_targets(
    sizes: dict, weights: dict, volume: float, max_copies: int
) -> dict:
    """Allocate the volume by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = [
            source for source in sizes if source not in capped and weights[source] > 0
        ]
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        ]
        if not over_cap:
            return dict.fromkeys(sizes, 0) | capped | targets
        capped |= {source: max_copies * sizes[source] for source in over_cap}


class SuffixTreeModel:
    """A dictionary-backed probabilistic suffix tree that stores a full distribution per context."""

    END, RARE = " end", " rare"

    def __init__(
        self,
        texts: list,
        depth: int,
        min_count: int,
        divergence: float,
        strength: float,
    ):
        self.counts = Counter(token for text in texts for token in self.tokens(text))
        self.total = self.counts.total() + len(self.counts) + 1
        self.root = Counter({self.RARE: 1 / self.total})
        for token, count in self.counts.items():
            in_vocab = (
                token == self.END or count >= min_count and len(token.encode()) <= 64
            )
            self.root[token if in_vocab else self.RARE] += (count + 1) / self.total
        next_counts = defaultdict(Counter)
        for symbols in map(self.symbols, texts):
            for i in range(1, len(symbols)):
                for length in range(1, min(i, depth) + 1):
                    next_counts[symbols[i - length : i]][symbols[i]] += 1
        self.next, self.states = {(): self.root}, {()}
        for context in sorted(next_counts, key=len):
            counts = next_counts[context]
            if counts.total() >= min_count or len(context) == 1:
                parent = self.next[context[1:]]
                discounted = Counter(
                    {
                        s: (n - 1) / (counts.total() + strength)
                        for s, n in counts.items()
                    }
                )
                smoothed = {
                    s: discounted[s] + (1 - discounted.total()) * p
                    for s, p in parent.items()
                }
                self.next[context] = smoothed
                gain = counts.total() * sum(
                    p * math.log(p / parent[s]) for s, p in smoothed.items()
                )
                if gain >= divergence:
                    self.states |= {context[i:] for i in range(len(context))}
        self.depth = depth

    def tokens(self, text: str | None) -> list[str]:
        return [*lowercase_words(text), self.END]

    def symbols(self, text: str | None) -> tuple[str, ...]:
        return self.END, *(
            token if token in self.root else self.RARE for token in self.tokens(text)
        )

    def base_score(self, text: str | None) -> float:
        return sum(
            math.log10((self.counts[token] + 1) / self.total)
            for token in self.tokens(text)
        )

    def score(self, text: str | None) -> float:
        symbols, log_ratio = self.symbols(text), 0.0
        for i in range(1, len(symbols)):
            suffixes = (
                symbols[start:i] for start in range(max(i - self.depth, 0), i + 1)
            )
            state = next(suffix for suffix in suffixes if suffix in self.states)
            log_ratio += math.log10(
                self.next[state][symbols[i]] / self.root[symbols[i]]
            )
        return self.base_score(text) + log_ratio
