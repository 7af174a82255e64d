"""Score texts with a word-level probabilistic suffix tree.

The model is from Ron, Singer and Tishby, "The Power of Amnesia" (1996). Contexts up to a maximum
length are candidates if they meet a minimum count. A candidate is retained if its next-token
distribution diverges from its suffix's. Each token is predicted from its longest retained context.

Words, contexts and transitions all grow with the corpus, so they stay in Spark tables. An n-gram
(see :mod:`tallyhouse.llm.suffix_tree`) has the columns ``s0``, ``s1`` and so on. Texts are batched
into *blocks*, and words and n-grams are deduplicated within each block before being shuffled.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import compress, decompress, find_run_starts, split_words
from tallyhouse.llm.documents import select_id_and_text
from tallyhouse.llm.staging import materialize
from tallyhouse.llm.suffix_tree import (
    END,
    FIRST_WORD,
    NONE,
    RARE,
    Weights,
    count_transitions,
    distinct,
    build_ngrams,
    compute_transition_weights,
)
from tallyhouse.llm.tasks import (
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    map_partitions,
)
from tallyhouse.operators.keyed import lookup_join, force_shuffle_join, union_by_name
from tallyhouse.sources.workspace import passing_stage

# The end-of-text token is the empty string, which cannot collide with a word.
END_TOKEN = ""
# Longer words are treated as rare regardless of their frequency.
MAX_SYMBOL_BYTES = 64
TOKENS_PER_SHARD = 2_000_000

TOKENIZED_BLOCK_SCHEMA = (
    "n_symbols long, numbers binary, doc_ids array<long>, words binary"
)
WORD_COUNTS_SCHEMA = "word array<string>, count array<long>"
SCORE_SUMS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, lift double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its tables persist for the lifetime of the Spark application.

    ``vocabulary`` holds the ``count`` and ``symbol`` of each ``word``, and that symbol's context
    ``weight``; rare words use ``rare_weight``. ``grams`` holds the ``weight`` of all longer
    retained contexts and of the transitions, by ``shard``.
    """

    n_tokens: int
    n_types: int
    vocabulary: DataFrame
    rare_weight: float
    grams: DataFrame
    gram_length: int
    n_shards: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        A text's tokens are its words plus an end token; a null or empty text has only the latter.
        Known tokens are those seen in training. Both scores are log10 probabilities of the whole
        text: ``score`` uses the full tree, and ``base_score`` only the root (unigram) distribution.
        The root assigns ``(c + 1) / (n_tokens + n_types + 1)`` to a token seen ``c`` times and
        treats all out-of-vocabulary words as a single type.
        """
        with passing_stage(docs.sparkSession) as temp_stage:
            blocks = materialize(
                self._encoded(materialize(_tokenize_blocks(docs), temp_stage))
            )
        log_total = math.log10(self.n_tokens + self.n_types + 1)
        base_score = F.col("log_counts") - F.col("n_tokens") * log_total
        return self._sums(blocks).select(
            "doc_id",
            "n_tokens",
            "n_known",
            base_score.alias("base_score"),
            (base_score + F.col("lift")).alias("score"),
        )

    def _encoded(self, tokenized: DataFrame) -> DataFrame:
        """Encode each block as ``symbols`` and sum the unigram statistics for each of its texts."""
        rare_weight = self.rare_weight

        def encode(block: pa.Table, entries: pa.Table) -> Columns:
            symbols, counts, weights = _lookup_token_values(
                block, entries, symbol=np.int64, count=np.int64, weight=np.float64
            )
            weights[symbols == RARE] = rare_weight
            starts = _find_text_starts(symbols)
            return {
                "block": block["block"],
                "n_symbols": [len(symbols)],
                "symbols": [compress(symbols)],
                "doc_ids": block["doc_ids"],
                "n_known": [np.add.reduceat(counts > 0, starts)],
                "log_counts": [np.add.reduceat(np.log10(counts + 1), starts)],
                "lift": [np.add.reduceat(weights, starts)],
            }

        schema = """
            block long, n_symbols long, symbols binary, doc_ids array<long>, n_known array<long>,
            log_counts array<double>, lift array<double>
        """
        n_shards = max(
            self.n_shards, math.ceil(_count_total_symbols(tokenized) / TOKENS_PER_SHARD)
        )
        defaults = {"symbol": RARE, "count": 0, "weight": 0.0}
        groups = _cogroup_with_vocabulary(
            tokenized, self.vocabulary, n_shards, **defaults
        )
        return map_cogroups(groups, encode, schema)

    def _sums(self, blocks: DataFrame) -> DataFrame:
        """Sum the token statistics per text. ``lift`` is what contexts add to the base score.

        Each block's distinct n-grams are looked up by shard, and the results cogrouped by block.
        """
        length, n_shards = self.gram_length, self.n_shards

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block_id, symbols in _iter_blocks(batches):
                grams, _, shards, split_points = _partition_ngrams(
                    symbols, length, n_shards, age=0
                )
                payloads = list(
                    map(_compress_ngrams, np.split(grams, split_points, axis=1))
                )
                yield {
                    "block": [block_id] * len(shards),
                    "shard": shards,
                    "asked": payloads,
                }

        def lookup_weights(requests: pa.Table, entries: pa.Table) -> Columns:
            weights = Weights(
                _ngrams_from_table(entries, length), entries["weight"].to_numpy()
            )
            lifts = [
                compress(
                    weights.of_suffixes(_decompress_ngrams(payload, length)).astype(
                        np.float32
                    )
                )
                for payload in requests["asked"]
            ]
            return {
                "block": requests["block"],
                "shard": requests["shard"],
                "lifts": lifts,
            }

        def sum_per_text(block: pa.Table, responses: pa.Table) -> Columns:
            symbols = decompress(block["symbols"][0].as_py(), np.int64)
            _, inverse, _, _ = _partition_ngrams(symbols, length, n_shards, age=0)
            parts = responses.sort_by("shard")["lifts"].to_pylist()
            lifts = np.concatenate(
                [decompress(part, np.float32) for part in parts], dtype=float
            )
            starts = _find_text_starts(symbols)
            return {
                "doc_id": block["doc_ids"][0].values,
                "n_tokens": np.diff(starts, append=len(symbols)),
                "n_known": block["n_known"][0].values,
                "log_counts": block["log_counts"][0].values,
                "lift": block["lift"][0].values.to_numpy()
                + np.add.reduceat(lifts[inverse], starts),
            }

        schema = "block long, shard long, asked binary"
        requests = map_partitions(
            blocks.select("block", "symbols"), build_requests, schema
        )
        by_shard = self._beside_shards(requests, blocks)
        responses = map_cogroups(
            by_shard, lookup_weights, "block long, shard long, lifts binary"
        )
        by_block = blocks.groupBy("block").cogroup(
            materialize(responses).groupBy("block")
        )
        return map_cogroups(by_block, sum_per_text, SCORE_SUMS_SCHEMA)

    def _beside_shards(
        self, requests: DataFrame, blocks: DataFrame
    ) -> PandasCogroupedOps:
        """Cogroup requests with their shard, salting when the input far exceeds the training set."""
        n_replicas = math.ceil(
            _count_total_symbols(blocks) / (2 * TOKENS_PER_SHARD * self.n_shards)
        )
        replica_ids = F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))
        shards = self.grams.withColumn("copy", F.explode(replica_ids))
        requests = requests.withColumn("copy", F.pmod(F.xxhash64("block"), n_replicas))
        return requests.groupBy("shard", "copy").cogroup(
            shards.groupBy("shard", "copy")
        )


def fit_language_model(
    docs: DataFrame,
    max_depth: int = 3,
    *,
    min_count: int = 5,
    min_divergence: float = 1.0,
    strength: float = 30.0,
) -> LanguageModel:
    """Fit a suffix tree on the words of all rows, including duplicates, with A-Z lowercased.

    A context of up to ``max_depth`` symbols is a candidate if it occurs at least ``min_count``
    times, regardless of corpus size. Non-candidate words share one symbol, within which they follow
    the root distribution. A candidate is retained, along with its suffixes, if its count times the
    Kullback-Leibler divergence of its distribution from its parent's is at least ``min_divergence``
    nats. A higher ``strength`` smooths each distribution further toward its parent's.

    A model fitted on empty input returns 0 for both scores of every text.
    """
    if max_depth < 1 or min_count < 2:
        raise ValueError("Needed: max_depth >= 1 and min_count >= 2")
    spark = docs.sparkSession
    length = max(max_depth, 2) + 1
    with passing_stage(spark) as fit_stage:
        with passing_stage(spark) as temp_stage:
            tokenized = materialize(_tokenize_blocks(docs, tallied=True), temp_stage)
            by_word = tokenized.select(F.inline(F.arrays_zip("word", "count"))).groupBy(
                "word"
            )
            counts = materialize(by_word.agg(F.sum("count").alias("count")), temp_stage)
            n_tokens, n_types = counts.agg(
                F.nvl(F.sum("count"), F.lit(0)), F.count("*")
            ).first()
            parallelism = spark.sparkContext.defaultParallelism
            n_shards = max(math.ceil(n_tokens / TOKENS_PER_SHARD), 4 * parallelism)
            words = materialize(_with_symbols(counts, min_count, n_shards), fit_stage)
            blocks = materialize(
                _encode_symbol_blocks(tokenized, words, n_shards), temp_stage
            )
            transition_counts = _count_transitions(
                blocks, length, max_depth, min_count, n_shards
            )
            transitions = materialize(transition_counts, fit_stage)

        is_bigram = F.col("s2") == NONE
        symbols = materialize(_count_symbols(words, n_tokens + n_types + 1), fit_stage)
        bigrams = _smooth_bigrams(transitions.where(is_bigram), symbols, strength)
        bigrams = materialize(bigrams, fit_stage)
        bigram_probs = bigrams.select("s0", "s1", "probability")
        longer_grams = lookup_join(
            transitions.where(~is_bigram), bigram_probs, ["s0", "s1"], "inner"
        )
        higher_order = _compute_higher_order_weights(
            longer_grams, length, n_shards, strength, min_divergence
        )
        higher_order = materialize(higher_order, fit_stage)
        retained = materialize(
            _select_retained_symbols(bigrams, higher_order, min_divergence), fit_stage
        )

        retained_bigrams = lookup_join(
            bigrams.select("s0", "s1", "weight"), retained.select("s1"), ["s1"], "inner"
        )
        grams = union_by_name(
            [higher_order.drop("is_context"), retained_bigrams]
        ).fillna(NONE)
        grams = materialize(
            grams.withColumn("shard", _shard_id(F.col("s0"), F.col("s1"), n_shards))
        )
        weights = retained.withColumnRenamed("s1", "symbol")
        is_rare = F.col("symbol") == RARE
        weighted = lookup_join(
            words.where(~is_rare), force_shuffle_join(weights), ["symbol"]
        )
        vocabulary = materialize(
            union_by_name([weighted, words.where(is_rare)]).fillna(0, "weight")
        )
        rare_weight = sum(row["weight"] for row in weights.where(is_rare).collect())
    return LanguageModel(
        n_tokens, n_types, vocabulary, rare_weight, grams, length, n_shards
    )


def _tokenize_blocks(docs: DataFrame, tallied: bool = False) -> DataFrame:
    """Tokenize each batch into one row: space-separated distinct ``words`` and indices into them.

    The indices, one per token, are in ``numbers``. Spark processes arrays element by element, so
    the ``word`` and ``count`` arrays are only included when ``tallied`` is set.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words, word_ids, bounds = split_words(batch["text"])
        word_ids = np.insert(word_ids, bounds[1:], len(words))
        word_list = _to_single_list_array(
            pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
        )
        return {
            "n_symbols": [len(word_ids)],
            "numbers": [compress(word_ids)],
            "doc_ids": _to_single_list_array(batch["doc_id"]),
            "words": pc.binary_join(word_list.cast(pa.list_(pa.binary())), b" "),
            **(
                {
                    "word": word_list,
                    "count": _to_single_list_array(np.bincount(word_ids)),
                }
                if tallied
                else {}
            ),
        }

    schema = (
        f"{TOKENIZED_BLOCK_SCHEMA}, {WORD_COUNTS_SCHEMA}"
        if tallied
        else TOKENIZED_BLOCK_SCHEMA
    )
    blocks = map_batches(select_id_and_text(docs), tokenize_batch, schema)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _with_symbols(counts: DataFrame, min_count: int, n_shards: int) -> DataFrame:
    """Assign each word a ``symbol``. Frequent words get small ids, which compress well."""
    is_symbol = (F.col("count") >= min_count) & F.octet_length("word").between(
        1, MAX_SYMBOL_BYTES
    )
    shard = F.pmod(F.xxhash64("word"), n_shards)
    rank = F.row_number().over(
        Window.partitionBy(shard).orderBy(F.desc("count"), "word")
    )
    unique_id = FIRST_WORD + (rank.cast("long") - 1) * n_shards + shard
    reserved_id = F.when(F.col("word") == END_TOKEN, END).otherwise(RARE)
    return counts.withColumn(
        "symbol", F.when(is_symbol, unique_id).otherwise(reserved_id)
    )


def _cogroup_with_vocabulary(
    tokenized: DataFrame, vocabulary: DataFrame, n_shards: int, **defaults: float
) -> PandasCogroupedOps:
    """Cogroup each block with the vocabulary entries for its words, compressed per shard.

    ``defaults`` maps each column to look up to its value for out-of-vocabulary words.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block_id, joined_words in zip(batch["block"], batch["words"]):
                words = np.fromiter(joined_words.as_py().split(b" "), object)
                shards = (
                    np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % n_shards
                )
                order = np.argsort(
                    shards.astype(np.min_scalar_type(n_shards)), kind="stable"
                )
                shard_starts = find_run_starts(shards[order])
                parts = np.split(order, shard_starts[1:])
                yield {
                    "block": [block_id.as_py()] * len(parts),
                    "shard": shards[order[shard_starts]],
                    "steps": [compress(np.diff(part, prepend=0)) for part in parts],
                    "asked": [
                        zstandard.compress(b" ".join(words[part]), 1) for part in parts
                    ],
                }

    def lookup_words(requests: pa.Table, entries: pa.Table) -> Columns:
        joined_words = map(zstandard.decompress, requests["asked"].to_pylist())
        words = pc.split_pattern(pa.array(list(joined_words), pa.large_binary()), " ")
        indices = pc.index_in(
            words.values, entries["word"].cast(pa.large_binary()).combine_chunks()
        )
        responses = {"block": requests["block"], "steps": requests["steps"]}
        for name, default in defaults.items():
            values = (
                entries[name]
                .combine_chunks()
                .take(indices)
                .fill_null(default)
                .to_numpy()
            )
            responses[name] = list(
                map(compress, np.split(values, words.offsets.to_numpy())[1:-1])
            )
        return responses

    schema = "block long, shard long, steps binary, asked binary"
    requests = map_partitions(
        tokenized.select("block", "words"), build_requests, schema
    ).groupBy("shard")
    shard = (F.crc32(F.col("word").cast("binary")) % n_shards).alias("shard")
    shards = vocabulary.select(shard, "word", *defaults).groupBy("shard")
    schema = ", ".join(
        ["block long", *(f"{name} binary" for name in ("steps", *defaults))]
    )
    responses = map_cogroups(requests.cogroup(shards), lookup_words, schema)
    blocks = tokenized.drop("words", "word", "count")
    return blocks.groupBy("block").cogroup(responses.groupBy("block"))


def _lookup_token_values(
    block: pa.Table, entries: pa.Table, **dtypes: type
) -> Iterator[np.ndarray]:
    """Yield each named column of ``entries`` as an array with one value per token in the block."""
    parts = [
        np.cumsum(decompress(part, np.int64)) for part in entries["steps"].to_pylist()
    ]
    word_positions = np.empty(sum(map(len, parts)), np.int64)
    word_positions[np.hstack(parts)] = np.arange(len(word_positions))
    indices = word_positions[decompress(block["numbers"][0].as_py(), np.int32)]
    for name, dtype in dtypes.items():
        yield np.hstack(
            [decompress(part, dtype) for part in entries[name].to_pylist()]
        )[indices]


def _encode_symbol_blocks(
    tokenized: DataFrame, words: DataFrame, n_shards: int
) -> DataFrame:
    def encode(block: pa.Table, entries: pa.Table) -> Columns:
        (symbols,) = _lookup_token_values(block, entries, symbol=np.int64)
        return {"block": block["block"], "symbols": [compress(symbols)]}

    groups = _cogroup_with_vocabulary(tokenized, words, n_shards, symbol=RARE)
    return map_cogroups(groups, encode, "block long, symbols binary")


def _count_transitions(
    blocks: DataFrame, length: int, max_depth: int, min_count: int, n_shards: int
) -> DataFrame:
    """Return the ``count`` and context ``total`` of candidates' transitions seen more than once."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, symbols in _iter_blocks(batches):
            grams, inverse, shards, split_points = _partition_ngrams(
                symbols, length, n_shards, age=1
            )
            yield {
                "shard": shards,
                "seen": list(
                    map(_compress_ngrams, np.split(grams, split_points, axis=1))
                ),
                "counts": list(
                    map(compress, np.split(np.bincount(inverse), split_points))
                ),
            }

    def merge_counts(parts: pa.Table) -> Columns:
        levels = count_transitions(
            np.hstack(
                [
                    _downcast_if_safe(_decompress_ngrams(part, length))
                    for part in parts["seen"]
                ]
            ),
            np.hstack(
                [
                    _downcast_if_safe(decompress(part.as_py(), np.int64))
                    for part in parts["counts"]
                ]
            ),
            max_depth,
            min_count,
        )
        return _ngrams_to_columns(levels, length, "count", "total")

    parts = map_partitions(
        blocks, count_per_block, "shard long, seen binary, counts binary"
    )
    schema = f"{_ngram_schema(length)}, count long, total long"
    return map_groups(parts.groupBy("shard"), merge_counts, schema)


def _count_symbols(words: DataFrame, smoothed_total: int) -> DataFrame:
    """Return each symbol's ``total`` count and its ``root`` (unigram) probability."""
    # Add-one smoothing per type. The rare symbol gets one extra count for unknown words.
    smoothed = F.sum(F.col("count") + 1) + (F.col("symbol") == RARE).cast("long")
    root = (smoothed / smoothed_total).alias("root")
    return words.groupBy("symbol").agg(F.sum("count").alias("total"), root)


def _smooth_bigrams(
    bigrams: DataFrame, symbols: DataFrame, strength: float
) -> DataFrame:
    """Smooth the depth-1 transitions as in :func:`compute_transition_weights`.

    This uses joins because the transitions from one frequent word may not fit in a single task.
    """
    denominator = F.col("total") + strength
    discounted = F.col("count") - 1
    totals = symbols.select(F.col("symbol").alias("s1"), "total")
    contexts = lookup_join(
        bigrams.groupBy("s1").agg(F.sum(discounted).alias("own")),
        totals,
        ["s1"],
        "inner",
    )
    contexts = contexts.select(
        "s1", "total", (1 - F.col("own") / denominator).alias("backoff")
    )
    root_probs = symbols.select(F.col("symbol").alias("s0"), "root")
    with_root_probs = lookup_join(
        bigrams.select("s0", "s1", "count"), root_probs, ["s0"], "inner"
    )
    backoff_prob = F.col("backoff") * F.col("root")
    return (
        lookup_join(with_root_probs, contexts, ["s1"], "inner")
        .withColumn("probability", discounted / denominator + backoff_prob)
        .withColumn("weight", F.log10(F.col("probability") / backoff_prob))
    )


def _compute_higher_order_weights(
    transitions: DataFrame,
    length: int,
    n_shards: int,
    strength: float,
    min_divergence: float,
) -> DataFrame:
    """Compute the ``weight`` of retained contexts of depth 2 or more, and of their transitions."""

    def compute_weights(shard: pa.Table) -> Columns:
        columns = (shard[name].to_numpy() for name in ("count", "total", "probability"))
        parts = compute_transition_weights(
            _ngrams_from_table(shard, length), *columns, strength, min_divergence
        )
        return _ngrams_to_columns(parts, length, "weight", "is_context")

    shards = transitions.withColumn(
        "shard", _shard_id(F.col("s1"), F.col("s2"), n_shards)
    )
    schema = f"{_ngram_schema(length)}, weight double, is_context boolean"
    return map_groups(shards.groupBy("shard"), compute_weights, schema)


def _select_retained_symbols(
    bigrams: DataFrame, higher_order: DataFrame, min_divergence: float
) -> DataFrame:
    """Return the ``weight`` of each retained depth-1 context ``s1``.

    A context is retained if it meets ``min_divergence`` or is a suffix of a longer retained one.
    """
    probability = F.col("probability")
    root = F.col("root")
    backoff = F.col("backoff")
    backoff_term = backoff * F.log(backoff)
    correction = F.sum(
        probability * F.log(probability / root) - root * backoff_term
    ).alias("extra")
    contexts = bigrams.groupBy("s1", "total", "backoff").agg(correction)
    suffixes = higher_order.where("is_context").groupBy(F.col("s0").alias("s1")).count()
    is_divergent = F.col("total") * (backoff_term + F.col("extra")) >= min_divergence
    return (
        lookup_join(contexts, force_shuffle_join(suffixes), ["s1"])
        .where(is_divergent | F.isnotnull("count"))
        .select("s1", F.log10(backoff).alias("weight"))
    )


def _shard_id(
    symbol: Column | np.ndarray, prev_symbol: Column | np.ndarray, n_shards: int
) -> Column | np.ndarray:
    """Hash a pair of symbols to a shard without overflow, identically for columns and arrays."""
    prime = (1 << 31) - 1
    return (
        (symbol % prime * 1_103_515_245 + prev_symbol % prime * 742_938_285)
        % prime
        % n_shards
    )


def _partition_ngrams(
    symbols: np.ndarray, length: int, n_shards: int, age: int
) -> tuple[np.ndarray, ...]:
    """Deduplicate a block's n-grams and partition them by shard.

    Return the distinct n-grams sorted by shard, each token's index into them, the shard ids, and
    the split points between shards.

    The shard key is the symbol ``age`` positions back and the one before it. This spreads a
    frequent word over all shards, and co-locates n-grams (age 0) or contexts (age 1) with their
    suffixes.
    """
    grams = build_ngrams(symbols, length)
    shards = _shard_id(grams[age], grams[age + 1], n_shards)
    unique_idx, inverse = distinct([shards, *grams[age:], *grams[:age]])
    starts = find_run_starts(shards[unique_idx])
    return (
        grams.take(unique_idx, axis=1),
        inverse,
        shards[unique_idx[starts]],
        starts[1:],
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block_id, symbols in zip(batch["block"], batch["symbols"]):
            yield block_id.as_py(), decompress(symbols.as_py(), np.int64)


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _count_total_symbols(blocks: DataFrame) -> int:
    return blocks.agg(F.coalesce(F.sum("n_symbols"), F.lit(1))).first()[0]


def _find_text_starts(symbols: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(symbols == END)[:-1] + 1)


def _ngram_schema(length: int) -> str:
    return ", ".join(f"s{age} long" for age in range(length))


def _ngrams_from_table(table: pa.Table, length: int) -> np.ndarray:
    return np.stack([table[f"s{age}"].to_numpy() for age in range(length)])


def _ngrams_to_columns(parts: Iterator[tuple], length: int, *names: str) -> Columns:
    """Concatenate ``(grams, *values)`` tuples into columns, labeling the values with ``names``."""
    padded = [
        np.broadcast_arrays(*grams, *[NONE] * (length - len(grams)), *values)
        for grams, *values in parts
    ]
    names = (*(f"s{age}" for age in range(length)), *names)
    return dict(zip(names, map(np.concatenate, zip(*padded)), strict=True))


def _downcast_if_safe(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int32) if values.max() < 1 << 31 else values


def _compress_ngrams(grams: np.ndarray) -> bytes:
    return compress(grams.ravel())


def _decompress_ngrams(compressed: pa.BinaryScalar, length: int) -> np.ndarray:
    return decompress(compressed.as_py(), np.int64).reshape(length, -1)
