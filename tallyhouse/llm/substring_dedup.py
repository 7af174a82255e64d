"""Exact deduplication of long byte substrings by merging Burrows-Wheeler transforms (BWTs).

A *window* is the fixed-length substring starting at a given byte. A single merge over the corpus
would shuffle all of it on every pass, so windows are first partitioned into task-sized groups:

1. A window's *anchor* is the minimum hash of its half-length substrings. Equal windows have equal
   anchors, so any window whose anchor is unique in the corpus can be skipped.
2. An anchor's group key comes from the lowest-hashing string that contains it. Consecutive windows
   in the same group form a *passage*. Identical passages are deduplicated, keeping a copy count.
3. Passages are split into shards, and each shard is transformed in a separate task. The transforms
   for each bundle of groups are then merged (:mod:`tallyhouse.llm.bwt`). An interval of rows with
   a window-length common prefix identifies a repeated window.
4. Oversized groups, such as the text surrounding a very common passage, are repartitioned once,
   using whole windows as anchors.

Anchor hashes only determine partitioning. Windows are compared by their bytes, and whole passages
by SHA-256 truncated to 128 bits.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
    sliding_minimum,
)
from tallyhouse.llm.bwt import BwtMerger, Transform
from tallyhouse.llm.documents import document_key, let, text_of
from tallyhouse.llm.staging import materialize
from tallyhouse.llm.tasks import Columns, map_batches, map_groups
from tallyhouse.operators.keyed import lookup_join, force_shuffle_join, with_match_flag

# Long texts are split into overlapping slices of this many windows.
SLICE_WINDOWS = 1 << 15
MAX_WINDOW = 1 << 15
POSITION_BITS = 16
# Consecutive windows per group when repartitioning, so that a group has few distinct passages.
FINE_WINDOWS = 64
BUNDLE_BYTES = 1 << 17
GROUP_BYTES = 1 << 20
SHARDS_PER_BUNDLE = 4


class _AnchorConfig(NamedTuple):
    """The anchor length, and how many windows of the lowest-hashing string share a group key."""

    anchor_bytes: int
    group_windows: int


def remove_repeated_substrings(
    docs: DataFrame, window: int = 200, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    All occurrences are removed, within or across rows and even if they overlap, so no copy of a
    duplicated text is kept. Substrings never span texts, and texts shorter than a window are
    unchanged. ``group_bytes`` limits memory use per task and does not affect the result.

    Returns one row per input row: ``doc_id``, the UTF-8 length ``n_bytes``, the maximal ``removed``
    byte ranges ``[start, end)``, and the ``kept`` bytes. ``kept`` is binary because a range may
    start or end inside a multi-byte character.
    """
    if not 0 < window <= MAX_WINDOW:
        raise ValueError(f"The window must have between 1 and {MAX_WINDOW} bytes")
    texts = docs.select(document_key(), text_of().cast("binary").alias("data"))
    offsets = F.sequence(F.lit(0), F.length("data") - window, F.lit(SLICE_WINDOWS))
    slices = (
        texts.filter(F.length("data") >= window)
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "data", F.substring("data", F.col("offset") + 1, SLICE_WINDOWS + window - 1)
        )
        .withColumns({"digest": _digest(), "copies": F.lit(1).cast("long")})
    )
    configs = _AnchorConfig((window + 1) // 2, SLICE_WINDOWS), _AnchorConfig(
        window, FINE_WINDOWS
    )
    repeated = _find_repeated_windows(slices, window, configs, group_bytes)
    spans = (
        _map_runs_to_parents(slices, repeated, "doc")
        .groupBy("doc")
        .agg(
            F.collect_set(
                F.struct("start", (F.col("end") + window - 1).alias("end"))
            ).alias("spans")
        )
    )
    removals = materialize(
        spans.select("doc", _merge_spans(F.col("spans")).alias("removed"))
    )
    return (
        lookup_join(texts, removals, ["doc"])
        .withColumn("removed", F.coalesce("removed", F.array()))
        .select(
            "doc.doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            "removed",
            let(
                F.col("data"), lambda data: _remove_byte_ranges(data, F.col("removed"))
            ).alias("kept"),
        )
    )


def _find_repeated_windows(
    strings: DataFrame, window: int, configs: Sequence[_AnchorConfig], group_bytes: int
) -> DataFrame:
    """Find the runs of repeated windows for each ``digest`` in ``strings``.

    Each input row represents ``copies`` occurrences of ``data``. Runs have a ``start`` and ``end``.
    """
    config, *finer_configs = configs
    occurrences = materialize(_extract_candidate_passages(strings, window, config))
    passages = _deduplicate_by_digest(occurrences, "group")
    if finer_configs:
        sizes = occurrences.select("group", "digest", "size").distinct()
        oversized_groups = (
            sizes.groupBy("group").sum("size").filter(F.col("sum(size)") > group_bytes)
        )
        passages = materialize(
            with_match_flag(passages, oversized_groups, ["group"], "is_crowded")
        )
        runs = _merge_bundles(passages.filter("NOT is_crowded"), window)
        to_repartition = passages.filter("is_crowded")
        if not to_repartition.isEmpty():
            runs = runs.unionByName(
                _find_repeated_windows(
                    to_repartition, window, finer_configs, group_bytes
                )
            )
    else:
        runs = _merge_bundles(materialize(passages), window)
    return materialize(
        _map_runs_to_parents(occurrences, runs, "parent").withColumnRenamed(
            "parent", "digest"
        )
    )


def _extract_candidate_passages(
    strings: DataFrame, window: int, config: _AnchorConfig
) -> DataFrame:
    """Extract passages with repeated anchors from each ``parent`` string, split by ``group``."""

    def find_anchors(batch: pa.RecordBatch) -> Columns:
        runs_per_row = [
            _find_anchor_runs(data.as_py(), window, config.anchor_bytes)
            for data in batch["data"]
        ]
        anchors, starts, ends, n_positions = map(np.concatenate, zip(*runs_per_row))
        row_idx = offsets_to_parent_indices(
            lengths_to_offsets([len(runs[0]) for runs in runs_per_row])
        )
        return {
            "digest": batch["digest"].take(row_idx),
            "anchor": anchors.view(np.int64),
            "start": starts,
            "end": ends,
            "occurrences": n_positions * batch["copies"].to_numpy()[row_idx],
        }

    schema = "digest binary, anchor long, start int, end int, occurrences long"
    strings = strings.select("digest", "data", "copies")
    runs = materialize(map_batches(strings, find_anchors, schema))
    position_bucket = F.expr(f"start div {config.group_windows}")
    group = F.min(F.shiftleft(F.xxhash64("digest"), POSITION_BITS) + position_bucket)
    groups = runs.groupBy("anchor").agg(
        group.alias("group"), F.sum("occurrences").alias("total")
    )
    spans = materialize(
        lookup_join(runs, groups.filter("total > 1"), ["anchor"], "inner")
        .groupBy("digest")
        .agg(F.collect_set(F.struct("start", "end", "group")).alias("spans"))
        .select(
            "digest",
            _merge_spans(F.col("spans"), lambda span: span["group"]).alias("spans"),
        )
    )
    size = F.col("end") - F.col("start") + window - 1
    return (
        _deduplicate_by_digest(strings)
        .join(force_shuffle_join(spans), "digest")
        .select("digest", "data", "copies", F.inline("spans"))
        .select(
            F.col("digest").alias("parent"),
            F.col("start").alias("offset"),
            "group",
            "copies",
            size.alias("size"),
            F.substring("data", F.col("start") + 1, size).alias("data"),
        )
        .withColumn("digest", _digest())
    )


def _find_anchor_runs(
    data: bytes, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share an anchor.

    Returns each run's anchor hash, start, end and number of distinct anchor positions.
    """
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    hashed_bytes = 1
    while hashed_bytes < anchor_bytes:
        shift = min(hashed_bytes, anchor_bytes - hashed_bytes)
        prefix_hashes = (hashes[:-shift] ^ hashes[:-shift] >> 29) * 0x9E3779B97F4A7C15
        hashes = (prefix_hashes + hashes[shift:]) * 0xBF58476D1CE4E5B9
        hashed_bytes += shift
    packed = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = sliding_minimum(packed, window - anchor_bytes + 1)
    minimizer_starts = find_run_starts(minimizers)
    anchors = hashes[minimizers[minimizer_starts] % (1 << POSITION_BITS)]
    run_offsets = np.append(find_run_starts(anchors), len(minimizer_starts))
    bounds = np.append(minimizer_starts, len(minimizers))[run_offsets]
    return (
        anchors[run_offsets[:-1]],
        bounds[:-1],
        bounds[1:],
        run_offsets[1:] - run_offsets[:-1],
    )


def _merge_bundles(passages: DataFrame, window: int) -> DataFrame:
    """Compute the BWT of each shard of passages, then merge by bundle to find repeated windows."""

    def transform_shard(shard: pa.Table) -> Columns:
        symbols, sampled_rows = Transform.of(shard["data"].to_pylist())
        return {
            "bundle": shard["bundle"][:1],
            "symbols": [symbols.tobytes()],
            "sampled_rows": [sampled_rows],
            **{
                name: [shard[name].to_pylist()] for name in ("digest", "size", "copies")
            },
        }

    with_size = passages.withColumn("size", F.length("data").cast("long"))
    (total_bytes,) = with_size.agg(F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = with_size.select(
        F.pmod(F.xxhash64("group"), total_bytes // BUNDLE_BYTES + 1).alias("bundle"),
        F.pmod(F.xxhash64("digest"), SHARDS_PER_BUNDLE).alias("shard"),
        "digest",
        "size",
        "copies",
        "data",
    ).groupBy("bundle", "shard")
    schema = """
        bundle long, symbols binary, sampled_rows array<int>,
        digest array<binary>, size array<long>, copies array<long>
    """
    bundles = map_groups(shards, transform_shard, schema).groupBy("bundle")
    schema = "digest binary, start int, end int"
    return materialize(
        map_groups(bundles, lambda bundle: _merge(bundle, window), schema)
    )


def _merge(bundle: pa.Table, window: int) -> Columns:
    """Merge one bundle's BWTs and return the runs of repeated windows in its passages."""
    merger = BwtMerger(
        [
            Transform(np.frombuffer(symbols.as_py(), np.uint8), rows.values.to_numpy())
            for symbols, rows in zip(bundle["symbols"], bundle["sampled_rows"])
        ]
    )
    digests, sizes, copies = map(
        pc.list_flatten, bundle.select(["digest", "size", "copies"])
    )
    order, common_prefix_lengths = merger.interleave(window)
    intervals = np.empty_like(order)
    intervals[order] = np.cumsum(common_prefix_lengths < window)

    n_windows = sizes.to_numpy() - window + 1
    offsets = lengths_to_offsets(n_windows)
    passage_idx = offsets_to_parent_indices(offsets)
    interval_idx = intervals[merger.rows(sizes.to_numpy(), n_windows)]
    is_repeated = (
        np.bincount(interval_idx, copies.to_numpy()[passage_idx])[interval_idx] > 1
    )
    bounds = np.append(find_run_starts(2 * passage_idx + is_repeated), len(passage_idx))
    starts, ends = (
        positions[is_repeated[bounds[:-1]]] for positions in (bounds[:-1], bounds[1:])
    )
    base_offsets = offsets[passage_idx[starts]]
    return {
        "digest": digests.take(passage_idx[starts]),
        "start": starts - base_offsets,
        "end": ends - base_offsets,
    }


def _digest() -> Column:
    return F.substring(F.unhex(F.sha2("data", 256)), 1, 16)


def _deduplicate_by_digest(strings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per digest, summing ``copies``. ``data`` must determine ``extra_cols``."""
    first_values = (F.first(name).alias(name) for name in ("data", *extra_cols))
    return strings.groupBy("digest").agg(F.sum("copies").alias("copies"), *first_values)


def _map_runs_to_parents(
    substrings: DataFrame, runs: DataFrame, parent_col: str
) -> DataFrame:
    """Map each substring's runs to positions in every parent containing it, using ``offset``."""
    joined = lookup_join(
        substrings.select(parent_col, "offset", "digest"), runs, ["digest"], "inner"
    )
    return joined.selectExpr(
        parent_col, "offset + start AS start", "offset + end AS end"
    )


def _merge_spans(
    spans: Column, key: Callable[[Column], Column] = lambda _: F.lit(0)
) -> Column:
    """Sort spans and merge overlapping or adjacent ones with the same key. Spans must not nest."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_boundary_before(i: Column) -> Column:
            left = F.get(sorted_spans, i - 1)
            right = F.get(sorted_spans, i)
            can_merge = (left["end"] >= right["start"]) & (key(left) == key(right))
            return ~can_merge.eqNullSafe(True)

        firsts = F.filter(sorted_spans, lambda _, i: has_boundary_before(i))
        lasts = F.filter(sorted_spans, lambda _, i: has_boundary_before(i + 1))
        return F.zip_with(
            firsts, lasts, lambda first, last: first.withField("end", last["end"])
        )

    return let(F.sort_array(spans), merge_sorted)


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    """Return the bytes outside ``ranges``.

    Spark concatenates strings bytewise, so partial characters survive the cast to string.
    """

    def get_gap_before(i: Column) -> Column:
        start = F.coalesce(F.get(ranges, i - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(ranges, i)["start"], F.length(data))
        return F.substring(data, start + 1, end - start).cast("string")

    gaps = F.transform(F.sequence(F.lit(0), F.size(ranges)), get_gap_before)
    return F.array_join(gaps, "").cast("binary")
