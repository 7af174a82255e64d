"""Set similarity join within groups of any size, using tasks of bounded size.

Each group is partitioned into blocks, and a *tile* is one block or a pair of blocks. A tile's task
builds signature trees over its blocks and traverses them together
(:mod:`tallyhouse.llm.signature_tree`). Instead of pairs, it outputs a *forest*: each linked
``set_id``, the smallest set id in its ``tree``, and its number of ``links``.

Both joins take ``sets``, with ``set_id``, ``copies`` and ``shingles``, and ``members``, with one
row per set and ``group`` that includes the set's ``n_shingles`` and ``earlier_groups``.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.signature_tree import FlatSets, similar_pairs
from tallyhouse.llm.staging import materialize
from tallyhouse.llm.tasks import Columns, map_groups
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.keyed import lookup_join, force_shuffle_join

BLOCK_SHINGLES = 1 << 19
# Fixed cost per set on top of its shingle count, so that blocks of tiny sets are also bounded.
SET_OVERHEAD = 128
FOREST_SCHEMA = "set_id long, tree long, links long"


def counting_forests(
    sets: DataFrame, members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Build forests in which a set's ``links`` sum to the number of documents similar to it.

    This requires comparing every pair of blocks in a group.
    """
    all_open = members.withColumn("is_open", F.lit(True))
    return _join_tiles(
        deal_tiles(sets, all_open, block_shingles), threshold, count_links=True
    )


def spanning_forests(
    sets: DataFrame, members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Build forests with the same components as :func:`counting_forests`, but partial ``links``.

    Each group is first compared with its pivots: the whole group if it fits in one block, otherwise
    a random sample of about half a block. Sets in the largest resulting component need no further
    comparison with each other, while the others are compared with all remaining sets. The cost for
    a large group of near-duplicates is therefore linear in its size.
    """

    def build_forests(flagged_members: DataFrame) -> DataFrame:
        return _join_tiles(
            deal_tiles(sets, flagged_members, block_shingles),
            threshold,
            count_links=False,
        )

    block_counts = members.groupBy("group").agg(
        _count_blocks(F.lit(True), block_shingles).alias("n_blocks")
    )
    is_pivot = F.pmod(F.xxhash64("group", "set_id"), 2 * F.col("n_blocks") - 1) == 0
    flagged = materialize(
        lookup_join(members, block_counts, ["group"]).withColumn("is_open", is_pivot)
    )
    pivot_forests = build_forests(flagged)
    non_pivots = flagged.filter("NOT is_open")
    if non_pivots.isEmpty():
        return pivot_forests
    return pivot_forests.unionByName(
        build_forests(
            _flag_outside_largest_component(non_pivots, resolve_roots(pivot_forests))
        )
    )


def resolve_roots(forests: DataFrame) -> DataFrame:
    """Merge the trees of all tiles and return the component ``root`` of each ``set_id``."""
    edges = forests.selectExpr("set_id AS a", "tree AS b")
    return connected_components(edges).withColumnRenamed("node", "set_id")


def deal_tiles(sets: DataFrame, members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign sets to tiles, returning one row per set and tile.

    Two members of a group are paired exactly once if either ``is_open``. Open members occupy the
    group's first blocks, and only those blocks are paired with all others.
    """
    is_open = F.col("is_open")
    n_open = F.col("n_open")
    n_closed = F.col("n_closed")
    block_counts = members.groupBy("group").agg(
        _count_blocks(is_open, block_shingles).alias("n_open"),
        _count_blocks(~is_open, block_shingles).alias("n_closed"),
    )
    bucket = F.pmod(F.xxhash64("set_id"), F.when(is_open, n_open).otherwise(n_closed))
    assignments = lookup_join(
        members, block_counts.filter(n_open > 0), ["group"], "inner"
    ).select(
        "set_id",
        "group",
        "earlier_groups",
        F.when(is_open, bucket).otherwise(n_open + bucket).alias("block"),
        F.when(is_open, n_open + n_closed).otherwise(n_open).alias("n_others"),
    )
    block = F.col("block")
    other_block = F.col("other")
    return (
        sets.join(force_shuffle_join(assignments), "set_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_others") - 1)))
        .select(
            "group",
            F.least(block, other_block).alias("left_block"),
            F.greatest(block, other_block).alias("right_block"),
            (block <= other_block).alias("is_left"),
            "set_id",
            "copies",
            "shingles",
            "earlier_groups",
        )
    )


def _count_blocks(condition: Column, block_shingles: int) -> Column:
    """Count the blocks needed for the group members that match ``condition``."""
    total_size = F.sum(
        F.when(condition, F.col("n_shingles") + SET_OVERHEAD).otherwise(0)
    )
    return F.least(F.ceil(total_size / block_shingles), F.count_if(condition))


def _flag_outside_largest_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Set ``is_open`` for members outside the largest component within their group."""
    with_roots = members.join(force_shuffle_join(roots), "set_id", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "set_id"))
    sizes = with_roots.groupBy("group", "root").count()
    largest = sizes.groupBy("group").agg(
        F.max(F.struct("count", "root")).alias("largest")
    )
    is_outside_largest = F.col("root") != F.col("largest.root")
    return materialize(
        lookup_join(with_roots, largest, ["group"], "inner").withColumn(
            "is_open", is_outside_largest
        )
    )


def _join_tiles(tiles: DataFrame, threshold: Fraction, count_links: bool) -> DataFrame:
    def build_forest(tile: pa.Table) -> Columns:
        return _join_tile(tile, threshold, count_links)

    grouped_tiles = tiles.groupBy("group", "left_block", "right_block")
    return materialize(map_groups(grouped_tiles, build_forest, FOREST_SCHEMA))


def _join_tile(tile: pa.Table, threshold: Fraction, count_links: bool) -> Columns:
    """Run the similarity join on one tile and return its forest.

    Two sets may share several groups, so their link is counted only in the first. When
    ``count_links`` is false, pairs that are already connected are skipped.
    """
    shingles, offsets = _flatten_list_column(tile["shingles"])
    sets = FlatSets(shingles, offsets)
    earlier_groups = FlatSets(*_flatten_list_column(tile["earlier_groups"]))
    # Similar sets tend to share their minimum shingle, so sorting by it clusters them in the trees.
    order = np.lexsort((sets.sizes, shingles[offsets[:-1]]))
    is_left = tile["is_left"].to_numpy()[order]
    left = order[is_left]
    right = left if tile["left_block"][0] == tile["right_block"][0] else order[~is_left]

    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def should_compare(left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        if count_links:
            return earlier_groups.overlaps(left_idx, right_idx) == 0
        return roots[left_idx] != roots[right_idx]

    for left_idx, right_idx in similar_pairs(
        sets, left, right, threshold, should_compare
    ):
        np.add.at(links, left_idx, copies[right_idx])
        np.add.at(links, right_idx, copies[left_idx])
        roots = _union_pairs(roots, left_idx, right_idx)
    tree_ids = ids.copy()
    np.minimum.at(tree_ids, roots, ids)
    return {
        "set_id": ids[links > 0],
        "tree": tree_ids[roots][links > 0],
        "links": links[links > 0],
    }


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each pair (union-find) and return every node's root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )
