from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

from tallyhouse.llm import group_join
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tests.helpers import create_df, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, replace_random_words, prose

MEMBERS_SCHEMA = "set_id long, n_shingles long, group long, earlier_groups array<long>, is_open boolean"


def test_tiles_cover_each_pair_with_an_open_member_exactly_once(spark):
    ids = range(30)
    open_ids = {1: set(), 2: {4}, 3: set(ids[::3]), 4: set(ids)}
    rows = [
        (set_id, 72, group, [], set_id in open_ids[group])
        for group, set_id in product(open_ids, ids)
    ]
    sets_df = create_df(
        spark,
        "set_id long, copies long, shingles array<long>",
        [(set_id,) for set_id in ids],
    )
    tiles_df = group_join.deal_tiles(
        sets_df, create_df(spark, MEMBERS_SCHEMA, rows), block_shingles=800
    )

    tiles = defaultdict(lambda: ([], []))
    pair_counts = Counter()
    for row in tiles_df.collect():
        tiles[row.group, row.left_block, row.right_block][not row.is_left].append(
            row.set_id
        )
    for (group, left_block, right_block), (left, right) in tiles.items():
        pairs = (
            combinations(left, 2) if left_block == right_block else product(left, right)
        )
        pair_counts.update((group, *sorted(pair)) for pair in pairs)
    assert pair_counts == Counter(
        (group, a, b)
        for group, (a, b) in product(open_ids, combinations(ids, 2))
        if {a, b} & open_ids[group]
    )


def test_large_near_duplicate_group_avoids_self_join(spark, monkeypatch):
    original = prose(Random(1), 100)
    texts = {doc_id: f"{original} copy{doc_id}" for doc_id in range(1200)}
    original_deal_tiles = group_join.deal_tiles
    row_counts = []

    def deal_tiles_spy(*args):
        tiles_df = original_deal_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(group_join, "deal_tiles", deal_tiles_spy)
    # The group spans 30 blocks, so a self-join would replicate every document 30 times.
    deduplicated_df = drop_near_duplicates(documents(spark, texts), block_shingles=9000)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,)]
    assert sum(row_counts) < 3 * len(texts)


def test_finds_edges_between_non_pivot_documents(spark):
    random = Random(2)
    texts = [prose(random, 120)]
    for _ in range(150):
        texts.append(
            replace_random_words(
                random, random.choice(texts[:1] + texts[-3:]), random.randint(1, 4)
            )
        )
    texts = dict(enumerate(random.sample(texts, len(texts))))
    root_ids = {
        root_id
        for _, root_id, _ in brute_force.jaccard_components(texts, 5, "0.8").values()
    }
    assert 10 < len(root_ids) < 100
    deduplicated_df = drop_near_duplicates(documents(spark, texts), block_shingles=1500)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in sorted(root_ids)
    ]
