"""Test co-occurrence counts against brute force, with and without baskets too wide to enumerate."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from starmart.operators.baskets import Baskets
from starmart.workspace import materialize
from tests.support import count_plan_nodes, capture_query_plans, collect_sorted_rows

# The last case has several chunks of wide baskets of each width.
CASES = [(1, 70, 100), (1, 70, 5), (2, 70, 2), (4, 500, 1)]


def mixed_baskets(seed, num_small):
    """Generate many small baskets, a few medium ones, and three covering much of the catalogue."""
    rng = random.Random(seed)
    sizes = [rng.choice([1, 1, 2, 3, 5]) for _ in range(num_small)] + [7, 8, 9, 12, 12]
    baskets = [
        [int(rng.paretovariate(0.5)) % 30 for _ in range(size)] for size in sizes
    ]
    return [*baskets, list(range(34)), list(range(2, 34)), rng.sample(range(34), 14)]


def make_baskets(spark, baskets, ordinary_lines):
    lines = [(visit, item) for visit, items in enumerate(baskets) for item in items]
    rows = [(*line, line_number) for line_number, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "visit long, item long, line long")
    return Baskets(df, ["visit"], ordinary_lines)


@pytest.mark.parametrize(("seed", "small", "ordinary_lines"), [*CASES, (3, 70, 12)])
def test_top_companions_match_brute_force(spark, seed, small, ordinary_lines):
    baskets = mixed_baskets(seed, small)
    item_counts = Counter(item for items in baskets for item in set(items))
    pair_counts = Counter(
        pair for items in baskets for pair in permutations(set(items), 2)
    )
    expected = []
    for anchor in sorted(item_counts):
        top_items = sorted(
            (-n, item) for (a, item), n in pair_counts.items() if a == anchor and n >= 2
        )[:3]
        for rank, (n, item) in enumerate(top_items, start=1):
            expected.append(
                (anchor, rank, item, -n, item_counts[anchor], item_counts[item])
            )
    actual = make_baskets(spark, baskets, ordinary_lines)
    columns = ("anchor", "rank", "item", "shared", "anchor_baskets", "item_baskets")
    assert actual.count == len(baskets)
    assert collect_sorted_rows(actual.top_companions(3, 2), *columns) == expected


@pytest.mark.parametrize(("seed", "small", "ordinary_lines"), CASES)
def test_frequent_itemsets_match_brute_force(spark, seed, small, ordinary_lines):
    baskets = mixed_baskets(seed, small)
    itemset_counts = Counter(
        itemset
        for items in baskets
        for size in (2, 3, 4)
        for itemset in combinations(sorted(set(items)), size)
    )
    expected = sorted(
        (list(items), count) for items, count in itemset_counts.items() if count >= 3
    )
    assert (
        collect_sorted_rows(
            make_baskets(spark, baskets, ordinary_lines).frequent_sets(3, 4)
        )
        == expected
    )


def test_wide_baskets_skip_pair_enumeration(spark):
    """Enumerating two baskets of 100,000 items would produce twenty billion pairs."""
    lines_df = spark.range(200_002).selectExpr(
        "id DIV 100000 AS visit", "id % 100000 item", "id line"
    )
    baskets = Baskets(lines_df, ["visit"])
    counts_df = baskets.top_companions(2, 2).groupBy("item", "shared").count()
    assert collect_sorted_rows(counts_df) == [
        (0, 2, 99998),
        (0, 3, 1),
        (1, 2, 99998),
        (1, 3, 1),
        (2, 2, 2),
    ]
    assert collect_sorted_rows(baskets.frequent_sets(3, 3)) == [([0, 1], 3)]


def test_pairs_below_min_support_are_not_materialized(spark, monkeypatch, no_broadcast):
    materialized = {}

    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr("starmart.operators.baskets.materialize", materialize_spy)
    # The grid's rows and columns yield 900 pairs that each co-occur once. A wide basket repeats one.
    grid = [list(range(start, start + 10)) for start in range(0, 100, 10)]
    baskets = make_baskets(
        spark, [*grid, *zip(*grid), [0, 1, 22] * 4], ordinary_lines=10
    )
    companions_df = baskets.top_companions(3, 2)
    assert collect_sorted_rows(companions_df, "anchor", "item", "shared") == [
        (0, 1, 2),
        (1, 0, 2),
    ]
    assert collect_sorted_rows(materialized["pairs"], "anchor", "item") == [
        (0, 1),
        (1, 0),
    ]


def test_catalogue_above_broadcast_threshold_adds_no_extra_scan(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "2k")
    lines_df = spark.range(20_000).selectExpr(
        "id DIV 2 AS visit", "id % 10000 AS item", "id AS line"
    )
    plans = capture_query_plans(
        spark, lambda: Baskets(lines_df, ["visit"]).top_companions(3, 2).collect()
    )
    assert count_plan_nodes(plans, "Range") == 3
    assert (
        count_plan_nodes(plans, r"HashAggregate\(keys=\[anchor\S+ item.*partial_count")
        == 1
    )


def test_top_companions_handles_nulls_duplicates_rare_items_and_empty_input(spark):
    baskets = make_baskets(
        spark, [[1, 2, 2, None], [1, 2, None, 3], [None], [4, 4]], 10
    )
    columns = ("anchor", "item", "shared", "anchor_baskets", "item_baskets")
    assert baskets.count == 4
    assert collect_sorted_rows(baskets.top_companions(3, 2), *columns) == [
        (1, 2, 2, 2, 2),
        (2, 1, 2, 2, 2),
    ]
    empty_baskets = make_baskets(spark, [], 10)
    assert (
        empty_baskets.count,
        collect_sorted_rows(empty_baskets.top_companions(3, 2)),
    ) == (0, [])
