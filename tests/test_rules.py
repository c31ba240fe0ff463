"""Rules and recommendations against their definitions on random baskets."""

import random
from itertools import combinations

import pytest

from basketry.operators.baskets import build_baskets
from basketry.operators.itemsets import subset_support
from basketry.plans.mining import frequent_itemsets
from basketry.plans.rules import association_rules, recommend, with_lift
from tests.model import baskets_from_pairs, candidates


def random_pairs(seed, baskets=60):
    rng = random.Random(seed)
    return [(f"u{i}", item) for i in range(baskets) for item in "abcdefgh" if rng.random() < rng.choice((0.2, 0.6))]


def frames(spark, pairs, support):
    frame = spark.createDataFrame(pairs, "basket_id string, item string")
    return frame, frequent_itemsets(frame, support)


@pytest.mark.parametrize("seed", range(2))
def test_rules(spark, seed):
    pairs = random_pairs(seed)
    baskets = baskets_from_pairs(pairs)
    supports, _ = candidates(baskets.values(), 5, chunks=1)
    _, itemsets = frames(spark, pairs, 5)
    rows = with_lift(association_rules(itemsets, 0.5), itemsets, len(baskets)).collect()
    expected = {}
    for found, n in supports.items():
        for y in found if len(found) > 1 else ():
            rest = tuple(x for x in found if x != y)
            if 2 * n >= supports[rest]:
                confidence = n / supports[rest]
                expected[rest, y] = (n, confidence, pytest.approx(confidence * len(baskets) / supports[(y,)]))
    assert len(rows) == len(expected)
    assert all((r.support, r.confidence, r.lift) == expected[tuple(r.antecedent), r.consequent] for r in rows)


@pytest.mark.parametrize("seed,support,best", [(3, 4, 3), (4, 9, 10), (5, 50, 10)])
def test_recommendations(spark, seed, support, best):
    pairs = random_pairs(seed) + [("only", "never rated elsewhere"), ("few", "a")]
    baskets = baskets_from_pairs(pairs)
    supports, _ = candidates(baskets.values(), support, chunks=1)
    frame, itemsets = frames(spark, pairs, support)
    expected = set()
    for basket, items in baskets.items():
        surest = {}
        for found, n in supports.items():
            for y in found if len(found) > 1 else ():
                rest = tuple(x for x in found if x != y)
                if y not in items and {*rest} <= {*items}:
                    surest[y] = max(surest.get(y, 0), n / supports[rest])
        ranked = sorted(surest.items(), key=lambda pair: (-pair[1], pair[0]))[:best]
        expected |= {(basket, rank, y, confidence) for rank, (y, confidence) in enumerate(ranked, 1)}
    assert {tuple(r) for r in recommend(frame, association_rules(itemsets), best).collect()} == expected


@pytest.mark.parametrize("items_per_step", [1, 3, 4])
def test_support_of_every_subset(spark, items_per_step):
    pairs = random_pairs(6, 30)
    counts = {}
    for items in baskets_from_pairs(pairs).values():
        for k in range(1, len(items) + 1):
            for found in combinations(items, k):
                counts[found] = counts.get(found, 0) + 1
    baskets = build_baskets(spark.createDataFrame(pairs, "basket_id string, item string"))
    rows = subset_support(baskets, items_per_step).collect()
    assert len(rows) == len(counts) and {tuple(r.itemset): r.support for r in rows} == counts
    assert subset_support(baskets.limit(0)).count() == 0
