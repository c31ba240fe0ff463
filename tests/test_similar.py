"""Similar items against all pairs, with ties, rare items, and baskets dealt into several parts."""

import random
from itertools import combinations

import pytest

from basketry.operators.meetings import basket_meetings
from basketry.plans import similar
from basketry.plans.similar import similar_items


def plain(pairs, best):
    holders = {}
    for basket, item in pairs:
        holders.setdefault(item, set()).add(basket)
    found = {item: [] for item in holders}
    for a, b in combinations(holders, 2):
        if common := len(holders[a] & holders[b]):
            ratio = common / len(holders[a] | holders[b])
            found[a].append((-ratio, b, common))
            found[b].append((-ratio, a, common))
    return {(a, rank, b, common, -ratio) for a in found for rank, (ratio, b, common) in enumerate(sorted(found[a])[:best], 1)}


@pytest.mark.parametrize("seed", range(4))
def test_against_all_pairs(spark, seed):
    rng = random.Random(seed)
    # A large basket of mostly rare items, a popular item, and groups that are often found together.
    pairs = [("big", f"r{i}") for i in range(60)] + [(f"u{i}", "hot") for i in range(40)]
    for i in range(80):
        group = rng.randrange(5)
        pairs += [(f"u{i}", f"g{group}-{j}") for j in range(8) if rng.random() < 0.6] + [(f"u{i}", f"r{rng.randrange(60)}")] * 2
    frame = spark.createDataFrame(pairs + pairs[:50], "basket_id string, item string")
    for best, part_rows in ((10, 7), (2, 1000)):
        assert {tuple(r) for r in similar_items(frame, best, part_rows).collect()} == plain(pairs, best)


def test_without_common_baskets(spark):
    frame = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y")], "basket_id string, item string")
    assert similar_items(frame).count() == 0 and similar_items(frame.limit(0)).count() == 0


def test_pairs_are_counted_by_numbers(spark, monkeypatch):
    met = []
    monkeypatch.setattr(similar, "basket_meetings", lambda rows, *rest: met.append(dict(rows.dtypes)["item"]) or basket_meetings(rows, *rest))
    frame = spark.createDataFrame([(u, i) for u in "uvw" for i in ("b", "Z", "é")], "basket_id string, item string")
    assert {(r["item"], r["rank"], r["similar"]) for r in similar_items(frame).collect()} == {
        ("Z", 1, "b"), ("Z", 2, "é"), ("b", 1, "Z"), ("b", 2, "é"), ("é", 1, "Z"), ("é", 2, "b")
    }
    assert met == ["bigint"]
