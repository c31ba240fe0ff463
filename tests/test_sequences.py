"""Frequent orders against a plain enumeration, with equal times, repeated visits and large baskets."""

import random
from collections import Counter
from itertools import permutations

import pytest

from basketry.plans.sequences import frequent_sequences

VISITS = "basket_id string, item string, at int"


def plain(visits, support):
    first = {}
    for basket, item, at in visits:
        times = first.setdefault(basket, {})
        times[item] = min(at, times.get(item, at))
    counts = Counter()
    for times in first.values():
        for k in range(1, len(times) + 1):
            counts.update(s for s in permutations(times, k) if all(times[a] < times[b] for a, b in zip(s, s[1:])))
    return {(len(s), s, n) for s, n in counts.items() if n >= support}


@pytest.mark.parametrize("seed,support", [(0, 2), (1, 4), (2, 9)])
def test_against_all_orders(spark, seed, support):
    rng = random.Random(seed)
    visits = [(f"u{rng.randrange(25)}", rng.choice("abcdef"), rng.randrange(12)) for _ in range(160)]
    rows = frequent_sequences(spark.createDataFrame(visits, VISITS), support, part_rows=2).collect()
    assert sorted((r.k, tuple(r.sequence), r.support) for r in rows) == sorted(plain(visits, support))


def test_equal_times_and_later_visits(spark):
    visits = [("u", "a", 1), ("u", "b", 1), ("u", "c", 2), ("u", "a", 3)] * 2
    rows = frequent_sequences(spark.createDataFrame(visits, VISITS), 1).collect()
    assert {tuple(r.sequence) for r in rows} == {("a",), ("b",), ("c",), ("a", "c"), ("b", "c")}
    assert frequent_sequences(spark.createDataFrame(visits, VISITS), 2).count() == 0
    with pytest.raises(ValueError):
        frequent_sequences(spark.createDataFrame(visits, VISITS), 0)
