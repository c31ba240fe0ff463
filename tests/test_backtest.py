"""The yearly test of recommendations, valuable itemsets and companions against their definitions on random rows."""

import random
from itertools import combinations

import pytest

from basketry.operators.components import connected_components
from basketry.plans.backtest import yearly_backtest
from basketry.plans.companions import companions
from basketry.plans.value import valuable_itemsets
from tests.model import candidates


def best_rules(supports, items):
    surest = {}
    for found, n in supports.items():
        for y in found if len(found) > 1 else ():
            rest = tuple(x for x in found if x != y)
            if y not in items and {*rest} <= items:
                surest[y] = max(surest.get(y, 0), n / supports[rest])
    return surest


@pytest.mark.parametrize("seed,best", [(1, 2), (2, 3)])
def test_backtest(spark, seed, best):
    rng = random.Random(seed)
    firsts = {(f"u{u}", item): rng.randint(2001, 2004) for u in range(40) for item in "abcdefghij" if rng.random() < 0.4}
    expected = set()
    for year in range(2001, 2005):
        baskets, new = {}, {}
        for (user, item), seen in firsts.items():
            if seen <= year:
                (baskets if seen < year else new).setdefault(user, set()).add(item)
        tested = baskets.keys() & new.keys()
        if not tested:
            continue
        supports, _ = candidates([tuple(sorted(b)) for b in baskets.values()], max(4, -(-len(baskets) // 5)), chunks=1)
        counts = {item: sum(item in b for b in baskets.values()) for item in {i for b in baskets.values() for i in b}}
        recommended = hits = popular = 0
        for user in tested:
            surest = best_rules(supports, baskets[user])
            mine = sorted(surest, key=lambda y: (-surest[y], y))[:best]
            common = sorted(counts.keys() - baskets[user], key=lambda y: (-counts[y], y))[:best]
            recommended += len(mine)
            hits += len(new[user] & {*mine})
            popular += len(new[user] & {*common})
        expected.add((year, len(tested), sum(len(new[u]) for u in tested), recommended, hits, popular))
    frame = spark.createDataFrame([(*key, year) for key, year in firsts.items()], "basket_id string, item string, year int")
    assert {tuple(r) for r in yearly_backtest(frame, 5, 4, best).collect()} == expected and len(expected) == 3
    assert yearly_backtest(frame.limit(0), 5, 4).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.05, 0.2, 2.0])
def test_valuable_itemsets(spark, share):
    rng = random.Random(5)
    rows = [(b, rng.choice("abcdefg"), float(rng.choice((1, 2, 50)))) for b in range(25) for _ in range(5)]
    baskets = {}
    for b, item, value in rows:
        items = baskets.setdefault(b, {})
        items[item] = items.get(item, 0) + value
    earned = {}
    for items in baskets.values():
        for k in range(1, len(items) + 1):
            for found in combinations(sorted(items), k):
                n, value = earned.get(found, (0, 0))
                earned[found] = (n + 1, value + sum(items[i] for i in found))
    least = share * sum(value for *_, value in rows)
    frame = spark.createDataFrame(rows, "basket_id long, item string, value double")
    got = {tuple(r.itemset): (r.baskets, r.value) for r in valuable_itemsets(frame, share).collect()}
    assert got == {found: e for found, e in earned.items() if e[1] >= least}
    assert valuable_itemsets(frame.limit(0), share).count() == 0


@pytest.mark.parametrize("places", [1, 2, 3])
def test_companions(spark, places):
    rng = random.Random(7)
    visits = [(f"m{rng.randint(0, 25)}", rng.choice("aaaabcdefg"), rng.randint(-50, 50)) for _ in range(250)]
    met = {}
    for m, item, at in visits:
        for n, other, then in visits:
            if m < n and item == other and abs(at - then) <= 7:
                met.setdefault((m, n), set()).add(item)
    expected = {pair for pair, items in met.items() if len(items) >= places}
    frame = spark.createDataFrame(visits * 2, "member string, item string, at long")
    rows = [tuple(r) for r in companions(frame, 7, places).collect()]
    assert len(rows) == len(expected) and {*rows} == expected


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 2), (9, 8), (7, 7), (2, 5), (None, 1)] + [(100, i) for i in range(101, 140)]
    frame = spark.createDataFrame(links, "a long, b long")
    expected = {(i, 2) for i in range(2, 6)} | {(8, 8), (9, 8)} | {(i, 100) for i in range(100, 140)}
    assert {tuple(r) for r in connected_components(frame).collect()} == expected
    assert connected_components(frame.where("a < 0")).count() == 0
