"""Closed, maximal and best itemsets against plain definitions."""

import pytest

from basketry.operators.meetings import basket_meetings
from basketry.plans import condensed
from basketry.plans.condensed import best_itemsets, closed_itemsets
from basketry.plans.mining import frequent_itemsets
from tests.model import baskets_from_pairs, candidates
from tests.test_rules import random_pairs


@pytest.mark.parametrize("seed", range(2))
def test_closed_sets_hold_all_supports(spark, seed):
    pairs = random_pairs(seed) + [(f"same{i}", item) for i in range(7) for item in "xyz"]
    supports, _ = candidates(baskets_from_pairs(pairs).values(), 5, chunks=1)
    frame = spark.createDataFrame(pairs, "basket_id string, item string")
    rows = closed_itemsets(frequent_itemsets(frame, 5)).collect()
    closed = {tuple(r.itemset): r.support for r in rows}
    assert len(rows) == len(closed) < len(supports)
    assert supports == {x: max(n for c, n in closed.items() if {*x} <= {*c}) for x in supports}
    assert {tuple(r.itemset) for r in rows if r.is_maximal} == {x for x in supports if not any({*x} < {*y} for y in supports)}


@pytest.mark.parametrize("best", [1, 7, 60, 5000])
def test_best_sets(spark, best):
    pairs = random_pairs(8, 25)
    supports, _ = candidates(baskets_from_pairs(pairs).values(), 2, chunks=1)
    ordered = sorted((-n, x) for x, n in supports.items() if len(x) > 1)[:best]
    frame = spark.createDataFrame(pairs * 2, "basket_id string, item string")
    rows = best_itemsets(frame, best, part_rows=3).collect()
    assert [(r.rank, r.k, tuple(r.itemset), r.support) for r in rows] == [(i, len(x), x, -n) for i, (n, x) in enumerate(ordered, 1)]
    assert best_itemsets(frame.limit(0), best).count() == 0


def test_pairs_are_counted_by_numbers(spark, monkeypatch):
    met = []
    monkeypatch.setattr(condensed, "basket_meetings", lambda rows, *rest: met.append(dict(rows.dtypes)["item"]) or basket_meetings(rows, *rest))
    frame = spark.createDataFrame([(u, i) for u in "uvw" for i in ("b", "Z", "é")], "basket_id string, item string")
    assert [r["itemset"] for r in best_itemsets(frame, 4).collect()] == [["Z", "b"], ["Z", "b", "é"], ["Z", "é"], ["b", "é"]]
    # Only the pairs of the most frequent items, which set the least support, still have names.
    assert met == ["string", "bigint"]
