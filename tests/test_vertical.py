"""Mining by bit maps against the level-wise miner's definitions, with baskets in several parts."""

import pytest

from basketry.plans.vertical import frequent_itemsets
from tests.model import baskets_from_pairs, candidates
from tests.test_rules import random_pairs


@pytest.mark.parametrize("seed,support", [(10, 2), (11, 9), (12, 200)])
def test_against_the_model(spark, seed, support):
    pairs = random_pairs(seed, 150) + [("big", f"i{i}") for i in range(40)]
    expected, _ = candidates([b for b in baskets_from_pairs(pairs).values() if len(b) < 40], support, chunks=1)
    frame = spark.createDataFrame(pairs * 2, "basket_id string, item string").repartition(5)
    rows = frequent_itemsets(frame, support, part_rows=3).collect()
    assert len(rows) == len(expected) and {tuple(r.itemset): r.support for r in rows} == expected
    assert all(r.k == len(r.itemset) for r in rows) and frequent_itemsets(frame.limit(0), support).count() == 0


def test_one_very_large_basket(spark):
    # 3,000 items in one basket make 4.5 million pairs; only two of them occur again.
    rows = spark.range(3000).selectExpr("'big' AS basket_id", "concat('i', id) AS item")
    rows = rows.union(spark.createDataFrame([("u", "i1"), ("u", "i2"), ("u", "i3")], rows.schema))
    found = {tuple(r.itemset) for r in frequent_itemsets(rows, 2).where("k > 1").collect()}
    assert found == {("i1", "i2"), ("i1", "i3"), ("i2", "i3"), ("i1", "i2", "i3")}
