"""Item combinations of any size, against a brute-force count."""

import pytest

from basketry.operators.itemsets import basket_combinations, combination_support
from tests.model import supports

BASKETS = {"u1": ["a", "b", "c", "d", "e"], "u2": ["a", "b", "c", "d"], "u3": ["b", "d"], "u4": ["a"], "u5": []}


@pytest.mark.parametrize("k", [1, 2, 3, 4])
def test_every_combination_is_listed_and_counted(spark, k):
    baskets = spark.createDataFrame(list(BASKETS.items()), "basket_id string, items array<string>")
    want = supports(BASKETS.values(), k)
    assert basket_combinations(baskets, k).count() == sum(want.values())
    assert {tuple(r["itemset"]): r["support"] for r in combination_support(baskets, k).collect()} == want


def test_a_basket_of_many_items_needs_no_array_of_all_pairs(spark):
    baskets = spark.sql("select 'u' basket_id, transform(sequence(1, 3000), i -> lpad(i, 5, '0')) items")
    assert basket_combinations(baskets).count() == 3000 * 2999 // 2
