"""Estimating plans: a sampled miner and the top pairs by support."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.estimates import sample_baskets, sample_fraction_for
from basketry.operators.itemsets import item_support
from basketry.plans.mining import frequent_itemsets

# How many of the most supported items bound the support of the top pairs.
HEAVY_ITEMS = 64


def sampled_frequent_itemsets(pairs: DataFrame, support: int, fraction: float | None = None) -> DataFrame:
    """``(k, itemset, support_est)`` from a basket sample.

    Baskets are sampled whole by a hash of their id, the sample is mined at
    ``ceil(fraction * support)`` and supports are scaled back by
    ``1 / fraction``.  The default fraction keeps all estimates within 10%
    with a chance of 99.9%, so large inputs are mined from a small share of their
    baskets.
    """
    p = sample_fraction_for(support) if fraction is None else fraction
    sample = sample_baskets(pairs, p)
    found = frequent_itemsets(sample, max(1, math.ceil(p * support)))
    return found.select("k", "itemset", (F.col("support") / F.lit(p)).alias("support_est"))


def top_pairs(pairs: DataFrame, n: int = 100, heavy_items: int = HEAVY_ITEMS) -> DataFrame:
    """``(itemset, support_est)`` of the ``n`` item pairs held by the most baskets.

    The pairs of the ``heavy_items`` most supported items (twice as many, until
    they form ``n`` pairs or are all items) give a lower bound ``L`` on the
    ``n``-th largest pair support.  A pair reaching ``L`` needs both items to reach it, so mining pairs at support ``L`` counts only
    baskets trimmed to those items, never all pairs of the input.  The
    supports returned are exact.
    """
    supports = item_support(pairs)
    items = supports.count()
    while True:
        heavy = supports.orderBy(F.col("support").desc(), F.col("item")).limit(heavy_items).select("item")
        heavy_pairs = frequent_itemsets(pairs.join(heavy, "item", "left_semi"), 1, max_size=2)
        bound_row = (
            heavy_pairs.where(F.col("k") == 2)
            .orderBy(F.col("support").desc())
            .select("support")
            .limit(n)
            .agg(F.count(F.lit(1)).alias("c"), F.min("support").alias("m"))
            .first()
        )
        if bound_row["c"] >= n or heavy_items >= items:
            break
        heavy_items *= 2
    bound = int(bound_row["m"]) if bound_row["c"] >= n else 1
    found = frequent_itemsets(pairs, bound, max_size=2).where(F.col("k") == 2)
    return (
        found.orderBy(F.col("support").desc(), F.col("itemset"))
        .limit(n)
        .select("itemset", F.col("support").cast("double").alias("support_est"))
    )
