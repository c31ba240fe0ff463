"""Itemset generators and support counts.

An itemset is an ``array<string>`` in ascending code-point order; its support
is the number of baskets holding every item.  Generators emit rows (explode),
never all subsets of a basket inside one array, and counts are plain
``groupBy().agg(count)`` or ``sum`` so Spark combines them map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import distinct_pairs
from basketry.session import run_dir, stored


def extend_by_one(occurrences: DataFrame, keep=(), left: int = 0) -> DataFrame:
    """One step of prefix extension.

    Each row ``(itemset, rest, ...)`` holds an itemset and the basket's items
    that sort after its last item.  For every item ``y`` of ``rest`` a row
    ``(itemset + [y], items of rest after y)`` is produced, so every sorted
    subset of a basket is reached exactly once.  Rows with fewer than ``left``
    items after ``y`` are left out.  The step is narrow: no shuffle, only built-in
    generator and array functions.
    """
    exploded = occurrences.select(*keep, "itemset", "rest", F.posexplode("rest").alias("_pos", "_y"))
    if left:
        exploded = exploded.where(F.size("rest") - F.col("_pos") > left)
    return exploded.select(
        *keep,
        F.concat("itemset", F.array("_y")).alias("itemset"),
        F.slice("rest", F.col("_pos") + 2, F.size("rest") - F.col("_pos") - 1).alias("rest"),
    )


def basket_combinations(baskets: DataFrame, k: int = 2) -> DataFrame:
    """``(basket_id, itemset)``: every k-subset of every basket, one row each."""
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = baskets.where(F.size("items") >= k).select(
        "basket_id", F.array().cast("array<string>").alias("itemset"), F.col("items").alias("rest")
    )
    for missing in reversed(range(k)):
        rows = extend_by_one(rows, keep=["basket_id"], left=missing)
    return rows.select("basket_id", "itemset")


def item_support(pairs: DataFrame, group_cols=()) -> DataFrame:
    """``(item, support)``: baskets holding each item; repeated pairs count once."""
    return distinct_pairs(pairs, group_cols).groupBy(*group_cols, "item").agg(
        F.count(F.lit(1)).alias("support")
    )


def combination_support(baskets: DataFrame, k: int = 2) -> DataFrame:
    """``(itemset, support)`` for every k items found together in a basket."""
    return basket_combinations(baskets, k).groupBy("itemset").agg(F.count(F.lit(1)).alias("support"))


def leave_one_out(itemset: Column) -> Column:
    """The ``k`` subsets of size ``k - 1`` of an itemset of distinct items, as an array."""
    return F.transform(itemset, lambda x: F.array_remove(itemset, x))


def leave_one_out_subsets(itemsets: DataFrame) -> DataFrame:
    """``(itemset, subset)``: one row per subset obtained by removing one item."""
    return itemsets.select("itemset", F.explode(leave_one_out(F.col("itemset"))).alias("subset"))


def live_items(itemsets: DataFrame, group_cols=()) -> DataFrame:
    """``(item)``: the distinct items found in a collection of itemsets."""
    return itemsets.select(*group_cols, F.explode("itemset").alias("item")).distinct()


def subset_support(baskets: DataFrame, items_per_step: int = 4) -> DataFrame:
    """``(itemset, support)`` of every non-empty set that some basket holds, of any size, without a threshold.

    ``baskets`` has one sorted array ``items`` per basket.  Equal baskets are merged
    first.  Each step decides which of the next few items a set takes, and merges all
    baskets that agree on the chosen items and on those still undecided; a set's support
    so adds up over all its supersets without listing the sets of every basket.
    """
    folder = run_dir(baskets.sparkSession, "subset_support")
    chosen = F.array().cast("array<string>").alias("itemset")
    states = baskets.groupBy(F.col("items").alias("rest")).agg(F.count("*").alias("support"))
    states = stored(states.select(chosen, "rest", "support"), f"{folder}/baskets")
    steps = -(-(states.agg(F.max(F.size("rest"))).first()[0] or 0) // items_per_step)
    for step in range(steps):
        head = F.slice("rest", 1, items_per_step)
        choices = F.explode(F.sequence(F.lit(0), F.call_function("shiftleft", F.lit(1), F.size(head)) - 1))
        taken = F.filter(head, lambda item, place: F.getbit(F.col("_choice"), place) == 1)
        undecided = F.slice("rest", F.lit(items_per_step + 1), F.greatest(F.size("rest") - items_per_step, F.lit(0)))
        states = (
            states.select("*", choices.alias("_choice"))
            .groupBy(F.concat("itemset", taken).alias("itemset"), undecided.alias("rest")).agg(F.sum("support").alias("support"))
        )
        states = stored(states, f"{folder}/step-{step}")
    return states.where(F.size("itemset") > 0).select("itemset", "support")
