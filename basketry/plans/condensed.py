"""Condensed results of mining: closed and maximal itemsets, and the best sets without a threshold."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import distinct_pairs
from basketry.operators.itemsets import leave_one_out
from basketry.operators.meetings import PART_ROWS, basket_meetings
from basketry.operators.numbers import numbered
from basketry.session import run_dir, stored


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Keep the closed ones of frequent ``(k, itemset, support)`` rows, with ``is_maximal``.

    A set is closed if no larger one has its support, and maximal if no larger one
    is frequent.  Supports never rise with size, so one more item is enough to look at.
    """
    larger = (
        itemsets.where("k > 1").select(F.explode(leave_one_out(F.col("itemset"))).alias("itemset"), F.col("support").alias("_larger"))
        .groupBy("itemset").agg(F.max("_larger").alias("_larger"))
    )
    found = itemsets.join(larger, "itemset", "left").where(F.col("_larger").isNull() | (F.col("_larger") < F.col("support")))
    return found.select("k", "itemset", "support", F.col("_larger").isNull().alias("is_maximal"))


def _best(sets: DataFrame, best: int) -> DataFrame:
    return sets.orderBy(F.desc("support"), "itemset").limit(best)


def _frequent_enough(pairs: DataFrame, best: int, folder: str) -> DataFrame:
    """Pairs without the items that are too rare for the best sets.

    The most frequent items form at least ``best`` pairs; the least support among
    the best of those is one that all of the best sets reach, and so do their items.
    """
    items = pairs.groupBy("item").agg(F.count("*").alias("support")).where("support > 1")
    items = stored(items, f"{folder}/items")
    top = items.orderBy(F.desc("support"), "item").limit(2 + math.isqrt(2 * best))
    some = _best(_pair_supports(_with_held(pairs.join(top, "item", "left_semi"), f"{folder}/top"), PART_ROWS), best)
    found = some.agg(F.count("*").alias("n"), F.min("support").alias("least")).first()
    least = found.least if found.n == best else 2
    return pairs.join(items.where(F.col("support") >= least), "item", "left_semi")


def _with_held(pairs: DataFrame, folder: str) -> DataFrame:
    pairs = stored(pairs.select("basket_id", "item"), f"{folder}/pairs")
    held = pairs.groupBy("basket_id").agg(F.count("*").alias("held")).where("held > 1")
    return pairs.join(stored(held, f"{folder}/held"), "basket_id")


def _pair_supports(rows: DataFrame, part_rows: int) -> DataFrame:
    met = basket_meetings(rows, part_rows).where(F.col("a.item") < F.col("b.item"))
    counts = met.groupBy(F.col("a.item").alias("one"), F.col("b.item").alias("two")).agg(F.count("*").alias("support"))
    return counts.where("support > 1").select(F.array("one", "two").alias("itemset"), "support")


def best_itemsets(pairs: DataFrame, best: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``(rank, k, itemset, support)``: the ``best`` sets of two or more items that most baskets hold.

    Only sets in at least two baskets count, and equal supports go by ``itemset``.
    A set never comes before the same set without its last item, so each level
    only extends those sets of the level before that are among the best so far.
    Items are counted by numbers in their order, which are shorter than names.
    """
    folder = run_dir(pairs.sparkSession, "best_itemsets")
    kept = _frequent_enough(stored(distinct_pairs(pairs), f"{folder}/pairs"), best, folder)
    names = numbered(kept.select("item").distinct(), "item", f"{folder}/names")
    rows = _with_held(kept.join(names, "item").select("basket_id", F.col("number").alias("item")), f"{folder}/kept")
    found = stored(_best(_pair_supports(rows, part_rows), best), f"{folder}/k=2")
    items = stored(rows.select("basket_id", "item"), f"{folder}/rows")
    holders = items.select("basket_id", F.array("item").alias("itemset"))
    k = 2
    while not (newest := found.where(F.size("itemset") == k).select("itemset")).isEmpty():
        longer = holders.join(items, "basket_id").where(F.col("item") > F.element_at("itemset", -1))
        longer = longer.select("basket_id", F.array_append("itemset", F.col("item")).alias("itemset"))
        holders = stored(longer.join(newest, "itemset", "left_semi").select("basket_id", "itemset"), f"{folder}/holders-{k}")
        extended = holders.join(items, "basket_id").where(F.col("item") > F.element_at("itemset", -1))
        counts = extended.groupBy(F.array_append("itemset", F.col("item")).alias("itemset")).agg(F.count("*").alias("support"))
        k += 1
        found = stored(_best(found.union(counts.where("support > 1")), best), f"{folder}/k={k}")
    parts = found.select("itemset", "support", F.explode("itemset").alias("number")).join(names, "number")
    found = parts.groupBy("itemset", "support").agg(F.array_sort(F.collect_list("item")).alias("names")).select(F.col("names").alias("itemset"), "support")
    ordered = found.agg(F.array_sort(F.collect_list(F.struct((-F.col("support")).alias("order"), "itemset"))).alias("sets"))
    return ordered.select(F.posexplode("sets").alias("place", "found")).select(
        (F.col("place") + 1).alias("rank"), F.size("found.itemset").alias("k"), "found.itemset", (-F.col("found.order")).alias("support")
    )
