"""Recommendations within groups: every group is mined, and recommended from, on its own, all in one run.

Baskets and items carry the key of their group, so that rules of one group never
match baskets of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.thresholds import relative_support_col
from basketry.plans.mining import mine
from basketry.plans.rules import association_rules, recommend
from basketry.session import run_dir, stored


def _keyed(group: Column, value: Column) -> Column:
    """A value with its group before it; hexadecimal digits keep the two apart whatever they hold."""
    return F.concat(F.hex(group), F.lit(":"), value)


def _group(keyed: Column) -> Column:
    return F.decode(F.unhex(F.substring_index(keyed, ":", 1)), "UTF-8")


def _value(keyed: Column) -> Column:
    return F.substr(keyed, F.instr(keyed, ":") + 1)


def grouped_itemsets(pairs: DataFrame, divisor: int, floor: int) -> DataFrame:
    """``(group, k, itemset, support)``: frequent itemsets of each group, at ``max(floor, ceil(N / divisor))`` of its ``N`` baskets.

    ``pairs`` holds distinct ``(group, basket_id, item)`` rows of strings.
    """
    sizes = pairs.select("group", "basket_id").distinct().groupBy("group").agg(F.count("*").alias("n"))
    support = relative_support_col(F.col("n"), divisor, floor)
    found = mine(pairs, group_cols=["group"], thresholds=sizes.select("group", support.alias("s"), support.alias("t")))
    return found.select("group", "k", "itemset", "support")


def recommend_by_group(
    pairs: DataFrame, itemsets: DataFrame, best: int, offered: DataFrame | None = None
) -> DataFrame:
    """``(group, basket_id, rank, item, confidence)``: up to ``best`` items that each basket lacks, by the rules of its group.

    ``pairs`` holds the baskets to recommend to, which may be some of those that were
    mined.  With ``offered``, ``(group, item)`` rows, nothing else is recommended; other
    items still count as what a basket holds.
    """
    group = F.col("group")
    keyed_sets = itemsets.select(F.transform("itemset", lambda item: _keyed(group, item)).alias("itemset"), "support")
    rules = association_rules(keyed_sets)
    if offered is not None:
        kept = stored(offered.select(_keyed(group, F.col("item")).alias("consequent")).distinct(), run_dir(pairs.sparkSession, "offered"))
        rules = rules.join(kept, "consequent", "left_semi")
    keyed = pairs.select(_keyed(group, F.col("basket_id")).alias("basket_id"), _keyed(group, F.col("item")).alias("item"))
    return recommend(keyed, rules, best).select(
        _group(F.col("basket_id")).alias("group"), _value(F.col("basket_id")).alias("basket_id"), "rank",
        _value(F.col("item")).alias("item"), "confidence",
    )
