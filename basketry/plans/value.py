"""Itemsets by the value that their baskets earn with them, not by how many baskets hold them.

A set may earn more than its parts, so values cannot prune a search the way supports do.
What can is a bound: the set's own value plus that of all later items in the same
baskets.  No extension of the set earns more, so a set below the threshold by this
bound is not extended, while every set above it by its own value is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import run_dir, stored

#: Bounds may fall short of the threshold by this share, so that rounding never prunes a set.
ROUNDING = 1e-9


def _merged_baskets(values: DataFrame, least: float, folder: str) -> DataFrame:
    """Baskets of the items that can be in a result, as ``(itemset, value, rest, baskets)`` with an empty itemset.

    An item whose baskets earn less than ``least`` as a whole is in no result.  Baskets
    with the same remaining items become one row that adds up their values.
    """
    whole = stored(values.groupBy("basket_id").agg(F.sum("value").alias("_whole")), f"{folder}/baskets")
    items = values.join(whole, "basket_id").groupBy("item").agg(F.sum("_whole").alias("_most")).where(F.col("_most") >= least)
    kept = values.join(stored(items.select("item"), f"{folder}/items"), "item", "left_semi")
    rows = kept.groupBy("basket_id").agg(F.array_sort(F.collect_list(F.struct("item", "value"))).alias("row"))
    merged = (
        rows.select(F.col("row.item").alias("items"), F.explode("row").alias("one"))
        .groupBy("items", "one.item").agg(F.sum("one.value").alias("value"), F.count("*").alias("baskets"))
        .groupBy("items").agg(F.array_sort(F.collect_list(F.struct("item", "value"))).alias("rest"), F.max("baskets").alias("baskets"))
    )
    return merged.select(F.array().cast("array<string>").alias("itemset"), F.lit(0.0).alias("value"), "rest", "baskets")


def valuable_itemsets(rows: DataFrame, share: float) -> DataFrame:
    """``(k, itemset, baskets, value)`` of every itemset that earns at least ``share`` of the total value.

    ``rows`` holds ``(basket_id, item, value)`` with values above 0; rows of one basket
    and item add up.  A basket earns with a set it holds whole: the value of its rows
    of the set's items.  Without rows the result is empty.
    """
    folder = run_dir(rows.sparkSession, "valuable")
    values = stored(rows.groupBy("basket_id", "item").agg(F.sum("value").alias("value")), f"{folder}/values")
    least = share * (values.agg(F.sum("value")).first()[0] or 0.0)
    bound = least * (1 - ROUNDING)
    held = stored(_merged_baskets(values, bound, folder), f"{folder}/held-0")
    k, found = 0, None
    while True:
        k += 1
        longer = held.select("itemset", "value", "rest", "baskets", F.posexplode("rest").alias("_at", "_next")).select(
            F.array_append("itemset", F.col("_next.item")).alias("itemset"),
            (F.col("value") + F.col("_next.value")).alias("value"),
            F.slice("rest", F.col("_at") + 2, F.size("rest") - F.col("_at") - 1).alias("rest"),
            "baskets",
        )
        later = F.aggregate("rest.value", F.lit(0.0), lambda total, value: total + value)
        sets = stored(
            longer.groupBy("itemset").agg(
                F.sum("baskets").alias("baskets"), F.sum("value").alias("value"),
                F.sum(F.when(F.size("rest") > 0, F.col("value") + later)).alias("most"),
            ).where((F.col("value") >= least) | (F.col("most") >= bound)),
            f"{folder}/sets-{k}",
        )
        level = sets.where(F.col("value") >= least).select(F.lit(k).alias("k"), "itemset", "baskets", "value")
        found = level if found is None else found.union(level)
        extended = sets.where(F.col("most") >= bound).select("itemset")
        if extended.isEmpty():
            return found
        held = stored(longer.where(F.size("rest") > 0).join(extended, "itemset", "left_semi"), f"{folder}/held-{k}")
