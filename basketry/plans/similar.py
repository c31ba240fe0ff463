"""The most similar items of each item, by the baskets that hold both.

Similarity is the number of common baskets over the number that hold either.  The
result is exact for every item, however rare, and no support threshold applies:

1. Of each basket, the ``best + 1`` rarest items are known.  They hold all partners
   worth knowing that share only this basket with an item, because any other one
   is less similar than ten of these.
2. The partners found so far give each item a least similarity that its best
   ones reach.
3. Common baskets are counted only for items that may share two of them, and whose
   sizes allow that similarity: it is never above the smaller size over the larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.operators.baskets import distinct_pairs
from basketry.operators.meetings import PART_ROWS, basket_meetings
from basketry.operators.numbers import numbered
from basketry.session import run_dir, stored


def _similarity(common: Column, size: Column, other_size: Column) -> Column:
    return common / (size + other_size - common)


def _ranked(partners: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "similar")
    return partners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _sized_pairs(pairs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs with ``size``, the item's number of baskets, and ``held``, the basket's number of items.

    Items are numbers in the order of their names, which the second table holds.
    """
    pairs = stored(distinct_pairs(pairs), f"{folder}/pairs")
    sizes = numbered(pairs.groupBy("item").agg(F.count("*").alias("size")), "item", f"{folder}/sizes")
    held = stored(pairs.groupBy("basket_id").agg(F.count("*").alias("held")).where("held > 1"), f"{folder}/baskets")
    rows = pairs.join(held, "basket_id").join(sizes, "item").select("basket_id", F.col("number").alias("item"), "size", "held")
    return stored(rows, f"{folder}/sized"), sizes.select("number", "item")


def similar_items(pairs: DataFrame, best: int = 10, part_rows: int = PART_ROWS) -> DataFrame:
    """``(item, rank, similar, common, similarity)``: up to ``best`` others for each item, most similar first.

    ``pairs`` holds ``(basket_id, item)`` rows; repeats change nothing.  Equal
    similarities go by the order of ``similar``.  An item that shares no basket has
    no row.
    """
    folder = run_dir(pairs.sparkSession, "similar_items")
    rows, names = _sized_pairs(pairs, folder)

    rarest = Window.partitionBy("basket_id").orderBy("size", "item")
    few = rows.withColumn("_place", F.row_number().over(rarest)).where(F.col("_place") <= best + 1)
    few = stored(few.select("basket_id", F.col("item").alias("similar"), F.col("size").alias("other_size")), f"{folder}/rarest")
    near = (
        rows.join(few, "basket_id").where(F.col("item") != F.col("similar"))
        .groupBy("item", "similar").agg(F.count("*").alias("common"), F.min("size").alias("size"), F.min("other_size").alias("other_size"))
    )
    near = near.withColumn("similarity", _similarity(F.col("common"), F.col("size"), F.col("other_size")))
    near = stored(_ranked(near, best), f"{folder}/near")
    least = near.where(F.col("rank") == best).select("item", F.col("similarity").alias("least"))
    least = stored(least, f"{folder}/least")

    shared = rows.where("size > 1").join(least, "item", "left").withColumn("least", F.coalesce("least", F.lit(0.0)))
    shared = stored(shared, f"{folder}/shared")
    highest = F.least("a.size", "b.size") / F.greatest("a.size", "b.size")
    counted = (
        basket_meetings(shared, part_rows).where(F.col("a.item") < F.col("b.item"))
        .where(highest >= F.least("a.least", "b.least"))
        .groupBy(F.col("a.item").alias("one"), F.col("b.item").alias("two"))
        .agg(F.count("*").alias("common"), *[F.min(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("size", "least")])
        .where("common > 1")
        .withColumn("similarity", _similarity(F.col("common"), F.col("a_size"), F.col("b_size")))
    )
    sides = F.explode(F.array(
        F.struct(F.col("one").alias("item"), F.col("two").alias("similar"), F.col("a_least").alias("least")),
        F.struct(F.col("two").alias("item"), F.col("one").alias("similar"), F.col("b_least").alias("least")),
    ))
    often = counted.select("common", "similarity", sides.alias("side")).where("similarity >= side.least")
    often = often.select("side.item", "side.similar", "common", "similarity")
    found = near.select(*often.columns).union(often)
    # A partner can be found twice, first with some of its common baskets only.
    whole = found.groupBy("item", "similar").agg(F.max("common").alias("common"), F.max("similarity").alias("similarity"))
    ranked = _ranked(whole, best).withColumnsRenamed({"item": "_item", "similar": "_similar"})
    named = ranked.join(names.withColumnRenamed("number", "_item"), "_item")
    named = named.join(names.select(F.col("number").alias("_similar"), F.col("item").alias("similar")), "_similar")
    return named.select("item", "rank", "similar", "common", "similarity")
