"""Frequent itemsets from bit maps of baskets, for data with very large baskets.

Baskets are numbered, and an itemset is a sparse bit map of the baskets that hold
it: one row for each 64 numbers, its word, that has any.  Two itemsets that differ
in their last item only are joined word by word, and the bits they have in common are
those of the itemset with both last items.  No row or task ever holds a basket, so
one of any size is counted across the cluster, and equal words cost the same
however many baskets they stand for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import distinct_pairs
from basketry.operators.meetings import PART_ROWS, basket_meetings
from basketry.session import run_dir, stored


def basket_bits(pairs: DataFrame, folder: str) -> DataFrame:
    """``(item, word, bits)``: the baskets of each item, 64 numbers to a word."""
    baskets = stored(pairs.select("basket_id").distinct().withColumn("_number", F.monotonically_increasing_id()), f"{folder}/baskets")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_number").bitwiseAND(63).cast("int"))
    return pairs.join(baskets, "basket_id").groupBy("item", F.shiftright("_number", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def _frequent(held: DataFrame, support: int) -> DataFrame:
    counts = held.groupBy("itemset").agg(F.sum(F.bit_count("bits")).alias("support"))
    return counts.where(F.col("support") >= support).select(F.size("itemset").alias("k"), "itemset", "support")


def frequent_itemsets(pairs: DataFrame, support: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``(k, itemset, support)``: every itemset held by at least ``support`` baskets.

    ``pairs`` holds ``(basket_id, item)`` rows; repeats change nothing.
    """
    if support < 1:
        raise ValueError("support must be at least 1")
    folder = run_dir(pairs.sparkSession, "vertical")
    pairs = stored(distinct_pairs(pairs), f"{folder}/pairs")
    items = pairs.groupBy("item").agg(F.count("*").alias("support")).where(F.col("support") >= support)
    items = stored(items, f"{folder}/items")
    found = items.select(F.lit(1).alias("k"), F.array("item").alias("itemset"), "support")

    bits = stored(basket_bits(pairs.join(items, "item", "left_semi"), folder), f"{folder}/bits")
    held = stored(bits.groupBy("word").agg(F.count("*").alias("held")).where("held > 1"), f"{folder}/held")
    met = basket_meetings(bits.join(held, "word").withColumnRenamed("word", "basket_id"), part_rows).where(F.col("a.item") < F.col("b.item"))
    longer = met.select(F.col("basket_id").alias("word"), F.array("a.item", "b.item").alias("itemset"), F.col("a.bits").bitwiseAND(F.col("b.bits")).alias("bits"))
    k = 2
    while True:
        longer = longer.where("bits <> 0")
        level = stored(_frequent(longer, support), f"{folder}/k={k}")
        # The parts of a larger set are k + 1 sets of this size.
        size = level.count()
        found = found.union(level) if size else found
        if size <= k:
            return found
        kept = stored(longer.join(level, "itemset", "left_semi").select("word", "itemset", "bits"), f"{folder}/bits-{k}")
        start, last = F.slice("itemset", 1, k - 1).alias("_start"), F.element_at("itemset", -1)
        one = kept.select("word", start, F.col("itemset").alias("_one"), last.alias("_last"), "bits")
        two = kept.select("word", start, last.alias("_next"), F.col("bits").alias("_bits"))
        longer = one.join(two, ["word", "_start"]).where(F.col("_last") < F.col("_next")).select(
            "word", F.array_append("_one", F.col("_next")).alias("itemset"), F.col("bits").bitwiseAND(F.col("_bits")).alias("bits")
        )
        k += 1
