"""Frequent orders: items that many baskets first met one after the other.

Every item of a basket has one first time, so a basket supports a sequence of three
or more exactly if it supports the sequence without its last item and the one
without its first.  Each level therefore joins the occurrences of the level before
with themselves, where the end of one is the beginning of the other; only pairs
need the times.  No task holds the visits of a whole basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.meetings import PART_ROWS, basket_meetings
from basketry.session import run_dir, stored


def _first_times(visits: DataFrame, support: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """First visits of frequent items, with the number ``held`` by the basket, and the supports of these items."""
    firsts = stored(visits.groupBy("basket_id", "item").agg(F.min("at").alias("at")), f"{folder}/visits")
    items = firsts.groupBy("item").agg(F.count("*").alias("support")).where(F.col("support") >= support)
    items = stored(items, f"{folder}/items")
    kept = stored(firsts.join(items, "item", "left_semi"), f"{folder}/kept")
    held = stored(kept.groupBy("basket_id").agg(F.count("*").alias("held")).where("held > 1"), f"{folder}/held")
    return kept.join(held, "basket_id"), items


def frequent_sequences(visits: DataFrame, support: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``(k, sequence, support)``: every order of distinct items that at least ``support`` baskets follow.

    ``visits`` holds ``(basket_id, item, at)`` rows without nulls; only the first
    ``at`` of an item in a basket counts.  Other items may lie between, and equal times
    support neither order.
    """
    if support < 1:
        raise ValueError("support must be at least 1")
    folder = run_dir(visits.sparkSession, "sequences")
    firsts, items = _first_times(visits, support, folder)
    found = items.select(F.lit(1).alias("k"), F.array("item").alias("sequence"), "support")
    longer = basket_meetings(firsts, part_rows).where(F.col("a.at") < F.col("b.at")).select(
        "basket_id", F.array("a.item", "b.item").alias("sequence")
    )
    k = 2
    while True:
        counts = longer.groupBy("sequence").agg(F.count("*").alias("support")).where(F.col("support") >= support)
        level = stored(counts.select(F.lit(k).alias("k"), "sequence", "support"), f"{folder}/k={k}")
        if level.isEmpty():
            return found
        found = found.union(level)
        kept = stored(longer.join(level, "sequence", "left_semi").select("basket_id", "sequence"), f"{folder}/occurrences-{k}")
        starts = kept.select("basket_id", F.slice("sequence", 2, k - 1).alias("_middle"), F.col("sequence").alias("_start"))
        ends = kept.select("basket_id", F.slice("sequence", 1, k - 1).alias("_middle"), F.element_at("sequence", -1).alias("_last"))
        longer = starts.join(ends, ["basket_id", "_middle"]).select("basket_id", F.concat("_start", F.array("_last")).alias("sequence"))
        k += 1
