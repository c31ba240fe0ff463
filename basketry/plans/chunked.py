"""Two-pass mining by chunks of baskets (Savasere, Omiecinski and Navathe, VLDB 1995).

Pass 1 mines every chunk of baskets on its own, at the chunk's share of the
minimum support, ``ceil(s * n_chunk / N)``.  An itemset held by at least ``s``
baskets overall must reach its share in at least one chunk, so the union of
the locally frequent itemsets misses no frequent itemset.  Pass 2 counts the
supports of exactly those candidates over all baskets.

Both passes are the level-wise miner: pass 1 mines all chunks at once with the
chunk as a group key, pass 2 restricts counting to the candidates.  Chunks are
formed by hashing the basket id, so they do not depend on file layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.plans.mining import mine


def assign_chunks(pairs: DataFrame, chunks: int) -> DataFrame:
    """Add a ``chunk`` column, the same for all pairs of one basket."""
    return pairs.withColumn("chunk", F.pmod(F.xxhash64("basket_id"), F.lit(chunks)).cast("string"))


def chunk_local_candidates(pairs: DataFrame, support: int, chunks: int = 4) -> DataFrame:
    """``(k, itemset, support, local_chunks, is_frequent)`` for every locally frequent itemset.

    ``support`` is the global support of the itemset, ``local_chunks`` the
    number of chunks where it was locally frequent, and ``is_frequent`` tells
    whether it reaches ``support`` overall; the frequent rows are exactly the
    frequent itemsets of the whole input.
    """
    if chunks < 1:
        raise ValueError("chunks must be at least 1")
    chunked = assign_chunks(pairs.select("basket_id", "item"), chunks)
    sizes = chunked.select("chunk", "basket_id").distinct().groupBy("chunk").agg(
        F.count(F.lit(1)).alias("n")
    )
    # One row per chunk: the window over all of them is tiny.
    total = F.sum("n").over(Window.partitionBy())
    local_s = F.greatest(F.lit(1), F.ceil(F.lit(support) * F.col("n") / total)).cast("long")
    thresholds = sizes.select("chunk", local_s.alias("s"), local_s.alias("t"))
    local = mine(chunked, group_cols=["chunk"], thresholds=thresholds)
    cand = local.groupBy("k", "itemset").agg(F.count(F.lit(1)).cast("int").alias("local_chunks"))
    counted = mine(pairs.select("basket_id", "item"), 1, restrict_to=cand.select("k", "itemset"))
    return counted.join(cand, ["k", "itemset"]).select(
        "k", "itemset", "support", "local_chunks", (F.col("support") >= F.lit(support)).alias("is_frequent")
    )
