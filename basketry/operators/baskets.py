"""Baskets: the set of distinct items that share a basket id.

Pairs are ``(basket_id, item)`` string rows; repeats are allowed and change
nothing.  A basket row is ``(basket_id, items, n_items)`` with ``items``
sorted in code-point order, which is Spark's string order.

The mining plans never need whole basket arrays of untrimmed data: they count
from pairs and build arrays only after rare items are gone.  The functions
here materialise full baskets for callers that want them as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import run_dir, stored


def distinct_pairs(pairs: DataFrame, group_cols=()) -> DataFrame:
    """Each (group, basket, item) once.  Spark deduplicates map-side before the shuffle."""
    return pairs.select(*group_cols, "basket_id", "item").distinct()


def invert_pairs(pairs: DataFrame) -> DataFrame:
    """Swap the roles: every item becomes a basket holding the old basket ids."""
    return pairs.select(F.col("item").alias("basket_id"), F.col("basket_id").alias("item"))


def drop_empty_items(pairs: DataFrame) -> DataFrame:
    """Remove pairs whose item is the empty string; an item of blanks stays."""
    return pairs.where(F.col("item") != F.lit(""))


def build_baskets(pairs: DataFrame, group_cols=()) -> DataFrame:
    """``(basket_id, items, n_items)``: each basket's distinct items, sorted.

    ``collect_set`` deduplicates in the partial aggregation, so repeated pairs
    are dropped before they are shuffled.
    """
    return (
        pairs.groupBy(*group_cols, "basket_id")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
        .select(*group_cols, "basket_id", "items", F.size("items").alias("n_items"))
    )


def larger_than(baskets: DataFrame, min_size: int) -> DataFrame:
    """Keep baskets with strictly more than ``min_size`` distinct items."""
    return baskets.where(F.col("n_items") > F.lit(min_size))


def basket_sizes(pairs: DataFrame, group_cols=()) -> DataFrame:
    """``(basket_id, n_items)`` without building item arrays: distinct pairs, then a count."""
    return distinct_pairs(pairs, group_cols).groupBy(*group_cols, "basket_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_items")
    )


def pairs_of_large_baskets(pairs: DataFrame, min_size: int, group_cols=()) -> DataFrame:
    """Pairs of the baskets with more than ``min_size`` distinct items, without building arrays.

    The ids of those baskets are written as a table first, so that the join can
    split a very large basket.
    """
    keep = basket_sizes(pairs, group_cols).where(F.col("n_items") > F.lit(min_size)).select(
        *group_cols, "basket_id"
    )
    keep = stored(keep, run_dir(pairs.sparkSession, "large_baskets"))
    return pairs.join(keep, [*group_cols, "basket_id"], "left_semi")


def count_baskets(pairs: DataFrame) -> int:
    """Number of distinct basket ids: the ``N`` of relative support thresholds."""
    return pairs.select("basket_id").distinct().count()


def size_histogram(pairs: DataFrame) -> DataFrame:
    """``(n_items, baskets)``: how many baskets have each number of distinct items."""
    return basket_sizes(pairs).groupBy("n_items").agg(F.count(F.lit(1)).alias("baskets"))
