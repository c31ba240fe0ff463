"""How well recommendations foresee what baskets take up next, year by year.

For each year, rules are mined from everything before it.  Baskets that existed by
then and took up new items in that year are tested: their recommendations, and the
most popular items that they lacked, are compared with the new items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.plans.grouped_rules import grouped_itemsets, recommend_by_group
from basketry.session import run_dir, stored


def _popular_hits(history: DataFrame, tested: DataFrame, targets: DataFrame, best: int, folder: str) -> DataFrame:
    """``(group, popular_hits)``: targets among the ``best`` most popular items that their basket lacks.

    An item's place among those a basket lacks is its place among all, less the
    basket's own items before it.  So only ``best`` places beyond the largest tested basket matter.
    """
    largest = tested.groupBy("group", "basket_id").count().agg(F.max("count")).first()[0] or 0
    popular = history.groupBy("group", "item").agg(F.count("*").alias("support"))
    order = Window.partitionBy("group").orderBy(F.desc("support"), "item")
    places = popular.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best + largest).drop("support")
    places = stored(places, f"{folder}/places")
    rows = tested.withColumn("own", F.lit(1)).unionByName(targets.withColumn("own", F.lit(0))).join(places, ["group", "item"])
    before = F.sum("own").over(Window.partitionBy("group", "basket_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    return (
        rows.withColumn("before", before).where((F.col("own") == 0) & (F.col("place") - F.col("before") <= best))
        .groupBy("group").agg(F.count("*").alias("popular_hits"))
    )


def yearly_backtest(firsts: DataFrame, divisor: int, floor: int, best: int = 10) -> DataFrame:
    """``(year, baskets, targets, recommended, hits, popular_hits)`` for every year with tested baskets.

    ``firsts`` holds ``(basket_id, item, year)``: the year in which a basket took up each of its items.
    """
    folder = run_dir(firsts.sparkSession, "backtest")
    firsts = stored(firsts, f"{folder}/firsts")
    starts = stored(firsts.groupBy("basket_id").agg(F.min("year").alias("start")), f"{folder}/starts")
    year = F.col("year").cast("string").alias("group")
    targets = stored(firsts.join(starts, "basket_id").where("year > start").select(year, "basket_id", "item"), f"{folder}/targets")
    years = F.broadcast(targets.select("group").distinct())  # One row a year.
    history = stored(firsts.join(years, F.col("group").cast("int") > F.col("year")).select("group", "basket_id", "item"), f"{folder}/history")
    users = stored(targets.groupBy("group", "basket_id").agg(F.count("*").alias("n")), f"{folder}/tested-baskets")
    tested = stored(history.join(users, ["group", "basket_id"], "left_semi"), f"{folder}/tested")

    found = stored(recommend_by_group(tested, grouped_itemsets(history, divisor, floor), best), f"{folder}/recommended")
    hits = found.join(targets, ["group", "basket_id", "item"], "left_semi").groupBy("group").agg(F.count("*").alias("hits"))
    totals = users.groupBy("group").agg(F.count("*").alias("baskets"), F.sum("n").alias("targets"))
    recommended = found.groupBy("group").agg(F.count("*").alias("recommended"))
    popular = _popular_hits(history, tested, targets, best, folder)
    joined = totals.join(recommended, "group", "left").join(hits, "group", "left").join(popular, "group", "left")
    return joined.select(
        F.col("group").cast("int").alias("year"), "baskets", "targets",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("recommended", "hits", "popular_hits")],
    )
