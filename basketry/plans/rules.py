"""Association rules from frequent itemsets, and recommendations by them.

A rule ``antecedent -> consequent`` splits a frequent itemset into one item and the
rest.  Its confidence is the share of the baskets holding the antecedent that also
hold the consequent.  Every part of a frequent itemset is frequent too, so all
supports come from the itemsets and no basket is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.operators.itemsets import extend_by_one
from basketry.session import run_dir, stored


def association_rules(itemsets: DataFrame, min_confidence: float = 0.0) -> DataFrame:
    """``(antecedent, consequent, support, confidence)`` of every rule with at least ``min_confidence``.

    ``itemsets`` holds ``(itemset, support)`` rows: frequent itemsets of all sizes.
    """
    splits = itemsets.where(F.size("itemset") > 1).select(
        F.explode("itemset").alias("consequent"), "itemset", "support"
    ).select(F.array_remove("itemset", F.col("consequent")).alias("antecedent"), "consequent", "support")
    parts = itemsets.select(F.col("itemset").alias("antecedent"), F.col("support").alias("_antecedent_support"))
    return splits.join(parts, "antecedent").where(
        F.col("support") >= min_confidence * F.col("_antecedent_support")
    ).select("antecedent", "consequent", "support", (F.col("support") / F.col("_antecedent_support")).alias("confidence"))


def with_lift(rules: DataFrame, itemsets: DataFrame, baskets: int) -> DataFrame:
    """Add ``lift``: how much likelier the consequent is in a basket with the antecedent than in any of ``baskets``."""
    single = itemsets.where(F.size("itemset") == 1).select(
        F.element_at("itemset", 1).alias("consequent"), F.col("support").alias("_consequent_support")
    )
    lift = F.col("confidence") * baskets / F.col("_consequent_support")
    return rules.join(single, "consequent").select(*rules.columns, lift.alias("lift"))


def decisive_rules(rules: DataFrame) -> DataFrame:
    """Rules that are surer than every rule with the same consequent and a part of the antecedent.

    A basket that holds an antecedent holds its parts, so the others never decide
    how sure a consequent is.  Parts with one item less are enough to compare: where
    such a part is outdone itself, the part that outdoes it also outdoes the rule.
    """
    parts = rules.where(F.size("antecedent") > 1).select(
        "antecedent", "consequent", "confidence", F.explode("antecedent").alias("_left_out")
    )
    smaller = rules.select(F.col("antecedent").alias("_part"), "consequent", F.col("confidence").alias("_part_confidence"))
    outdone = (
        parts.withColumn("_part", F.array_remove("antecedent", F.col("_left_out")))
        .join(smaller, ["_part", "consequent"]).where(F.col("_part_confidence") >= F.col("confidence"))
    )
    return rules.join(outdone.select("antecedent", "consequent"), ["antecedent", "consequent"], "left_anti")


def _held_antecedents(baskets: DataFrame, antecedents: DataFrame, folder: str) -> DataFrame:
    """``(number, antecedent)``: the antecedents that each basket ``(number, items)`` holds.

    Antecedents form a prefix tree.  Each step extends the prefixes found in a basket
    by one of its later items, and keeps those that are in the tree.
    """
    sizes = F.explode(F.sequence(F.lit(1), F.size("antecedent")))
    tree = antecedents.select("antecedent", sizes.alias("k")).groupBy("k", F.slice("antecedent", F.lit(1), F.col("k")).alias("itemset")).agg(
        F.max(F.size("antecedent") == F.col("k")).alias("_whole")
    )
    tree = stored(tree, f"{folder}/prefixes")
    depth = tree.agg(F.max("k")).first()[0] or 0
    reached = baskets.select("number", F.array().cast("array<string>").alias("itemset"), F.col("items").alias("rest"))
    for k in range(1, depth + 1):
        level = tree.where(F.col("k") == k).select("itemset", "_whole")
        reached = stored(extend_by_one(reached, keep=["number"]).join(level, "itemset"), f"{folder}/held/k={k}")
    if not depth:
        return reached.select("number", F.col("itemset").alias("antecedent")).limit(0)
    every = baskets.sparkSession.read.schema("number long, itemset array<string>, _whole boolean, k int").parquet(f"{folder}/held")
    return every.where("_whole").select("number", F.col("itemset").alias("antecedent"))


def recommend(pairs: DataFrame, rules: DataFrame, best: int = 10) -> DataFrame:
    """``(basket_id, rank, item, confidence)``: up to ``best`` items that each basket lacks, the surest first.

    ``pairs`` holds distinct ``(basket_id, item)`` rows, ``rules`` has
    ``antecedent``, ``consequent`` and ``confidence``.  An item is as sure as its
    surest rule whose antecedent the basket holds; equal ones go by the item's order.
    Baskets without a match have no row.

    Baskets are reduced to the items of rules, and equal ones are matched once.
    """
    folder = run_dir(pairs.sparkSession, "recommend")
    rules = stored(decisive_rules(rules), f"{folder}/rules")
    items = rules.select(F.explode(F.array_append("antecedent", F.col("consequent"))).alias("item")).distinct()
    reduced = (
        pairs.join(stored(items, f"{folder}/items"), "item", "left_semi")
        .groupBy("basket_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    )
    reduced = stored(reduced, f"{folder}/reduced")
    baskets = stored(reduced.select("items").distinct().withColumn("number", F.monotonically_increasing_id()), f"{folder}/baskets")

    held = _held_antecedents(baskets, rules.select("antecedent").distinct(), folder)
    scores = held.join(rules, "antecedent").groupBy("number", "consequent").agg(F.max("confidence").alias("confidence"))
    own = baskets.select("number", F.explode("items").alias("consequent"))
    order = Window.partitionBy("number").orderBy(F.desc("confidence"), "consequent")
    lists = (
        scores.join(own, ["number", "consequent"], "left_anti")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        .groupBy("number").agg(F.collect_list(F.struct("rank", F.col("consequent").alias("item"), "confidence")).alias("found"))
    )
    listed = stored(lists.join(baskets, "number").select("items", "found"), f"{folder}/lists")
    return reduced.join(listed, "items").select("basket_id", F.explode("found").alias("found")).select("basket_id", "found.*")
