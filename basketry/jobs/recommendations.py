"""Jobs that use what users reviewed together: rules, recommendations, similar businesses and the sets that matter most."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.thresholds import relative_support
from basketry.jobs.pair_baskets import MIN_SUPPORT, SUPPORT_DIVISOR, user_pairs
from basketry.jobs.reviews import businesses, review_id_quarantine, reviews
from basketry.operators.baskets import count_baskets, distinct_pairs
from basketry.plans.backtest import yearly_backtest
from basketry.plans.condensed import best_itemsets, closed_itemsets
from basketry.plans.grouped_rules import grouped_itemsets, recommend_by_group
from basketry.plans.mining import frequent_itemsets
from basketry.plans.rules import association_rules, recommend, with_lift
from basketry.plans.similar import similar_items
from basketry.session import run_dir, stored

MIN_CONFIDENCE = 0.5
BEST = 10
# Closed sets are mined at a lower support than rules: at least 10 baskets, and one in 400.
CLOSED_MIN_SUPPORT = 10
CLOSED_DIVISOR = 400
BEST_SETS = 1000
# States are small, so their rules need fewer users.
STATE_MIN_SUPPORT = 5
# The view that readers of the feed use.
FEED = "state_recommendations"
DAY = 24 * 3600 * 1_000_000


def _stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, business) pairs of the pair files, read and shuffled once for all steps."""
    return stored(distinct_pairs(user_pairs(spark, data_dir)), run_dir(spark, "user_pairs"))


def business_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules ``antecedent -> consequent`` of frequent business sets with a confidence of one half or more."""
    pairs = _stored_pairs(spark, data_dir)
    baskets = count_baskets(pairs)
    itemsets = frequent_itemsets(pairs, relative_support(baskets, SUPPORT_DIVISOR, MIN_SUPPORT))
    return with_lift(association_rules(itemsets, MIN_CONFIDENCE), itemsets, baskets)


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, up to ten businesses they have not reviewed, by the surest rule that fits their basket."""
    pairs = _stored_pairs(spark, data_dir)
    itemsets = frequent_itemsets(pairs, relative_support(count_baskets(pairs), SUPPORT_DIVISOR, MIN_SUPPORT))
    found = recommend(pairs, association_rules(itemsets), BEST)
    return found.select(F.col("basket_id").alias("user_id"), "rank", F.col("item").alias("business_id"), "confidence")


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, rare ones included, the ten others whose reviewers overlap most with its own."""
    found = similar_items(user_pairs(spark, data_dir), BEST)
    return found.select(
        F.col("item").alias("business_id"), "rank", F.col("similar").alias("similar_id"), F.col("common").alias("common_users"), "similarity"
    )


def closed_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent business sets from which all others and their supports follow, with the maximal ones marked."""
    pairs = _stored_pairs(spark, data_dir)
    return closed_itemsets(frequent_itemsets(pairs, relative_support(count_baskets(pairs), CLOSED_DIVISOR, CLOSED_MIN_SUPPORT)))


def top_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thousand sets of two or more businesses that most users reviewed, without a support threshold."""
    return best_itemsets(user_pairs(spark, data_dir), BEST_SETS)


def publish_feed(feed: DataFrame, view: str = FEED) -> DataFrame:
    """Write ``feed`` as a new table partitioned by state, then let ``view`` show it in place of the one before.

    Readers of the view see the old feed or the new one, never a part; earlier tables stay.
    """
    spark = feed.sparkSession
    table = f"{view}_{uuid.uuid4().hex[:12]}"
    feed.repartition("state").write.partitionBy("state").option("path", run_dir(spark, view)).saveAsTable(table)
    # An empty partition value is read back as null, and no state of the feed is null.
    columns = ", ".join("coalesce(state, '') AS state" if c == "state" else c for c in feed.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {table}")
    return spark.table(view)


def state_recommendation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten open businesses for each user and state, published as a table; unusable reviews are set aside.

    Every state is mined on its own, as it is typed.  Closed businesses say something
    about a user's taste, but are not recommended.
    """
    review_id_quarantine(spark, data_dir)
    listed = businesses(spark, data_dir).where("state IS NOT NULL").select("business_id", "state", "name", "is_open").distinct()
    listed = stored(listed, run_dir(spark, "listed_businesses"))
    pairs = reviews(spark, data_dir).where("user_id IS NOT NULL").join(listed, "business_id").select(
        F.col("state").alias("group"), F.col("user_id").alias("basket_id"), F.col("business_id").alias("item")
    )
    pairs = stored(pairs.distinct(), run_dir(spark, "state_pairs"))
    offered = listed.where("is_open = 1").select(F.col("state").alias("group"), F.col("business_id").alias("item"))
    found = recommend_by_group(pairs, grouped_itemsets(pairs, SUPPORT_DIVISOR, STATE_MIN_SUPPORT), BEST, offered)
    named = found.withColumnRenamed("item", "business_id").join(listed, "business_id")
    return publish_feed(named.select("state", F.col("basket_id").alias("user_id"), "rank", "business_id", "name", "confidence"))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, how many of the businesses that users went on to review were recommended, or popular, before it.

    A user visits a business in the year (UTC) of the first review.
    """
    usable = reviews(spark, data_dir).where("user_id IS NOT NULL AND business_id IS NOT NULL")
    visits = usable.groupBy(F.col("user_id").alias("basket_id"), F.col("business_id").alias("item")).agg(F.min(F.unix_micros("date")).alias("at"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("at") / DAY).cast("int"))
    found = yearly_backtest(visits.select("basket_id", "item", F.year(day).alias("year")), SUPPORT_DIVISOR, MIN_SUPPORT, BEST)
    return found.withColumnRenamed("baskets", "users")
