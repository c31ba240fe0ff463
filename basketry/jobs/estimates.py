"""Estimate jobs: fast answers with stated error bounds for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.jobs.pair_baskets import default_support, user_pairs
from basketry.jobs.reviews import listed_states, reviews
from basketry.operators import estimates as E
from basketry.operators.baskets import basket_sizes
from basketry.plans.estimates import sampled_frequent_itemsets as sampled
from basketry.plans.estimates import top_pairs

# Quantiles of basket size reported to choose a size filter.
SIZE_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """User baskets per business, estimated from a hash sample (within 2%)."""
    return E.approx_item_support(user_pairs(spark, data_dir))


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user-business pairs of the pair files, estimated from a hash sample (within 1%)."""
    return E.approx_distinct_pairs(user_pairs(spark, data_dir))


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of user basket size from one approximate summary."""
    return E.approx_quantiles(basket_sizes(user_pairs(spark, data_dir)), "n_items", SIZE_QUANTILES)


def approx_users_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewers per raw state value, estimated from a hash sample (within 2%)."""
    listed = listed_states(spark, data_dir)
    rows = reviews(spark, data_dir).where(F.col("user_id").isNotNull()).select("business_id", "user_id").join(
        listed, "business_id"
    )
    return E.approx_distinct_by(rows, "state", "user_id", "users_est")


def approx_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred business pairs held by the most user baskets."""
    return top_pairs(user_pairs(spark, data_dir), 100)


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent business sets estimated from a sample of user baskets."""
    pairs = user_pairs(spark, data_dir)
    return sampled(pairs, default_support(pairs))
