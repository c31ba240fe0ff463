"""Jobs over pair-file lines: parsing, baskets and support counts.

Each job reads the ``pair_lines`` table of ``data_dir`` (one row per text line
of the pair files: ``source, line_no, value``) and returns a DataFrame.  The
pair rules are those of :mod:`basketry.operators.pair_lines`; a user basket
is the set of distinct businesses one user id lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.thresholds import relative_support
from basketry.operators import baskets as B
from basketry.operators import itemsets as I
from basketry.operators import pair_lines as P
from basketry.plans import vertical
from basketry.plans.mining import frequent_itemsets as mine_frequent
from basketry.session import read_table, run_dir

# Relative support used by the pair-file jobs: at least MIN_SUPPORT baskets and
# at least one basket in SUPPORT_DIVISOR.
SUPPORT_DIVISOR = 200
MIN_SUPPORT = 20
# The size filter of the large-basket jobs: keep baskets with more than this many items.
LARGE_BASKET_ITEMS = 70


def pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_lines")


def user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(basket_id = user, item = business) pairs of the good lines."""
    return P.pairs_from_lines(pair_lines(spark, data_dir))


def business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted pairs: (basket_id = business, item = user)."""
    return P.pairs_from_lines(pair_lines(spark, data_dir), invert=True)


def default_support(pairs: DataFrame) -> int:
    """``max(20, ceil(N / 200))`` for ``N`` distinct baskets."""
    return relative_support(B.count_baskets(pairs), SUPPORT_DIVISOR, MIN_SUPPORT)


def parse_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good line as ``(source, line_no, basket_id, item)``, repeats kept."""
    return P.parse_pair_lines(pair_lines(spark, data_dir))


def quarantine_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected lines with their reason as a table, and return it."""
    lines = pair_lines(spark, data_dir)
    path = run_dir(spark, "quarantine_pair_lines")
    P.quarantine_lines(lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def header_like_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines lost to the header rule only because an id ends in ``_id``."""
    return P.header_like_data_lines(pair_lines(spark, data_dir))


def pair_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair file: lines, pairs and rejections by reason."""
    return P.pair_file_summary(pair_lines(spark, data_dir))


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user with the sorted set of distinct businesses."""
    return B.build_baskets(user_pairs(spark, data_dir))


def business_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business with the sorted set of distinct users who reviewed it."""
    return B.build_baskets(business_pairs(spark, data_dir))


def baskets_min_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """User baskets with more than 70 distinct businesses.

    Sizes are counted from distinct pairs first, so arrays are only built for
    the baskets that are kept.
    """
    pairs = user_pairs(spark, data_dir)
    return B.build_baskets(B.pairs_of_large_baskets(pairs, LARGE_BASKET_ITEMS))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of user baskets of each size."""
    return B.size_histogram(user_pairs(spark, data_dir))


def drop_empty_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """User baskets with the empty item removed everywhere."""
    return B.build_baskets(B.drop_empty_items(user_pairs(spark, data_dir)))


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """User baskets holding each business."""
    return I.item_support(user_pairs(spark, data_dir))


def pair_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """User baskets holding each pair of businesses found together."""
    return I.combination_support(B.build_baskets(user_pairs(spark, data_dir)))


def basket_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of distinct businesses within each user basket."""
    return I.basket_combinations(B.build_baskets(user_pairs(spark, data_dir)))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business set held by at least ``max(20, ceil(N/200))`` user baskets, of any size."""
    pairs = user_pairs(spark, data_dir)
    return mine_frequent(pairs, default_support(pairs))


def triple_support_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supports of all business triples reaching the support threshold.

    Mining up to size 3 gives exactly the triples with support >= s: a triple
    can only reach s if its pairs and items do, so nothing is lost by counting
    level by level.
    """
    pairs = user_pairs(spark, data_dir)
    found = mine_frequent(pairs, default_support(pairs), max_size=3)
    return found.where(F.col("k") == 3).select("itemset", "support")


def _frequent_level(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    pairs = user_pairs(spark, data_dir)
    found = mine_frequent(pairs, default_support(pairs), max_size=k)
    return found.where(F.col("k") == k)


def leave_one_out_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each frequent triple, its three subsets of size two."""
    return I.leave_one_out_subsets(_frequent_level(spark, data_dir, 3))


def live_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct businesses found in some frequent pair."""
    return I.live_items(_frequent_level(spark, data_dir, 2))


def frequent_business_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent user sets over business baskets, which may hold a tenth of all users: mined by bit maps."""
    pairs = business_pairs(spark, data_dir)
    return vertical.frequent_itemsets(pairs, default_support(pairs))


def frequent_min_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets among user baskets with more than 10 items; ``N`` counts all baskets."""
    pairs = user_pairs(spark, data_dir)
    support = default_support(pairs)
    return mine_frequent(B.pairs_of_large_baskets(pairs, 10), support)


def frequent_up_to_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of at most two items, a capped run for dense data."""
    pairs = user_pairs(spark, data_dir)
    return mine_frequent(pairs, default_support(pairs), max_size=2)
