"""Jobs over review and business records: key selection, extraction, audits and mining.

The business listing may repeat a row and the review export may repeat a
review; neither repeat may multiply results.  State codes are compared exactly
as typed (``'NV'`` differs from ``'nv'`` and ``' NV'``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.thresholds import relative_support, relative_support_col
from basketry.jobs.pair_baskets import MIN_SUPPORT, SUPPORT_DIVISOR
from basketry.operators.baskets import count_baskets, invert_pairs
from basketry.operators.components import connected_components
from basketry.operators.pair_lines import pairs_from_lines
from basketry.operators.numbers import numbered
from basketry.operators.reviews import unusable_reviews
from basketry.plans import pipelines as PL
from basketry.plans import vertical
from basketry.plans.companions import companions
from basketry.plans.mining import frequent_itemsets as mine_frequent
from basketry.plans.mining import mine
from basketry.plans.reports import mined_report, write_report
from basketry.plans.sequences import frequent_sequences
from basketry.session import read_table, run_dir, stored
from basketry.sources.pair_text import read_pair_files, read_written_pairs, write_pair_file
from basketry.sources.records import read_records

# The state whose businesses the extraction jobs keep.
STATE = "NV"
# Reviewers are linked if they review this many businesses within a week of each other.
WEEK = 7 * 24 * 3600 * 1_000_000
SHARED_PLACES = 3


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review")


def in_state(state: str = STATE):
    return F.col("state") == F.lit(state)


def state_keys(business: DataFrame, state: str = STATE) -> DataFrame:
    """Distinct ids of the businesses whose state equals ``state`` exactly."""
    return PL.select_keys(business, in_state(state), "business_id")


def select_state_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of businesses in state NV, the key set for review extraction."""
    return state_keys(businesses(spark, data_dir))


def json_state_keys_from(spark: SparkSession, json_path: str) -> DataFrame:
    """Business ids in state NV from JSON-lines business records, schema inferred."""
    return state_keys(read_records(spark, json_path))


def review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with both ids as a (user_id, business_id) pair; repeats kept."""
    return (
        reviews(spark, data_dir)
        .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .select("user_id", "business_id")
    )


def restrict_reviews_to_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of NV businesses; repeated business rows add nothing (a semi-join)."""
    keys = businesses(spark, data_dir).where(in_state())
    return PL.restrict(reviews(spark, data_dir), keys, "business_id").select(
        "review_id", "user_id", "business_id", "stars", "date"
    )


def listed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business with its raw state once, written as a table so that joins can split a popular one."""
    listed = businesses(spark, data_dir).where(F.col("state").isNotNull()).select("business_id", "state").distinct()
    return stored(listed, run_dir(spark, "business_states"))


def review_id_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unusable reviews with their reason as a quarantine table, and return it."""
    path = run_dir(spark, "review_quarantine")
    unusable_reviews(reviews(spark, data_dir), businesses(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids found in more than one row, with the number of rows."""
    return (
        reviews(spark, data_dir)
        .groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def state_code_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """State values that differ from their trimmed, upper-cased form, with business row counts."""
    clean = F.upper(F.trim(F.col("state")))
    return (
        businesses(spark, data_dir)
        .where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("state", clean.alias("state_clean"), "rows")
        .where((F.col("state") != F.col("state_clean")) & (F.col("state_clean") != F.lit("")))
    )


def pair_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write review pairs as headed pair files, read them back as text and parse them.

    Pairs whose business id ends in ``_id`` do not survive, by the reader's
    header rule; everything else comes back, repeats included.
    """
    path = run_dir(spark, "pair_file_roundtrip")
    write_pair_file(review_pairs(spark, data_dir), path)
    pairs = pairs_from_lines(read_pair_files(spark, path, root=path))
    return pairs.select(F.col("basket_id").alias("user_id"), F.col("item").alias("business_id"))


def state_pairs(spark: SparkSession, data_dir: str, state: str = STATE) -> DataFrame:
    """(user_id, business_id) of reviews of businesses in ``state`` with a user."""
    return PL.extract_pairs(reviews(spark, data_dir), businesses(spark, data_dir), in_state(state))


def extract_state_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write NV review pairs as one headed, unquoted pair file and return them as read back."""
    path = run_dir(spark, "extract_state_pairs")
    return PL.extract_pairs_to_file(reviews(spark, data_dir), businesses(spark, data_dir), in_state(), path)


def _as_user_baskets(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("user_id").alias("basket_id"), F.col("business_id").alias("item"))


def _default_support(pairs: DataFrame) -> int:
    return relative_support(count_baskets(pairs), SUPPORT_DIVISOR, MIN_SUPPORT)


def state_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent NV business sets of user baskets, straight from the records."""
    pairs = _as_user_baskets(state_pairs(spark, data_dir))
    return mine_frequent(pairs, _default_support(pairs))


def review_frequent_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent business sets of user baskets over all reviews, unknown businesses included."""
    pairs = _as_user_baskets(review_pairs(spark, data_dir))
    return mine_frequent(pairs, _default_support(pairs))


def state_business_baskets_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent user sets over NV business baskets, the largest of which hold much of all users."""
    pairs = invert_pairs(_as_user_baskets(state_pairs(spark, data_dir)))
    return vertical.frequent_itemsets(pairs, _default_support(pairs))


def frequent_itemsets_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent business sets mined separately for every raw state value, in one run.

    The state is a group key of the miner, so all states are mined together
    with per-state thresholds ``max(20, ceil(N_state / 200))``; no loop over
    states runs on the driver.
    """
    pairs = (
        reviews(spark, data_dir)
        .where(F.col("user_id").isNotNull())
        .select("user_id", "business_id")
        .join(listed_states(spark, data_dir), "business_id")
        .select("state", F.col("user_id").alias("basket_id"), F.col("business_id").alias("item"))
    )
    n = pairs.select("state", "basket_id").distinct().groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    s = relative_support_col(F.col("n"), SUPPORT_DIVISOR, MIN_SUPPORT)
    thresholds = n.select("state", s.alias("s"), s.alias("t"))
    found = mine(pairs, group_cols=["state"], thresholds=thresholds)
    return found.select("state", "k", "itemset", "support")


def state_reviews_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NV review pairs to a pair file, then to mined user baskets and a tuple-style report.

    Returns the frequent itemsets; the pair file and the report (two chunks,
    no pruning rule) are written under one run folder.
    """
    out = run_dir(spark, "state_reviews_to_report")
    write_pair_file(state_pairs(spark, data_dir), f"{out}/pairs")
    pairs = _as_user_baskets(read_written_pairs(spark, f"{out}/pairs"))
    mined = mine(pairs, _default_support(pairs), chunks=2, gate="none", state_dir=f"{out}/levels")
    write_report(mined_report(mined, "tuple"), f"{out}/report")
    return mined.where("is_frequent").select("k", "itemset", "support")


def frequent_visit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in which at least ``max(20, ceil(N/200))`` users first reviewed the same businesses."""
    usable = reviews(spark, data_dir).where("user_id IS NOT NULL AND business_id IS NOT NULL")
    visits = usable.groupBy(F.col("user_id").alias("basket_id"), F.col("business_id").alias("item")).agg(F.min("date").alias("at"))
    visits = stored(visits, run_dir(spark, "first_visits"))
    return frequent_sequences(visits, relative_support(count_baskets(visits), SUPPORT_DIVISOR, MIN_SUPPORT))


def reconcile_pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-business pairs that the pair files hold more or less often than the review export, with both numbers."""
    names = [F.col("basket_id").alias("user_id"), F.col("item").alias("business_id")]
    expected = reviews(spark, data_dir).where("user_id IS NOT NULL AND business_id IS NOT NULL").select(
        "user_id", "business_id", F.lit(1).alias("review_rows"), F.lit(0).alias("file_lines")
    )
    found = pairs_from_lines(read_table(spark, data_dir, "pair_lines")).select(*names, F.lit(0), F.lit(1))
    counts = expected.union(found).groupBy("user_id", "business_id").agg(
        F.sum("review_rows").alias("review_rows"), F.sum("file_lines").alias("file_lines")
    )
    return counts.where("review_rows <> file_lines")


def coordinated_reviewer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users who reviewed three or more of the same businesses within a week of each other.

    A group holds everyone who can be reached over such links; ``links`` counts a user's own ones.
    """
    usable = reviews(spark, data_dir).where("user_id IS NOT NULL AND business_id IS NOT NULL")
    visits = usable.select("user_id", "business_id", F.unix_micros("date").alias("at"))
    # Numbers in the order of the ids are much shorter where every two users of a business meet.
    users = numbered(visits.select("user_id").distinct(), "user_id", run_dir(spark, "user_numbers"))
    places = numbered(visits.select("business_id").distinct(), "business_id", run_dir(spark, "business_numbers"))
    visits = visits.join(users.withColumnRenamed("number", "member"), "user_id").join(places.withColumnRenamed("number", "item"), "business_id")
    linked = stored(companions(visits.select("member", "item", "at"), WEEK, SHARED_PLACES), run_dir(spark, "linked_reviewers"))
    groups = stored(connected_components(linked), run_dir(spark, "reviewer_groups"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    links = linked.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    first = users.select(F.col("number").alias("component"), F.col("user_id").alias("group_id"))
    found = groups.join(sizes, "component").join(links, "node").join(first, "component")
    return found.join(users.withColumnRenamed("number", "node"), "node").select("user_id", "group_id", "group_size", "links")
