"""Jobs over pair-file lines: candidate itemsets, pruning rules and level summaries.

Candidates use the minimum support ``s = max(20, ceil(N/200))`` of the user
baskets and two chunks, so the candidate threshold is ``t = ceil(s / 2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.thresholds import relative_support
from basketry.jobs.pair_baskets import MIN_SUPPORT, default_support, user_pairs
from basketry.operators.baskets import count_baskets
from basketry.plans import mining as M
from basketry.plans.chunked import chunk_local_candidates as chunk_local
from basketry.plans.reports import render_levels
from basketry.session import run_dir

CHUNKS = 2
# Chunks of the two-pass chunked miner.
LOCAL_CHUNKS = 4
# Divisors of the support sweep: s = max(20, ceil(N / d)) for each.
SWEEP_DIVISORS = (50, 100, 200, 400)


def _candidates(spark: SparkSession, data_dir: str, gate: str) -> DataFrame:
    pairs = user_pairs(spark, data_dir)
    return M.candidate_itemsets(pairs, default_support(pairs), chunks=CHUNKS, gate=gate)


def candidates_ungated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every itemset with support >= t, with support and ``is_frequent``."""
    return _candidates(spark, data_dir, "none")


def candidates_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates whose items all occur in the previous frequent level."""
    return _candidates(spark, data_dir, "items")


def candidates_two_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with at least two frequent subsets one size smaller."""
    return _candidates(spark, data_dir, "two_subsets")


def candidates_all_but_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with all but at most one frequent subset one size smaller."""
    return _candidates(spark, data_dir, "all_but_one")


def candidates_by_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ungated candidate flagged with the pruning rules under which it stays a candidate."""
    pairs = user_pairs(spark, data_dir)
    return M.candidates_by_gate(pairs, default_support(pairs), chunks=CHUNKS)


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates, frequent itemsets and largest support per pruning rule and size."""
    return M.level_counts(candidates_by_gate(spark, data_dir))


def resumable_level_mining(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           stop_after_level: int | None = None) -> DataFrame:
    """Two-subsets candidates mined with every finished level stored in ``state_dir``.

    Running again with the same ``state_dir`` after a stop continues after
    the last finished level and returns the same rows as an uninterrupted run.
    """
    pairs = user_pairs(spark, data_dir)
    state = state_dir or run_dir(spark, "resumable_level_mining")
    return M.candidate_itemsets(
        pairs, default_support(pairs), chunks=CHUNKS, gate="two_subsets",
        state_dir=state, stop_after_level=stop_after_level,
    )


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets per size at several thresholds, from one mining run at the lowest."""
    pairs = user_pairs(spark, data_dir)
    n = count_baskets(pairs)
    thresholds = [(d, relative_support(n, d, MIN_SUPPORT)) for d in SWEEP_DIVISORS]
    found = M.frequent_itemsets(pairs, min(s for _, s in thresholds))
    sweep = F.array(*[F.struct(F.lit(d).alias("divisor"), F.lit(s).cast("long").alias("support_min"))
                      for d, s in thresholds])
    return (
        found.select("k", "support", F.explode(sweep).alias("_d"))
        .where(F.col("support") >= F.col("_d.support_min"))
        .groupBy(F.col("_d.divisor").alias("divisor"), F.col("_d.support_min").alias("support_min"), "k")
        .agg(F.count(F.lit(1)).alias("itemsets"), F.sum("support").alias("total_support"))
        .select("divisor", "support_min", "k", "itemsets", "total_support")
    )


def _frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = user_pairs(spark, data_dir)
    return M.frequent_itemsets(pairs, default_support(pairs))


def render_tuple_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets as one tuple-style line per size."""
    return render_levels(_frequent(spark, data_dir), "tuple")


def render_list_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets as one list-style line per size."""
    return render_levels(_frequent(spark, data_dir), "list")



def chunk_local_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-pass chunked mining: locally frequent itemsets per chunk, verified over all baskets."""
    pairs = user_pairs(spark, data_dir)
    return chunk_local(pairs, default_support(pairs), chunks=LOCAL_CHUNKS)
