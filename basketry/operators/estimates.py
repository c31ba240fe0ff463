"""Estimates for very large inputs: hash-sampled distinct counts, approximate quantiles, basket samples.

Everything aggregates map-side: a shuffle moves sampled values or one small
summary, not every row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import run_dir, stored

# Distinct counts are estimated from a hash sample of the distinct values:
# a value is kept when its hash falls in 1 of m buckets, and the count of kept
# values is scaled by m.  The relative standard deviation is sqrt(m / D), so a
# group keeps at least (Z_SCORE / rel_error)^2 values and the promised bound is
# Z_SCORE standard deviations away.
Z_SCORE = 5.0
# Relative standard deviation of the coarse distinct count that sets the sampling rate: 100 bytes a group.
COARSE_ERROR = 0.1
# Rank accuracy of approximate quantiles: the rank error is at most 1/QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
# Hash buckets used to draw a basket sample.
SAMPLE_BUCKETS = 1 << 20


def approx_distinct_per_group(df: DataFrame, group_cols, value_cols, alias: str, rel_error: float) -> DataFrame:
    """Distinct ``value_cols`` combinations per group, within ``rel_error`` (at five standard deviations).

    Pass 1 counts distinct values per group coarsely and picks a keep-1-in-``m``
    rate so that at least ``(5 / rel_error)^2`` distinct values survive, however
    often each is repeated.  Pass 2 keeps the rows whose value hash falls in the kept
    bucket, counts distinct survivors per group and scales by ``m``.  Small
    groups get ``m = 1`` and an exact count; a huge group shuffles only its
    sample.  Both passes aggregate map-side, and the rates are written as a table
    so that the join with them can split a hot group.
    """
    group_cols, value_cols = list(group_cols), list(value_cols)
    keep = (Z_SCORE / rel_error) ** 2 * (1 + Z_SCORE * COARSE_ERROR)
    coarse = F.approx_count_distinct(F.xxhash64(*value_cols), COARSE_ERROR)
    rate = F.greatest(F.lit(1), F.floor(coarse / F.lit(keep))).cast("long").alias("_m")
    if group_cols:
        rates = stored(df.groupBy(*group_cols).agg(rate), run_dir(df.sparkSession, "sampling_rates"))
        joined = df.join(rates, group_cols)
    else:
        joined = df.withColumn("_m", F.lit(df.agg(rate).first()[0]).cast("long"))
    h = F.pmod(F.xxhash64(*value_cols), F.col("_m"))
    sampled = joined.where(h == 0).select(*group_cols, *value_cols, "_m").distinct()
    return sampled.groupBy(*group_cols, "_m").agg(F.count(F.lit(1)).alias("_n")).select(
        *group_cols, (F.col("_n") * F.col("_m")).cast("double").alias(alias)
    )


def approx_item_support(pairs: DataFrame, rel_error: float = 0.02) -> DataFrame:
    """``(item, support_est)``: distinct baskets per item, from a per-item hash sample."""
    return approx_distinct_per_group(pairs, ["item"], ["basket_id"], "support_est", rel_error)


def approx_distinct_pairs(pairs: DataFrame, rel_error: float = 0.01) -> DataFrame:
    """One row ``pairs_est``: distinct (basket, item) pairs, from a hash sample of pairs."""
    return approx_distinct_per_group(pairs, [], ["basket_id", "item"], "pairs_est", rel_error)


def approx_distinct_by(df: DataFrame, group: str, value: str, alias: str, rel_error: float = 0.02) -> DataFrame:
    """Distinct non-null ``value`` per ``group``, from a per-group hash sample."""
    return approx_distinct_per_group(df.where(F.col(value).isNotNull()), [group], [value], alias, rel_error)


def approx_quantiles(values: DataFrame, col: str, qs, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(q, <col>)`` for every quantile in ``qs``, from one summary pass."""
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    summary = values.agg(F.percentile_approx(col, qarr, accuracy).alias("_v"))
    return summary.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("v"))).alias("_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.v").cast("int").alias(col)
    )


def _divergence(a: float, q: float) -> float:
    """Kullback-Leibler divergence between coins of chance ``a`` and ``q``."""
    return sum(x * math.log(x / y) for x, y in ((a, q), (1 - a, 1 - q)) if x > 0)


def sample_fraction_for(
    support: int, rel_error: float = 0.1, floor_share: float = 0.8, itemsets: int = 1_000_000, failure: float = 1e-3
) -> float:
    """Basket sample fraction that keeps the estimates of all itemsets within ``rel_error``.

    Of an itemset's ``S >= floor_share * support`` baskets, a binomial number is left
    out.  Chernoff's bound limits the chance that it is too large or too small by
    ``exp(-S * divergence)``; the fraction is the smallest for which the chances of
    ``itemsets`` itemsets sum to at most ``failure``.  Small supports need nearly
    every basket; large inputs need few.
    """
    needed = math.log(2 * itemsets / failure) / (floor_share * support)
    low, high = 0.0, 1.0
    for _ in range(60):
        q = (low + high) / 2
        most, least = q + rel_error * (1 - q), q - rel_error * (1 - q)
        sure = _divergence(most, q) >= needed and (least < 0 or _divergence(least, q) >= needed)
        low, high = (q, high) if sure else (low, q)
    return 1.0 - low


def sample_baskets(pairs: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Pairs of a deterministic sample of baskets: each basket is kept or dropped whole by a hash."""
    if fraction >= 1.0:
        return pairs
    cut = math.ceil(fraction * SAMPLE_BUCKETS)
    bucket = F.pmod(F.xxhash64(F.lit(seed), "basket_id"), F.lit(SAMPLE_BUCKETS))
    return pairs.where(bucket < F.lit(cut))
