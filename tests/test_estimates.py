"""Estimates: sampled distinct counts, quantiles and the basket sample."""

from pyspark.sql import functions as F

from basketry.operators import estimates as E


def test_sampled_distinct_counts_scale_back(spark):
    # 20,000 distinct values with repeats; a loose bound forces sampling (m > 1).
    df = spark.range(40_000).select((F.col("id") % 20_000).cast("string").alias("v"), F.lit("g").alias("grp"))
    est = E.approx_distinct_per_group(df, ["grp"], ["v"], "n", rel_error=0.25).first()["n"]
    assert abs(est - 20_000) <= 0.25 * 20_000
    exact = E.approx_distinct_per_group(df, ["grp"], ["v"], "n", rel_error=0.01).first()["n"]
    assert exact == 20_000.0


def test_quantiles_and_sample(spark):
    vals = spark.range(1, 1001).select(F.col("id").cast("int").alias("n_items"))
    got = {r["q"]: r["n_items"] for r in E.approx_quantiles(vals, "n_items", [0.5, 0.9]).collect()}
    assert abs(got[0.5] - 500) <= 1 and abs(got[0.9] - 900) <= 1
    pairs = spark.range(1000).select(F.col("id").cast("string").alias("basket_id"), F.lit("a").alias("item"))
    kept = E.sample_baskets(pairs, 0.3).count()
    assert 200 < kept < 400
    assert E.sample_baskets(pairs, 1.0).count() == 1000
    assert 0 < E.sample_fraction_for(20) <= 1


def test_repeats_do_not_thin_the_sample(spark):
    # 5 groups of 20,000 values, each value 20 times.
    rows = spark.range(2_000_000).select((F.col("id") % 5).alias("grp"), F.floor(F.col("id") / 100).alias("v"))
    found = E.approx_distinct_per_group(rows, ["grp"], ["v"], "n", rel_error=0.1).collect()
    assert len(found) == 5 and all(abs(r["n"] - 20_000) <= 2_000 for r in found)


def test_sample_fraction_falls_with_support():
    assert E.sample_fraction_for(20) > 0.99999
    assert 0.01 < E.sample_fraction_for(100_000) < 0.1
