"""Mining: small fixtures with known answers, boundaries, and a brute-force comparison."""

import random

import pytest
from pyspark.sql import functions as F

from basketry.plans import mining as M
from basketry.plans.chunked import chunk_local_candidates
from tests.model import candidates as model_candidates

# Fixture baskets: numbers sort as text, so '10' < '2' < '9'.
F1 = {
    "u1": "10 11 2 3", "u2": "10 11 2 3",
    "u3": "10 2 3 9", "u4": "10 2 3 9",
    "u5": "10 11 2", "u6": "2 9",
}
F2 = {"b1": "a b c", "b2": "a b c", "b3": "a c d", "b4": "b c d"}


def pairs_df(spark, baskets, extra=()):
    rows = [(b, i) for b, items in baskets.items() for i in items.split()] + list(extra)
    return spark.createDataFrame(rows, "basket_id string, item string")


def as_dict(df):
    return {tuple(r["itemset"]): r["support"] for r in df.collect()}


def test_f1_frequent_and_every_gate(spark, scratch):
    pairs = pairs_df(spark, F1, extra=[("u6", "9"), ("u6", "9")])
    freq = as_dict(M.frequent_itemsets(pairs, 3))
    assert freq == {
        ("10",): 5, ("11",): 3, ("2",): 6, ("3",): 4, ("9",): 3,
        ("10", "11"): 3, ("10", "2"): 5, ("10", "3"): 4, ("11", "2"): 3, ("2", "3"): 4, ("2", "9"): 3,
        ("10", "11", "2"): 3, ("10", "2", "3"): 4,
    }
    totals = {g: M.candidate_itemsets(pairs, 3, chunks=2, gate=g).count() for g in M.GATES}
    assert totals == {"none": 23, "items": 22, "two_subsets": 21, "all_but_one": 20}
    flagged = {tuple(r["itemset"]): r for r in M.candidates_by_gate(pairs, 3, chunks=2).collect()}
    assert len(flagged) == 23
    row = flagged[("10", "3", "9")]
    assert (row["in_items"], row["in_two_subsets"], row["in_all_but_one"]) == (True, False, False)
    row = flagged[("10", "11", "2", "3")]
    assert (row["in_items"], row["in_two_subsets"], row["in_all_but_one"]) == (True, True, False)
    row = flagged[("10", "2", "3", "9")]
    assert (row["in_items"], row["in_two_subsets"], row["in_all_but_one"]) == (False, False, False)


def test_f2_candidate_with_infrequent_prefix(spark):
    pairs = pairs_df(spark, F2)
    for gate in M.GATES:
        got = as_dict(M.candidate_itemsets(pairs, 3, chunks=2, gate=gate))
        assert got[("a", "b", "c")] == 2, gate
        assert (("c", "d") in got) == (gate in ("none", "all_but_one")), gate


def test_f1_size_filter_and_inverted(spark):
    from basketry.operators.baskets import invert_pairs, pairs_of_large_baskets

    pairs = pairs_df(spark, F1)
    big = pairs_of_large_baskets(pairs, 3)
    got = as_dict(M.frequent_itemsets(big, 4))
    assert len(got) == 7 and set(got.values()) == {4}
    inv = as_dict(M.frequent_itemsets(invert_pairs(pairs), 4))
    assert inv == {("u1",): 4, ("u2",): 4, ("u3",): 4, ("u4",): 4, ("u1", "u2"): 4, ("u3", "u4"): 4}


def test_boundaries(spark):
    empty = spark.createDataFrame([], "basket_id string, item string")
    assert M.frequent_itemsets(empty, 1).count() == 0
    rows = [(f"a{i}", "a") for i in range(7)] + [(f"b{i}", "b") for i in range(18)]
    assert as_dict(M.frequent_itemsets(spark.createDataFrame(rows, "basket_id string, item string"), 7)) == {
        ("a",): 7, ("b",): 18,
    }
    one = pairs_df(spark, {"x": "a b c"})
    assert len(as_dict(M.frequent_itemsets(one, 1))) == 7
    f1 = pairs_df(spark, F1)
    assert as_dict(M.candidate_itemsets(f1, 3, chunks=1)) == as_dict(M.frequent_itemsets(f1, 3))
    assert M.frequent_itemsets(f1, 100).count() == 0
    capped = M.frequent_itemsets(f1, 3, max_size=2)
    assert capped.agg(F.max("k")).first()[0] == 2


def random_baskets(seed, n_baskets=40, n_items=9, max_len=7):
    rng = random.Random(seed)
    items = [f"i{j}" for j in range(n_items)] + ["", " x", "it's"]
    out = {}
    for b in range(n_baskets):
        pool = items[: rng.randint(3, len(items))]
        out[f"b{b}"] = rng.sample(pool, min(rng.randint(1, max_len), len(pool)))
    return out


@pytest.mark.parametrize("seed", [1])
def test_against_brute_force(spark, seed):
    baskets = random_baskets(seed)
    rows = [(b, i) for b, items in baskets.items() for i in items]
    rows += rows[:5]  # repeated pairs change nothing
    pairs = spark.createDataFrame(rows, "basket_id string, item string").repartition(3)
    model_input = [tuple(sorted(set(v))) for v in baskets.values()]
    for s in (3, 6):
        for gate in M.GATES:
            want, frequent = model_candidates(model_input, s, chunks=2, gate=gate)
            got = M.candidate_itemsets(pairs, s, chunks=2, gate=gate).collect()
            assert {tuple(r["itemset"]): r["support"] for r in got} == want, (s, gate)
            assert {tuple(r["itemset"]) for r in got if r["is_frequent"]} == frequent, (s, gate)
            assert all(r["k"] == len(r["itemset"]) for r in got)


def test_resume_after_stop_gives_the_same_rows(spark, scratch):
    baskets = random_baskets(7, n_baskets=60)
    rows = [(b, i) for b, items in baskets.items() for i in items]
    pairs = spark.createDataFrame(rows, "basket_id string, item string")
    whole = as_dict(M.candidate_itemsets(pairs, 4, chunks=2, gate="two_subsets"))
    state = f"{scratch}/state"
    with pytest.raises(M.MiningInterrupted):
        M.candidate_itemsets(pairs, 4, chunks=2, gate="two_subsets", state_dir=state, stop_after_level=2)
    resumed = M.candidate_itemsets(pairs, 4, chunks=2, gate="two_subsets", state_dir=state)
    assert as_dict(resumed) == whole
    assert resumed.count() == len(whole)


def test_chunked_two_pass_finds_exactly_the_frequent_itemsets(spark):
    baskets = random_baskets(11, n_baskets=80)
    rows = [(b, i) for b, items in baskets.items() for i in items]
    pairs = spark.createDataFrame(rows, "basket_id string, item string")
    got = chunk_local_candidates(pairs, 6, chunks=3).collect()
    frequent = {tuple(r["itemset"]): r["support"] for r in got if r["is_frequent"]}
    assert frequent == as_dict(M.frequent_itemsets(pairs, 6))
    assert all(r["local_chunks"] >= 1 for r in got)


def test_grouped_mining_matches_separate_runs(spark):
    rows = [("g1", b, i) for b, items in F1.items() for i in items.split()]
    rows += [("g2", b, i) for b, items in F2.items() for i in items.split()]
    pairs = spark.createDataFrame(rows, "grp string, basket_id string, item string")
    thresholds = spark.createDataFrame([("g1", 3, 3), ("g2", 3, 3)], "grp string, s long, t long")
    got = M.mine(pairs, group_cols=["grp"], thresholds=thresholds).collect()
    for grp, fixture in (("g1", F1), ("g2", F2)):
        mine_g = {tuple(r["itemset"]): r["support"] for r in got if r["grp"] == grp}
        assert mine_g == as_dict(M.frequent_itemsets(pairs_df(spark, fixture), 3))


def test_level_counts_per_gate(spark):
    pairs = pairs_df(spark, F1)
    counts = {(r["gate"], r["k"]): r["candidates"] for r in M.level_counts(M.candidates_by_gate(pairs, 3, chunks=2)).collect()}
    assert sum(v for (g, _), v in counts.items() if g == "none") == 23
    assert sum(v for (g, _), v in counts.items() if g == "all_but_one") == 20


def test_itemsets_are_made_in_tasks_of_bounded_size(spark, monkeypatch):
    # 60 baskets of 20 items hold 190 pairs each.
    pairs = spark.createDataFrame([(f"b{b}", f"i{(b * 7 + i) % 90:02}") for b in range(60) for i in range(20)], "basket_id string, item string")
    whole = {tuple(r) for r in M.frequent_itemsets(pairs, 8, max_size=3).select("k", F.array_join("itemset", ","), "support").collect()}
    monkeypatch.setattr(M, "TASK_SETS", 190)
    miner = M.LevelMiner(pairs, support=8, max_size=3)
    found = {tuple(r) for r in miner.run().select("k", F.array_join("itemset", ","), "support").collect()}
    assert found == whole and max(k for k, _, _ in found) == 3
    largest = miner._extensions(2).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest <= 4 * 190
