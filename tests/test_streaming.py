"""Streaming jobs: files arrive between runs that share one checkpoint; nothing is lost or repeated."""

import datetime

from basketry.operators.baskets import build_baskets
from basketry.operators.itemsets import combination_support, item_support
from basketry.operators.pair_lines import pairs_from_lines
from basketry.streaming import jobs as S

# Made-up pair-file lines, split into three arriving files.
FILES = [
    ["user_id,business_id", "u1,a", "u1,b", "u2,a", "u3,a,b"],
    ["u1,a", "u2,c", "u1,c", "", "u4,a"],
    ["u2,b", "u2,a", "u5,x_id", "u1,b", "u4,b"],
]


def write_file(spark, folder, n, lines):
    rows = [("f.csv", i + 1 + 10 * n, v) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, "source string, line_no long, value string").coalesce(1).write.mode(
        "append"
    ).parquet(folder)


def all_lines(spark):
    rows = [("f.csv", i + 1 + 10 * n, v) for n, f in enumerate(FILES) for i, v in enumerate(f)]
    return spark.createDataFrame(rows, "source string, line_no long, value string")


def test_supports_and_baskets_survive_restarts(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    for n, lines in enumerate(FILES):
        write_file(spark, src, n, lines)
        items = S.run_item_support(spark, src, f"{out}/items", max_files_per_trigger=1)
        pairs = S.run_pair_support(spark, src, f"{out}/pairs", max_files_per_trigger=1)
        baskets = S.run_user_baskets(spark, src, f"{out}/baskets", max_files_per_trigger=1)
    batch_pairs = pairs_from_lines(all_lines(spark))
    want_items = {r["item"]: r["support"] for r in item_support(batch_pairs).collect()}
    assert {r["item"]: r["support"] for r in items.collect()} == want_items
    want_pairs = {tuple(r["itemset"]): r["support"] for r in combination_support(build_baskets(batch_pairs)).collect()}
    assert {tuple(r["itemset"]): r["support"] for r in pairs.collect()} == want_pairs
    want_baskets = {r["basket_id"]: tuple(r["items"]) for r in build_baskets(batch_pairs).collect()}
    assert {r["basket_id"]: tuple(r["items"]) for r in baskets.collect()} == want_baskets
    quarantined = spark.read.parquet(f"{out}/baskets/quarantine").collect()
    assert sorted(r["reason"] for r in quarantined) == ["id_suffix", "id_suffix", "too_few_fields", "too_many_fields"]


def test_reviews_dedup_and_late(spark, scratch):
    src, out = f"{scratch}/reviews", f"{scratch}/out"
    t0 = datetime.datetime(2020, 1, 1)
    day = datetime.timedelta(days=1)
    # Made-up reviews: r1 repeated across files, r2 exactly 30 days late, r3 over 30 days late.
    batches = [
        [("r1", "u1", "b1", 5.0, "ok", t0, t0)],
        [("r1", "u1", "b1", 5.0, "ok", t0, t0), ("r2", "u2", "b1", 4.0, "", t0, t0 + 30 * day)],
        [("r3", "u3", "b2", 3.0, "late", t0, t0 + 30 * day + datetime.timedelta(seconds=1))],
    ]
    schema = "review_id string, user_id string, business_id string, stars double, text string, date timestamp, loaded_at timestamp"
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        dedup = S.run_dedup_reviews(spark, src, f"{out}/dedup")
        late = S.run_late_reviews(spark, src, f"{out}/late")
    assert sorted(r["review_id"] for r in dedup.collect()) == ["r1", "r2", "r3"]
    assert [(r["review_id"], r["lag_days"]) for r in late.collect()] == [("r3", 30)]


def test_months_include_the_newest_day_and_drop_only_what_is_behind_the_watermark(spark, scratch):
    src, out = f"{scratch}/reviews", f"{scratch}/out"
    # Made-up reviews: January, April and August arrive in turn; the last file also holds a late January row.
    arrivals = [[(1, "a"), (1, "b")], [(4, "a"), (4, "c")], [(8, "b"), (8, "c"), (1, "z")]]
    for rows in arrivals:
        reviews = [(u, b, datetime.datetime(2020, month, 5)) for month, b in rows for u in ("u1", "u2")]
        spark.createDataFrame(reviews, "user_id string, business_id string, date timestamp").coalesce(1).write.mode(
            "append"
        ).parquet(src)
        found = S.run_monthly_frequent_pairs(spark, src, out)
    assert sorted((r["month"], *r["itemset"], r["support"]) for r in found.collect()) == [
        ("2020-01", "a", "b", 2), ("2020-04", "a", "c", 2), ("2020-08", "b", "c", 2),
    ]


def test_unusable_reviews_are_set_aside_once_across_restarts(spark, scratch):
    src, out = f"{scratch}/reviews", f"{scratch}/out"
    business = spark.createDataFrame([("b1",), ("b1",), (None,)], "business_id string")
    # Made-up reviews, each file with one good row.
    arrivals = [
        [("r1", "u", "b1"), ("r2", None, None), ("r3", "u", None)],
        [("r4", "u", "b1 "), ("r4", "u", "b1 "), ("r5", None, "b1"), ("r6", "u", "b1")],
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, "review_id string, user_id string, business_id string").coalesce(1).write.mode(
            "append"
        ).parquet(src)
        found = S.run_review_quarantine(spark, src, business, out)
    assert sorted((r["review_id"], r["reason"]) for r in found.collect()) == [
        ("r2", "null_user"), ("r3", "null_business"), ("r4", "unknown_business"), ("r4", "unknown_business"), ("r5", "null_user"),
    ]
