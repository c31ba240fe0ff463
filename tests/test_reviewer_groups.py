"""Linked reviewers are told apart by numbers, and named by their ids again."""

from basketry.jobs import reviews
from basketry.plans.companions import companions


def test_groups_have_the_first_id_in_order(spark, scratch, monkeypatch):
    rows = [(u, b) for u in ("b", "Z", "é") for b in ("x", "y", "z")] + [("a", "x"), (None, "x"), ("Z", None)]
    frame = spark.createDataFrame(rows, "user_id string, business_id string")
    frame.selectExpr("uuid() review_id", "*", "timestamp'2020-01-01' date").write.parquet(f"{scratch}/review.parquet")
    kinds = []
    monkeypatch.setattr(reviews, "companions", lambda visits, *rest: kinds.append(dict(visits.dtypes)) or companions(visits, *rest))
    found = reviews.coordinated_reviewer_groups(spark, scratch).collect()
    assert {tuple(r) for r in found} == {(u, "Z", 3, 2) for u in ("b", "Z", "é")}
    assert kinds == [{"member": "bigint", "item": "bigint", "at": "bigint"}]
