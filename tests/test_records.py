"""Record jobs on made-up rows: extraction, key selection and the review audit."""

from basketry.jobs.reviews import in_state, state_keys, unusable_reviews
from basketry.plans.pipelines import extract_pairs, extract_pairs_to_file, restrict
from basketry.sources.records import read_records

BUSINESS = [("b1", "NV"), ("b1", "NV"), ("b2", "AZ"), ("b3", "nv"), ("b4", None), ("b5", " NV")]
REVIEW = [("r1", "u1", "b1"), ("r1", "u1", "b1"), ("r2", "u2", "b2"), ("r3", "u3", "b3"),
          ("r4", "u4", "b4"), ("r5", "u5", "b9"), ("r6", None, "b1"), ("r7", "u7", None)]


def frames(spark):
    business = spark.createDataFrame(BUSINESS, "business_id string, state string")
    review = spark.createDataFrame(REVIEW, "review_id string, user_id string, business_id string")
    return business, review


def test_extraction_keeps_repeats_and_drops_null_users(spark, scratch):
    business, review = frames(spark)
    got = sorted(tuple(r) for r in extract_pairs(review, business, in_state()).collect())
    assert got == [("u1", "b1"), ("u1", "b1")]
    back = sorted(tuple(r) for r in extract_pairs_to_file(review, business, in_state(), f"{scratch}/p").collect())
    assert back == got


def test_state_keys_are_exact_and_distinct(spark):
    business, review = frames(spark)
    assert [r[0] for r in state_keys(business).collect()] == ["b1"]
    assert restrict(review, state_keys(business), "business_id").count() == 3


def test_json_records(spark, scratch):
    business, _ = frames(spark)
    business.write.json(f"{scratch}/json")
    assert [r[0] for r in state_keys(read_records(spark, f"{scratch}/json")).collect()] == ["b1"]


def test_unusable_reviews_first_reason_only(spark):
    business, review = frames(spark)
    got = sorted(tuple(r) for r in unusable_reviews(review, business).collect())
    assert got == [("r5", "unknown_business"), ("r6", "null_user"), ("r7", "null_business")]
